"""Readers for the engine's input tables.

Every reader takes the folder that holds the tables as an argument.  Parquet
is the storage format; filters and projections applied to the returned
DataFrames reach the scan (PushedFilters / ReadSchema).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark import schemas
from shelfspark.session import materialize


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_product_list(spark: SparkSession, root: str) -> DataFrame:
    """The list of products to refresh: Product, Item (both text) and line_no."""
    return read_table(spark, root, "product_list").select(
        F.col("Product").cast("string"), F.col("Item").cast("string"), F.col("line_no").cast("bigint"))


def read_seeds_csv(spark: SparkSession, path: str) -> DataFrame:
    """A product list kept as a CSV file, or a folder of them, each with a header; ``line_no`` counts records from 1.

    Values are read as text, exactly as they stand in the file; empty fields
    are null.  Columns are found by name.  Quoted values may hold line breaks,
    so each file is read whole by one task, which also keeps its order.  Files
    are read side by side and follow each other by name.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    records = materialize(raw.select("Product", "Item", F.col("_metadata.file_path").alias("file"),
                                     F.monotonically_increasing_id().alias("place")), "product-list-records")
    files = records.groupBy("file").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return records.join(files.select("file", (before - F.col("first") + 1).alias("shift")), "file").select(
        "Product", "Item", (F.col("place") + F.col("shift")).alias("line_no"))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All stored products of every platform (schemas merged across files)."""
    return spark.read.option("mergeSchema", True).parquet(table_path(root, "catalog"))


def _document_field(name: str, kind: T.DataType) -> Column:
    """One field of a stored document as a plain value; null where it is absent, null, NaN or of no use as ``kind``."""
    def read(wrapper: str | None, kind: str) -> Column:
        return F.try_variant_get("doc", f"$['{name}']" + (f"['{wrapper}']" if wrapper else ""), kind)

    if isinstance(kind, T.DateType):
        # A day is the first ten characters of a UTC time, whatever the session's time zone; or a number of milliseconds.
        written = F.coalesce(read("$date", "string"), read(None, "string"))
        days = F.floor(F.coalesce(F.try_variant_get("doc", f"$['{name}']['$date']['$numberLong']", "bigint"), read("$date", "bigint")) / 86_400_000)
        return F.coalesce(F.substring(written, 1, 10).try_cast("date"), F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")))
    if isinstance(kind, (T.DoubleType, T.LongType)):
        number = F.coalesce(*(read(w, "double") for w in (None, "$numberDouble", "$numberLong", "$numberInt", "$numberDecimal")))
        if isinstance(kind, T.DoubleType):
            return F.when(~F.isnan(number), number)
        whole = F.coalesce(*(read(w, "bigint") for w in (None, "$numberLong", "$numberInt", "$numberDouble")))
        return F.when(~F.isnan(number), whole)
    if isinstance(kind, T.StringType):
        return F.coalesce(read("$oid", "string"), read(None, "string"))
    return read(None, kind.simpleString())


def read_catalog_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stored products from a document store's JSON export, one document on each line.

    Documents may leave fields out, order them differently, and write numbers,
    ids and dates plain or wrapped with their type.  Each is read as a variant
    and resolved to the catalog's columns; other fields are ignored.
    """
    docs = spark.read.option("singleVariantColumn", "doc").json(path)
    return docs.select(*(_document_field(f.name, f.dataType).alias(f.name) for f in schemas.CATALOG.fields))


def read_review_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_store")


def latest_run_date(snapshots: DataFrame):
    """The most recent run date captured; a small aggregate, read on the driver."""
    row = snapshots.agg(F.max("run_date").alias("d")).first()
    return row["d"] if row else None


def resolve_run_date(snapshots: DataFrame, run_date=None):
    """The requested run date as a ``datetime.date``, the latest one by default."""
    import datetime

    if run_date is None:
        return latest_run_date(snapshots)
    if isinstance(run_date, str):
        return datetime.date.fromisoformat(run_date)
    return run_date


__all__ = [
    "read_table", "read_product_list", "read_seeds_csv", "read_snapshots", "read_catalog",
    "read_catalog_documents",
    "read_review_store", "latest_run_date", "resolve_run_date", "table_path", "schemas",
]
