"""How often each field of the captured pages could be read, run by run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators import extract as X
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import materialize
from shelfspark.sources import tables


def _filled(records: DataFrame, name: str) -> Column:
    """Whether a flag is true, a text holds more than white space, or a list has elements."""
    kind, value = records.schema[name].dataType, F.col(name)
    if isinstance(kind, T.StringType):
        value = value.rlike(r"[^\s\p{Z}]")
    elif isinstance(kind, T.ArrayType):
        value = F.size(value) > 0
    return F.coalesce(value, F.lit(False))


def _field_counts(records: DataFrame, page_kind: str, fields: list[str]) -> DataFrame:
    """(run_date, page_kind, field, records, filled), counted in one pass over the records."""
    counts = records.groupBy("run_date").agg(F.count(F.lit(1)).alias("records"), *(F.count_if(_filled(records, f)).alias(f) for f in fields))
    rows = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("filled")) for f in fields))
    return counts.select("run_date", F.lit(page_kind).alias("page_kind"), "records", F.inline(rows)) \
        .select("run_date", "page_kind", "field", "records", "filled")


def selector_health(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Share of records in which each page field was filled, beside that of the run before.

    A sudden drop means that the mall changed its page layout.
    """
    snaps = tables.read_snapshots(spark, root).where("status = 200")
    lists = materialize(X.review_pages(snaps, profile, once=True).select(
        "run_date", (F.size("reviews") > 0).alias("has_reviews"), "reviews"), "list-pages")
    kinds = [
        ("search", X.search_pages(snaps, profile, once=True), ["has_slot", "title_text"]),
        ("product", X.product_pages(snaps, profile, once=True),
         ["has_byline", "has_average", "has_histogram", "has_count", "brand_text", "tag_texts", "average_text", "histogram_texts", "count_text"]),
        ("header", X.header_pages(snaps, profile, once=True), ["header_text"]),
        ("list", lists, ["has_reviews"]),
        ("review", lists.select("run_date", F.inline("reviews")),
         ["id", "name_text", "star_text", "title_text", "date_text", "model_text", "comment_text"])]
    counts = reduce(DataFrame.unionByName, (_field_counts(rows, kind, fields) for kind, rows, fields in kinds))
    # A few rows for each run and field.
    earlier = Window.partitionBy("page_kind", "field").orderBy("run_date")
    return counts.withColumn("share", F.col("filled") / F.col("records")).withColumn("previous_share", F.lag("share").over(earlier))
