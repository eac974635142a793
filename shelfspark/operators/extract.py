"""Extraction jobs: captured pages in, raw strings and presence flags out.

Each job filters the snapshots to one page kind *before* parsing (Catalyst
cannot push filters or projections through ``mapInArrow``), parses pages in
Arrow batches with the readers of ``shelfspark.functions.pages`` and drops the
HTML, which is moved once at most, to parse it in even parts.  Typing is left to
built-in expressions downstream.  With ``once``, a capture that is stored several
times is read once.
"""

from __future__ import annotations

import hashlib
import inspect
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark import schemas
from shelfspark.functions import html_dom, urls
from shelfspark.functions import pages as pages_module
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import materialize, ship_package
from shelfspark.sources import versions

PARSE_STORE = "spark.shelfspark.parse.store"
"""Session setting: a folder that keeps what was read from each page, so that no page is parsed twice."""

CAPTURE_KEY = ("url", "run_date", "attempt")
_PASS = ("url", "run_date", "attempt", "status", "fetched_at")


def captures(snapshots: DataFrame, kind: str, profile: SiteProfile = DEFAULT_PROFILE,
             run_date=None) -> DataFrame:
    """Snapshot rows of one page kind that have HTML, optionally of one run."""
    url = F.col("url")
    base = F.col("html").isNotNull()
    if run_date is not None:
        base = base & (F.col("run_date") == F.lit(run_date))
    if kind == "search":
        cond = url.startswith(profile.url(profile.search_path.replace("{pid}", "")))
    elif kind == "product":
        cond = url.startswith(profile.url(profile.product_path.replace("{pid}", "")))
    elif kind in ("header", "list"):
        root = profile.url(profile.review_root_path.split("{pid}")[0])
        parsed = urls.parse_list_url(url, profile)
        cond = url.startswith(root) & parsed["is_list_url"]
        cond = cond & (parsed["page_no"].isNull() & url.endswith("pageNumber=") if kind == "header"
                       else parsed["page_no"] >= 1)
    else:
        raise ValueError(f"unknown page kind {kind!r}")
    return snapshots.where(base & cond).select(*_PASS, "html")


def _passthrough(batch: pa.RecordBatch) -> dict:
    return {name: batch.column(name) for name in _PASS}


def _search_batches(batches):
    from shelfspark.functions.pages import read_search_page

    for batch in batches:
        slots, titles = [], []
        for html in batch.column("html").to_pylist():
            has_slot, title = read_search_page(html or "")
            slots.append(has_slot)
            titles.append(title)
        cols = _passthrough(batch)
        cols["has_slot"] = pa.array(slots, pa.bool_())
        cols["title_text"] = pa.array(titles, pa.string())
        yield pa.RecordBatch.from_pydict(cols)


def _product_batches(batches):
    from shelfspark.functions.pages import read_product_page

    names = ("has_byline", "has_average", "has_histogram", "has_count", "brand_text",
             "tag_texts", "average_text", "histogram_texts", "count_text")
    types = (pa.bool_(), pa.bool_(), pa.bool_(), pa.bool_(), pa.string(), pa.list_(pa.string()),
             pa.string(), pa.list_(pa.string()), pa.string())
    for batch in batches:
        rows = [read_product_page(h or "") for h in batch.column("html").to_pylist()]
        cols = _passthrough(batch)
        for name, typ in zip(names, types):
            cols[name] = pa.array([r[name] for r in rows], typ)
        yield pa.RecordBatch.from_pydict(cols)


def _header_batches(batches):
    from shelfspark.functions.pages import read_header_page

    for batch in batches:
        texts = [read_header_page(h or "") for h in batch.column("html").to_pylist()]
        cols = _passthrough(batch)
        cols["header_text"] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_pydict(cols)


_REVIEW_ARROW = pa.list_(pa.struct([
    ("position", pa.int32()), ("id", pa.string()), ("name_text", pa.string()),
    ("star_text", pa.string()), ("title_text", pa.string()), ("date_text", pa.string()),
    ("model_text", pa.string()), ("comment_text", pa.string()),
    ("images", pa.list_(pa.string())), ("videos", pa.list_(pa.string())),
]))


def _review_batches(batches):
    from shelfspark.functions.pages import read_review_page

    for batch in batches:
        flags, reviews = [], []
        for html in batch.column("html").to_pylist():
            has_list, rows = read_review_page(html or "")
            flags.append(has_list)
            reviews.append(rows)
        cols = _passthrough(batch)
        cols["has_list"] = pa.array(flags, pa.bool_())
        cols["reviews"] = pa.array(reviews, _REVIEW_ARROW)
        yield pa.RecordBatch.from_pydict(cols)


def _schema(extra: list[T.StructField]) -> T.StructType:
    return T.StructType([
        T.StructField("url", T.StringType()), T.StructField("run_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()), T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()), *extra])


_S = T.StringType()
SEARCH_SCHEMA = _schema([T.StructField("has_slot", T.BooleanType()), T.StructField("title_text", _S)])
PRODUCT_SCHEMA = _schema([
    T.StructField("has_byline", T.BooleanType()), T.StructField("has_average", T.BooleanType()),
    T.StructField("has_histogram", T.BooleanType()), T.StructField("has_count", T.BooleanType()),
    T.StructField("brand_text", _S), T.StructField("tag_texts", T.ArrayType(_S)),
    T.StructField("average_text", _S), T.StructField("histogram_texts", T.ArrayType(_S)),
    T.StructField("count_text", _S)])
HEADER_SCHEMA = _schema([T.StructField("header_text", _S)])
REVIEW_PAGE_SCHEMA = _schema([T.StructField("has_list", T.BooleanType()),
                              T.StructField("reviews", T.ArrayType(schemas.RAW_REVIEW))])


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out evenly to parsing tasks.

    HTML compresses so well that tens of thousands of pages fit into one row
    group of a file, which one task has to read; parsing them takes far longer
    than moving them.  Spark chooses as many tasks as the pages' size needs,
    in streams as many as shuffles have, unless the session sets
    ``spark.shelfspark.parse.partitions``.
    """
    wanted = pages.sparkSession.conf.get("spark.shelfspark.parse.partitions", None)
    return pages.repartition(int(wanted)) if wanted else pages.repartition(*CAPTURE_KEY)


def _run(snapshots: DataFrame, kind: str, fn, schema, profile, run_date, once: bool) -> DataFrame:
    spark = snapshots.sparkSession
    ship_package(spark)
    pages = captures(snapshots, kind, profile, run_date)
    if once:
        pages = drop_repeats(pages)
    store = spark.conf.get(PARSE_STORE, None)
    if store and not pages.isStreaming:
        return parsed_once(pages, fn, schema, f"{store.rstrip('/')}/{kind}-{reader_version(profile)}")
    return spread(pages).mapInArrow(fn, schema)


def reader_version(profile: SiteProfile = DEFAULT_PROFILE) -> str:
    """Changes whenever the page readers or the site profile do, so that their old results are not used."""
    text = "".join(inspect.getsource(m) for m in (pages_module, html_dom)) + repr(profile)
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def parsed_once(pages: DataFrame, fn, schema: T.StructType, folder: str) -> DataFrame:
    """Parse the pages whose HTML ``folder`` does not know yet, keep the results there, and read all from it.

    Results are keyed by a digest of the HTML, so a repeated capture, and a
    later job over the same captures, costs a digest and no parse.  HTML is
    only joined with the digests that are still missing.
    """
    spark = pages.sparkSession
    values = [f.name for f in schema.fields if f.name not in _PASS]
    pages = pages.withColumn("digest", F.sha2("html", 256))
    missing = pages.select("digest").distinct()
    if versions.exists(spark, folder):
        missing = missing.join(spark.read.parquet(folder).select("digest"), "digest", "left_anti")
    missing = materialize(missing, "unparsed-pages")
    if missing.limit(1).count() or not versions.exists(spark, folder):
        # The readers pass a capture's url through, so the digest takes its place.
        new = pages.join(missing, "digest", "left_semi").select(
            F.col("digest").alias("url"), *(F.lit(None).cast(schema[c].dataType).alias(c) for c in _PASS[1:]), "html")
        (spread(new).mapInArrow(fn, schema).select(F.col("url").alias("digest"), *values)
         .dropDuplicates(["digest"]).write.mode("append").parquet(folder))
    return pages.drop("html").join(spark.read.parquet(folder), "digest").select(*schema.fieldNames())


def search_pages(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 run_date=None, once: bool = False) -> DataFrame:
    """Every captured search page read: slot presence and title text, with pid."""
    prefix = profile.url(profile.search_path.replace("{pid}", ""))
    return (_run(snapshots, "search", _search_batches, SEARCH_SCHEMA, profile, run_date, once)
            .withColumn("pid", F.substring(F.col("url"), len(prefix) + 1, 1 << 30)))


def product_pages(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                  run_date=None, once: bool = False) -> DataFrame:
    """Every captured product page read: the four gates and the raw values."""
    prefix = profile.url(profile.product_path.replace("{pid}", ""))
    return (_run(snapshots, "product", _product_batches, PRODUCT_SCHEMA, profile, run_date, once)
            .withColumn("pid", F.substring(F.col("url"), len(prefix) + 1, 1 << 30)))


def header_pages(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 run_date=None, once: bool = False) -> DataFrame:
    """Every captured count-header page read, with pid and list type."""
    parsed = urls.parse_list_url(F.col("url"), profile)
    return (_run(snapshots, "header", _header_batches, HEADER_SCHEMA, profile, run_date, once)
            .withColumns({"pid": parsed["pid"], "review_type": parsed["review_type"]}))


def review_pages(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE,
                 run_date=None, once: bool = False) -> DataFrame:
    """Every captured review-list page read: list presence and raw review blocks."""
    parsed = urls.parse_list_url(F.col("url"), profile)
    return (_run(snapshots, "list", _review_batches, REVIEW_PAGE_SCHEMA, profile, run_date, once)
            .withColumns({"pid": parsed["pid"], "review_type": parsed["review_type"],
                          "page_no": parsed["page_no"]}))


def capture_keys(snapshots: DataFrame, kind: str, profile: SiteProfile = DEFAULT_PROFILE,
                 run_date=None) -> DataFrame:
    """(url, run_date, pid) of the captured pages of one kind, read without parsing."""
    rows = captures(snapshots, kind, profile, run_date).select("url", "run_date")
    if kind == "search":
        prefix = profile.url(profile.search_path.replace("{pid}", ""))
    elif kind == "product":
        prefix = profile.url(profile.product_path.replace("{pid}", ""))
    else:
        return rows.withColumn("pid", urls.parse_list_url(F.col("url"), profile)["pid"])
    return rows.withColumn("pid", F.substring(F.col("url"), len(prefix) + 1, 1 << 30))


def drop_repeats(snapshots: DataFrame) -> DataFrame:
    """One row per (url, run_date, attempt), HTML included; only pages captured twice are compared whole.

    The keys of those are few, so that Spark broadcasts them and leaves the
    other pages where they are.
    """
    key = list(CAPTURE_KEY)
    twice = snapshots.groupBy(*key).count().where("count > 1").select(*(F.col(c).alias(f"twice_{c}") for c in key))
    twice = materialize(twice, "repeated-captures")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"twice_{c}")) for c in key))
    return snapshots.join(twice, same, "left_anti").unionByName(
        snapshots.join(twice, same, "left_semi").dropDuplicates(key)).select(*snapshots.columns)
