"""The product and review refreshes, their reports and the daily entry point.

``product_batch`` and ``review_batch`` build one run's rows and rejects as
lazy DataFrames; ``refresh_*`` merge them into versioned stores.  The query
functions of this module return the batches or reports; the ``run_*``
functions perform the writes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark import profile as P
from shelfspark import schemas as S
from shelfspark.functions import checks, urls
from shelfspark.operators import extract as X
from shelfspark.operators import merge as M
from shelfspark.operators import products as PR
from shelfspark.operators import review_pages as RP
from shelfspark.plans.captures import typed_review_rows
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import materialize, scratch_path
from shelfspark.sources import tables, versions


def _rejects(df: DataFrame, pid, url, stage: str, reason, raw=None) -> DataFrame:
    return df.select(pid.cast("string").alias("pid"), url.cast("string").alias("url"),
                     F.lit(stage).alias("stage"), reason.cast("string").alias("reason"),
                     (raw if raw is not None else F.lit(None)).cast("string").alias("raw"))


# ---------------------------------------------------------------------------
# product refresh


def product_batch(spark: SparkSession, product_list: DataFrame, snapshots: DataFrame, run_date,
                  profile: SiteProfile = DEFAULT_PROFILE, compat: bool = False):
    """(batch, rejects, outcome) of one run's product refresh.

    ``batch`` has the 20 product fields, one row per kept pid; ``outcome`` has
    one row per deduplicated listed product with the first failing stage and
    reason (both NULL when kept).  ``compat`` gives the readings of older
    stored results, see ``plans.legacy``.
    """
    d = run_date
    # Read by the batch and by the rejects: parse once.
    hit = materialize(PR.search_hits(X.search_pages(snapshots, profile, d), d), "search-hits")
    listed = PR.dedup_first_listed(PR.titled_lines(product_list, hit) if compat else product_list)
    titles = PR.titles_from_hits(listed, hit, profile)
    records = materialize(PR.product_records(X.product_pages(snapshots, profile, d), profile, compat), "product-records")
    totals = RP.list_totals(X.header_pages(snapshots, profile, d), compat=compat)
    counts = PR.polarity_counts(X.capture_keys(snapshots, "product", profile, d), totals)
    if compat:
        counts = materialize(counts, "polarity-counts")
        records = PR.reject_uncounted(records, counts)

    status = (listed.alias("l")
              .join(hit.select("pid", "has_slot").alias("h"), F.col("l.Product") == F.col("h.pid"), "left")
              .join(records.select("pid", "kept", "reject_reason").alias("r"),
                    F.col("l.Product") == F.col("r.pid"), "left"))
    stage = (F.when(F.col("h.has_slot").isNull(), "search").when(~F.col("h.has_slot"), "search")
             .when(F.col("r.kept").isNull(), "product").when(~F.col("r.kept"), "product"))
    reason = (F.when(F.col("h.has_slot").isNull(), "not_captured")
              .when(~F.col("h.has_slot"), "no_slot")
              .when(F.col("r.kept").isNull(), "not_captured")
              .when(~F.col("r.kept"), F.col("r.reject_reason")))
    outcome = status.select(F.col("l.Product").alias("Product"), F.col("l.line_no").alias("line_no"),
                            stage.alias("stage"), reason.alias("reason"))

    kept = records.where("kept").drop("country", "url", "run_date", "kept", "reject_reason")
    day_counts = counts.where(F.col("run_date") == F.lit(d)).drop("run_date").withColumn("counted", F.lit(True))
    batch = (titles.join(kept, "pid", "inner")
             .join(day_counts, "pid", "left")
             .select(
                 F.lit(P.PLATFORM).alias("platform"), "item_url", "pid", "ori_title", "title",
                 "series", "brand", "country", F.lit(d).cast("date").alias("creatDate"), "tags",
                 "average_star", "star1", "star2", "star3", "star4", "star5", "review_count",
                 F.when(F.col("counted"), F.col("pos_count")).otherwise(F.lit(0).cast("bigint")).alias("pos_count"),
                 F.when(F.col("counted"), F.col("neg_count")).otherwise(F.lit(0).cast("bigint")).alias("neg_count"),
                 urls.review_root_url(F.col("pid"), profile).alias("review_url")))
    failed = outcome.where(F.col("stage").isNotNull())
    page_url = F.when(F.col("stage") == "search", urls.search_url(F.col("Product"), profile)) \
        .otherwise(urls.product_url(F.col("Product"), profile))
    rejects = failed.select(F.col("Product").alias("pid"), page_url.alias("url"), F.col("stage"),
                            F.col("reason"), F.lit(None).cast("string").alias("raw"))
    if compat:
        untitled = product_list.select("Product").distinct().join(listed, "Product", "left_anti")
        rejects = rejects.unionByName(_rejects(untitled, F.col("Product"), urls.search_url(F.col("Product"), profile),
                                               "search", F.lit("no_title"))
                                      .where(F.col("pid").isNotNull()))
    return batch, rejects, outcome


def _inputs(spark: SparkSession, root: str, run_date):
    snaps = tables.read_snapshots(spark, root)
    return snaps, tables.resolve_run_date(snaps, run_date)


def product_refresh(spark: SparkSession, root: str, run_date=None,
                    profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The 20 product fields of each kept listed product of one run."""
    snaps, d = _inputs(spark, root, run_date)
    batch, _rejects_df, _ = product_batch(spark, tables.read_product_list(spark, root), snaps, d, profile)
    return batch


def merge_products(catalog: DataFrame, batch: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Catalog after setting the batch's 20 fields on (platform, item_url)."""
    return M.upsert(catalog, batch, S.PRODUCT_KEY, S.PRODUCT_FIELDS, seen=seen)


# ---------------------------------------------------------------------------
# review refresh


def review_products(catalog: DataFrame) -> DataFrame:
    """Distinct non-null pid of the mall's stored products."""
    return (catalog.where((F.col("platform") == P.PLATFORM) & F.col("pid").isNotNull())
            .select("pid").distinct())


def last_read(reviews: DataFrame, key) -> DataFrame:
    """One typed review per key: negative before positive, then the highest page, then the highest position."""
    rank = F.when(F.col("review_type") == "negative", 1).otherwise(0)
    payload = [c for c in S.REVIEW_FIELDS if c not in key] + ["page_no", "position", "type_rank"]
    return (reviews.withColumn("type_rank", rank).groupBy(*key)
            .agg(F.max_by(F.struct(*payload), F.struct("type_rank", "page_no", "position")).alias("r"))
            .select(*key, "r.*"))


def review_batch(spark: SparkSession, catalog: DataFrame, snapshots: DataFrame, run_date,
                 profile: SiteProfile = DEFAULT_PROFILE):
    """(batch, rejects) of one run's review refresh.

    ``batch`` has one row per (id, comment, pid): the negative one before the
    positive, then the highest page, then the highest position.  It keeps
    ``page_no``, ``position`` and ``type_rank`` for callers that need the
    same order.  Rejects cover unreadable reviews, missing and cut pages.
    """
    typed, marked = typed_review_rows(snapshots, profile, run_date, review_products(catalog))
    good = typed.where(F.col("star").isNotNull() & F.col("date").isNotNull())
    bad = typed.where(F.col("star").isNull() | F.col("date").isNull())
    batch = last_read(good, S.REVIEW_KEY)
    review_rejects = _rejects(
        bad, F.col("pid"), F.col("url"), "review",
        F.when(F.col("star").isNull(), "bad_star").otherwise("bad_date"),
        F.when(F.col("star").isNull(), F.col("star_text")).otherwise(F.col("date_text")))
    lost = marked.where(~F.col("kept"))
    page_reason = (F.when((F.col("page_no") == F.col("first_gap")) & F.col("attempt").isNull(), "page_missing")
                   .when(F.col("page_no") > F.col("first_gap"), "page_cut"))
    list_rejects = _rejects(lost.withColumn("reason", page_reason).where(F.col("reason").isNotNull()),
                            F.col("pid"), F.col("url"), "list", F.col("reason"))
    return batch, review_rejects.unionByName(list_rejects)


def review_refresh(spark: SparkSession, root: str, run_date=None,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The 14 review fields of every review one run read for the mall's stored products."""
    snaps, d = _inputs(spark, root, run_date)
    batch, _ = review_batch(spark, tables.read_catalog(spark, root), snaps, d, profile)
    return batch.select(*S.REVIEW_FIELDS)


def merge_reviews(store: DataFrame, batch: DataFrame, seen: Observation | None = None) -> DataFrame:
    """Review store after setting the batch's 14 fields on (id, comment, pid)."""
    return M.upsert(store, batch.select(*S.REVIEW_FIELDS), S.REVIEW_KEY, S.REVIEW_FIELDS, seen=seen)


def catalog_after_refresh(spark: SparkSession, root: str, run_date=None,
                          profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The catalog as one run's product refresh leaves it (the merge, not yet written)."""
    return merge_products(tables.read_catalog(spark, root), product_refresh(spark, root, run_date, profile))


def review_store_after_refresh(spark: SparkSession, root: str, run_date=None,
                               profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The review store as one run's review refresh leaves it (the merge, not yet written)."""
    return merge_reviews(tables.read_review_store(spark, root), review_refresh(spark, root, run_date, profile))


# ---------------------------------------------------------------------------
# reports


def reject_counts(rejects: DataFrame, run_date) -> DataFrame:
    return (rejects.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(run_date).cast("date").alias("run_date"), "stage", "reason", "n"))


def rejects_of_run(spark: SparkSession, root: str, run_date=None, profile: SiteProfile = DEFAULT_PROFILE,
                   catalog: DataFrame | None = None) -> tuple[DataFrame, object]:
    """(rejects of both refreshes, run date) for one run."""
    snaps, d = _inputs(spark, root, run_date)
    _, prod_rejects, _ = product_batch(spark, tables.read_product_list(spark, root), snaps, d, profile)
    cat = catalog if catalog is not None else tables.read_catalog(spark, root)
    _, rev_rejects = review_batch(spark, cat, snaps, d, profile)
    return prod_rejects.unionByName(rev_rejects), d


def reject_report(spark: SparkSession, root: str, run_date=None,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """What one run set aside, per stage and reason."""
    rejects, d = rejects_of_run(spark, root, run_date, profile)
    return reject_counts(rejects, d)


def run_rejects(spark: SparkSession, root: str, run_date=None,
                profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every record one run set aside: product, page or review, with stage, reason and raw text."""
    rejects, d = rejects_of_run(spark, root, run_date, profile)
    return rejects.select(F.lit(d).cast("date").alias("run_date"), "stage", "reason", "pid", "url", "raw")


def listing_outcomes(spark: SparkSession, root: str, run_date=None,
                     profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every product-list line of one run: kept, duplicate or rejected with a reason."""
    snaps, d = _inputs(spark, root, run_date)
    plist = tables.read_product_list(spark, root)
    _, _, outcome = product_batch(spark, plist, snaps, d, profile)
    first = outcome.select("line_no", F.lit(True).alias("listed"), "stage", "reason")
    joined = plist.join(first, "line_no", "left")
    dup = F.col("listed").isNull()
    result = F.when(dup, "duplicate").when(F.col("stage").isNull(), "kept").otherwise("rejected")
    return joined.select("line_no", "Product", result.alias("outcome"), "stage", "reason")


def catalog_version_diff(spark: SparkSession, root: str, run_date=None,
                         profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Per product of one run's batch: insert, update or same, and the fields that change."""
    batch = product_refresh(spark, root, run_date, profile)
    catalog = tables.read_catalog(spark, root)
    return M.changed_fields(batch, catalog, S.PRODUCT_KEY, S.PRODUCT_FIELDS)


def new_reviews_delta(spark: SparkSession, root: str, run_date=None,
                      profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Reviews one run found that the store does not hold under the same (id, pid)."""
    snaps, d = _inputs(spark, root, run_date)
    batch, _ = review_batch(spark, tables.read_catalog(spark, root), snaps, d, profile)
    stored = tables.read_review_store(spark, root).select("id", "pid")
    fresh = batch.join(stored, ["id", "pid"], "left_anti")
    last = (fresh.groupBy("id", "pid")
            .agg(F.max_by(F.struct("review_type", "star", "date", "comment"),
                          F.struct("type_rank", "page_no", "position")).alias("r")))
    return last.select("id", "pid", "r.review_type", "r.star", "r.date", "r.comment")


# ---------------------------------------------------------------------------
# writes


def export_reviews(batch: DataFrame, path: str) -> None:
    """Write reviews into folders by review_type and review month ('yyyy-MM').

    Only the partitions present in ``batch`` are replaced (dynamic partition
    overwrite), so rewriting one run leaves the other folders alone.
    """
    (batch.withColumn("month", F.date_format("date", "yyyy-MM"))
     .select(*S.REVIEW_FIELDS, "month")
     .hint("rebalance", "review_type", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("review_type", "month").parquet(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([f for f in S.REVIEWS.fields] + [T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*S.REVIEW_FIELDS, "month")


def review_export(spark: SparkSession, root: str, run_date=None, out: str | None = None,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One run's refreshed reviews written by list and month, read back."""
    path = out or scratch_path(spark, "review-export")
    export_reviews(review_refresh(spark, root, run_date, profile), path)
    return read_export(spark, path)


def _unfinished_run(spark: SparkSession, out: str, run_date, last_stage: str) -> str:
    """The folder of the run to resume for this date, or of a new one if all earlier ones ended."""
    number = 1
    folder = f"{out}/runs/run_date={run_date}"
    while versions.read_marker(spark, f"{folder}/{last_stage}-run={number}", f"_{last_stage}_done") is not None:
        number += 1
    return f"{folder}/{last_stage}-run={number}"


def _write_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a table and read it back; the rows are counted while they are written."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), seen.get["rows"]


def _merge_stage(spark: SparkSession, run_dir: str, stage: str, table: str, first: DataFrame, build, merge) -> dict:
    """Merge one run's batch into the latest version of ``table`` (at first into ``first``).

    Each version says which run wrote it.  A run that goes on after a stop
    merges into the latest version of that moment, whoever wrote it, unless a
    version of its own is already there; it never replaces another run's.
    The batch is kept under ``run_dir`` as ``batch_<stage>``, what was set
    aside as ``rejects_<stage>``.  One run at a time may write a table.
    """
    done = versions.read_marker(spark, run_dir, f"_{stage}_done")
    if done is not None:
        return json.loads(done)
    run = "/".join(run_dir.rstrip("/").split("/")[-3:])
    notes = versions.version_notes(spark, table)
    counts = next((note["counts"] for note in notes.values() if note.get("run") == run), None)
    if counts is None:
        stored = spark.read.parquet(versions.version_path(table, max(notes))) if notes else first
        batch, rejects = build()
        batch, batch_rows = _write_counted(batch, f"{run_dir}/batch_{stage}")
        _, rejected = _write_counted(rejects, f"{run_dir}/rejects_{stage}")
        new, every = Observation(), Observation()

        def note() -> dict:
            inserted = new.get["inserted"]
            return {"run": run, "counts": {"batch_rows": batch_rows, "inserted": inserted, "updated": batch_rows - inserted,
                                           "rejected": rejected, "stored_rows": every.get["rows"]}}

        merged = merge(stored, batch, new).observe(every, F.count(F.lit(1)).alias("rows"))
        versions.write_version(merged, table, version=max(notes, default=-1) + 1, note=note)
        counts = versions.version_notes(spark, table)[max(notes, default=-1) + 1]["counts"]
    versions.write_marker(spark, run_dir, f"_{stage}_done", json.dumps(counts))
    return counts


def merge_product_run(spark, root, out, run_dir, snaps, d, profile, catalog=None, product_list=None) -> dict:
    """Merge one run's products into ``out/catalog``, keeping its state under ``run_dir``; gives the counts."""
    def build():
        listed = product_list if product_list is not None else tables.read_product_list(spark, root)
        return product_batch(spark, listed, snaps, d, profile)[:2]

    first = catalog if catalog is not None else tables.read_catalog(spark, root)
    return _merge_stage(spark, run_dir, "products", f"{out}/catalog", first, build, merge_products)


def merge_review_run(spark, root, out, run_dir, snaps, d, profile, review_store=None) -> dict:
    """Merge one run's reviews into ``out/review_store``, for the products in ``out/catalog`` if there are any."""
    def build():
        products = versions.read_latest(spark, f"{out}/catalog")
        batch, rejects = review_batch(spark, products if products is not None else tables.read_catalog(spark, root),
                                      snaps, d, profile)
        return batch.select(*S.REVIEW_FIELDS), rejects

    first = review_store if review_store is not None else tables.read_review_store(spark, root)
    return _merge_stage(spark, run_dir, "reviews", f"{out}/review_store", first, build, merge_reviews)


def refresh_products(spark: SparkSession, root: str, run_date=None, out: str | None = None,
                     profile: SiteProfile = DEFAULT_PROFILE, product_list: DataFrame | None = None) -> DataFrame:
    """Merge one run's products into ``out/catalog``; returns the batch merged.

    ``product_list`` replaces the stored list, for example one read from CSV.
    """
    snaps, d = _inputs(spark, root, run_date)
    out = out or scratch_path(spark, "product-refresh")
    run_dir = _unfinished_run(spark, out, d, "products")
    merge_product_run(spark, root, out, run_dir, snaps, d, profile, product_list=product_list)
    return spark.read.parquet(f"{run_dir}/batch_products")


def refresh_reviews(spark: SparkSession, root: str, run_date=None, out: str | None = None,
                    profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Merge one run's reviews into ``out/review_store``; returns the batch merged."""
    snaps, d = _inputs(spark, root, run_date)
    out = out or scratch_path(spark, "review-refresh")
    run_dir = _unfinished_run(spark, out, d, "reviews")
    merge_review_run(spark, root, out, run_dir, snaps, d, profile)
    return spark.read.parquet(f"{run_dir}/batch_reviews")


def run_daily_refresh(spark: SparkSession, root: str, out: str, run_date=None,
                      profile: SiteProfile = DEFAULT_PROFILE, catalog: DataFrame | None = None,
                      review_store: DataFrame | None = None) -> list[dict]:
    """Product refresh, then review refresh over the merged catalog, for one run.

    Each merges into the latest version of ``out/catalog`` or
    ``out/review_store`` and writes the next one; the first run starts from
    the given or stored tables.  Stages that completed before a stop are not
    run again.  Another call after a complete run merges the same pages again,
    which inserts nothing.
    """
    snaps, d = _inputs(spark, root, run_date)
    run_dir = _unfinished_run(spark, out, d, "reviews")
    products = merge_product_run(spark, root, out, run_dir, snaps, d, profile, catalog)
    reviews = merge_review_run(spark, root, out, run_dir, snaps, d, profile, review_store)
    return [{"stage": "products", **products}, {"stage": "reviews", **reviews}]


DAILY_REPORT_SCHEMA = "stage string, batch_rows bigint, inserted bigint, updated bigint, rejected bigint"


def daily_refresh(spark: SparkSession, root: str, run_date=None, out: str | None = None,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Run both refreshes for one run date and report each merge."""
    target = out or scratch_path(spark, "daily-refresh")
    report = run_daily_refresh(spark, root, target, run_date, profile)
    rows = [(r["stage"], r["batch_rows"], r["inserted"], r["updated"], r["rejected"]) for r in report]
    return spark.createDataFrame(rows, DAILY_REPORT_SCHEMA)


# ---------------------------------------------------------------------------
# fetch plan


def fetch_plan(spark: SparkSession, root: str, run_date=None,
               profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every page URL one run needs, whether a usable capture exists, and attempts so far."""
    snaps, d = _inputs(spark, root, run_date)
    listed = tables.read_product_list(spark, root).where(F.col("Product").isNotNull()) \
        .select(F.col("Product").alias("pid")).distinct()
    stored = review_products(tables.read_catalog(spark, root))
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    kinds = F.array(
        F.struct(F.lit("search").alias("page_kind"), null_str.alias("review_type")),
        F.struct(F.lit("product").alias("page_kind"), null_str.alias("review_type")),
        F.struct(F.lit("header").alias("page_kind"), F.lit("positive").alias("review_type")),
        F.struct(F.lit("header").alias("page_kind"), F.lit("negative").alias("review_type")))
    listed_pages = listed.select("pid", F.inline(kinds)).withColumn("page_no", null_int)
    header_kinds = F.array(F.lit("positive"), F.lit("negative"))
    stored_headers = stored.select("pid", F.lit("header").alias("page_kind"),
                                   F.explode(header_kinds).alias("review_type"),
                                   null_int.alias("page_no"))
    totals = RP.list_totals(X.header_pages(snaps, profile, d)).join(stored, "pid", "left_semi")
    list_pages = RP.plan_review_pages(totals, profile).select(
        "pid", F.lit("list").alias("page_kind"), "review_type", "page_no")
    wanted = listed_pages.unionByName(stored_headers).unionByName(list_pages)
    url = (F.when(F.col("page_kind") == "search", urls.search_url(F.col("pid"), profile))
           .when(F.col("page_kind") == "product", urls.product_url(F.col("pid"), profile))
           .otherwise(urls.list_url(F.col("pid"), F.col("review_type"), F.col("page_no"), profile)))
    pages = (wanted.withColumn("url", url)
             .groupBy("url").agg(F.min_by(F.struct("pid", "page_kind", "review_type", "page_no"),
                                          F.col("page_kind")).alias("w"))
             .select("w.*", "url"))
    run = snaps.where(F.col("run_date") == F.lit(d))
    kind = checks.page_kind(F.col("url"), profile)
    usable = ((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("attempt") <= P.MAX_ATTEMPTS)
              & (F.when(kind.isin("header", "list"), checks.content_element_present(kind, F.col("html"), profile))
                 .otherwise(F.lit(True))))
    seen = (run.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"),
                                   F.max(F.when(usable, True).otherwise(False)).alias("captured")))
    return (pages.join(seen, "url", "left")
            .select("pid", "page_kind", "review_type", "page_no", "url",
                    F.coalesce("captured", F.lit(False)).alias("captured"),
                    F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts")))


def still_to_fetch(plan: DataFrame) -> DataFrame:
    """The URLs of a fetch plan without a usable capture."""
    return plan.where(~F.col("captured")).select("url", "pid", "page_kind", "review_type", "page_no", "attempts")


def pages_to_fetch(spark: SparkSession, root: str, run_date=None,
                   profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """The pages one run still needs, for an external fetcher: no usable capture yet."""
    return still_to_fetch(fetch_plan(spark, root, run_date, profile))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests to check the queries above on small tables.


def _review_batch_sql() -> str:
    from shelfspark.plans.captures import _typed_reviews_body

    return f"""{_typed_reviews_body()},
d AS (SELECT max(run_date) AS d FROM snapshots),
prods AS (SELECT DISTINCT pid FROM catalog WHERE platform = '{P.PLATFORM}' AND pid IS NOT NULL),
readable AS (SELECT t.* FROM typed t, d
         WHERE t.run_date = d.d AND t.star IS NOT NULL AND t.date IS NOT NULL
           AND t.pid IN (SELECT pid FROM prods)),
batch AS (SELECT * FROM readable QUALIFY row_number() OVER (
            PARTITION BY id, comment, pid
            ORDER BY (review_type = 'negative') DESC, page_no DESC, position DESC) = 1)"""


REVIEW_REFRESH_SQL = f"""
WITH {_review_batch_sql()}
SELECT {", ".join(S.REVIEW_FIELDS)} FROM batch
"""

NEW_REVIEWS_DELTA_SQL = f"""
WITH {_review_batch_sql()},
fresh AS (SELECT * FROM batch b
          WHERE NOT EXISTS (SELECT 1 FROM review_store r WHERE r.id = b.id AND r.pid = b.pid))
SELECT id, pid, review_type, star, date, comment FROM fresh
QUALIFY row_number() OVER (PARTITION BY id, pid
                           ORDER BY (review_type = 'negative') DESC, page_no DESC, position DESC) = 1
"""

REVIEW_EXPORT_SQL = f"""
WITH {_review_batch_sql()}
SELECT {", ".join(S.REVIEW_FIELDS)}, strftime(date, '%Y-%m') AS month FROM batch
"""
