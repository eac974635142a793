"""Refreshes with the readings of older stored results, for side-by-side checks.

Older results lost data: review counts of 1,000 or more were cut to three
digits, star shares and review fields moved up where one was missing, only
some datelines were understood, and one unreadable review cost a product all
reviews of the run.  These queries read captured pages in the same way.  They
change no stored table; what they lose is written with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import schemas as S
from shelfspark.operators import extract as X
from shelfspark.operators import review_pages as RP
from shelfspark.plans.refresh import last_read, product_batch, review_products
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import materialize, scratch_path
from shelfspark.sources import tables, versions


def legacy_products(spark: SparkSession, root: str, run_date=None, profile: SiteProfile = DEFAULT_PROFILE,
                    rejects: str | None = None) -> DataFrame:
    """One run's product batch; rejected products (pid, url, stage, reason) go to the table ``rejects``."""
    snaps = tables.read_snapshots(spark, root)
    d = tables.resolve_run_date(snaps, run_date)
    batch, lost, _ = product_batch(spark, tables.read_product_list(spark, root), snaps, d, profile, compat=True)
    versions.write_version(lost.select("pid", "url", "stage", "reason"), rejects or scratch_path(spark, "legacy-product-rejects"))
    return batch


def _first_fault(reviews: DataFrame) -> DataFrame:
    """(run_date, pid, reason) of the products that lose all their reviews of a run."""
    untitled = (F.col("review_type") == "positive") & F.col("title_text").isNull()
    faults = {f: F.col(f).isNull() for f in ("id", "comment", "star", "date", "model")} | {"title": untitled}
    reason = F.coalesce(*(F.when(missing, f"bad_{name}") for name, missing in faults.items()))
    return reviews.select("run_date", "pid", reason.alias("reason")).where(F.col("reason").isNotNull())


def legacy_reviews(spark: SparkSession, root: str, profile: SiteProfile = DEFAULT_PROFILE,
                   rejects: str | None = None) -> DataFrame:
    """Every run's reviews of the mall's stored products; lost products (run_date, pid, reason) go to ``rejects``."""
    snaps, products = tables.read_snapshots(spark, root), review_products(tables.read_catalog(spark, root))
    totals = RP.list_totals(X.header_pages(snaps, profile), compat=True)
    totals = materialize(totals.join(products, "pid", "left_semi"), "list-totals")
    pages = X.review_pages(snaps, profile, once=True).withColumn("reviews", RP.side_by_side(F.col("reviews")))
    pages = materialize(pages, "list-pages")
    marked = RP.kept_pages(RP.plan_review_pages(totals, profile), RP.first_good_attempts(pages))
    reviews = materialize(RP.type_reviews(RP.review_rows(pages, marked), profile, compat=True), "legacy-reviews")
    uncounted = totals.where(F.col("n").isNull()).select("run_date", "pid", F.lit("bad_review_total").alias("reason"))
    lost = _first_fault(reviews).unionByName(uncounted).groupBy("run_date", "pid").agg(F.min("reason").alias("reason"))
    lost = spark.read.parquet(versions.write_version(lost, rejects or scratch_path(spark, "legacy-review-rejects")))
    kept = reviews.join(lost, ["run_date", "pid"], "left_anti")
    return last_read(kept, ("run_date", *S.REVIEW_KEY)).select("run_date", *S.REVIEW_FIELDS)
