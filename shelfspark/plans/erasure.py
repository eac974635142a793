"""Erasing reviews from the review store and from the captured pages they came from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions.pages import blank_reviews
from shelfspark.operators import extract as X
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import materialize, scratch_path, ship_package
from shelfspark.sources import tables


@F.pandas_udf(T.StringType())
def _blanked(html: pd.Series, ids: pd.Series) -> pd.Series:
    return pd.Series([None if page is None else blank_reviews(page, set(gone)) for page, gone in zip(html, ids)], dtype=object)


def erase_reviews(spark: SparkSession, root: str, ids: DataFrame, out: str | None = None,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Write ``out/review_store.parquet`` and ``out/snapshots.parquet`` without the reviews of ``ids`` (column ``id``).

    Captured pages keep an empty block in place of each erased review, so that
    a page that held no others does not end its list, and repeating a refresh
    from them does not bring the review back (it sets the empty block aside
    as ``bad_star``).  Everything else stays as it is,
    the given tables too; a parse store filled from the old captures must be
    thrown away with them.  Returns each id with the stored rows and the
    captures that held it.
    """
    out = out or scratch_path(spark, "erased-reviews")
    asked = materialize(ids.select("id").where("id IS NOT NULL").distinct(), "ids-to-erase")
    store, snaps = tables.read_review_store(spark, root), tables.read_snapshots(spark, root)
    store.join(asked, "id", "left_anti").select(*store.columns).write.parquet(tables.table_path(out, "review_store"))

    listed = X.review_pages(snaps, profile).select(*X.CAPTURE_KEY, F.explode("reviews.id").alias("id"))
    found = materialize(listed.join(asked, "id", "left_semi").distinct(), "captured-reviews-to-erase")
    gone = found.groupBy(*X.CAPTURE_KEY).agg(F.collect_list("id").alias("_gone"))
    ship_package(spark)
    held = F.col("_gone").isNotNull()
    # Only pages that change go through Python.
    html = F.when(held, _blanked(F.when(held, F.col("html")), F.coalesce("_gone", F.array().cast("array<string>")))).otherwise(F.col("html"))
    (snaps.join(gone, list(X.CAPTURE_KEY), "left").withColumn("html", html).select(*snaps.columns)
     .write.parquet(tables.table_path(out, "snapshots")))

    stored = store.join(asked, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("stored_rows"))
    captures = found.groupBy("id").agg(F.count(F.lit(1)).alias("captures"))
    return asked.join(stored, "id", "left").join(captures, "id", "left").select(
        "id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_rows", "captures")))
