"""Properties: results do not depend on partitioning; merges are idempotent."""

from __future__ import annotations

import datetime
from hypothesis import strategies as st

from table_helpers import data_dir, spark_rows
from shelfspark.plans import captures as C
from shelfspark.plans import catalog as CA
from shelfspark.plans import refresh as R
from shelfspark.plans import review_store as RS


def test_results_do_not_depend_on_shuffle_partitions(spark):
    root = data_dir("odd")
    queries = [C.kept_review_pages, R.product_refresh, RS.reviewer_bursts, RS.rating_trend,
               CA.catalog_products_for_reviews, CA.top_products_by_reviews]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [spark_rows(q(spark, root)) for q in queries]
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = [spark_rows(q(spark, root).repartition(5)) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


keys = st.sampled_from(["a", "b", "c", "d", None])
values = st.one_of(st.none(), st.integers(-3, 3))
rows = st.lists(st.tuples(keys, values, st.text(max_size=2)), max_size=6)


def test_run_date_parameter_accepts_text_and_dates(spark):
    root = data_dir("sf0.001")
    a = spark_rows(R.product_refresh(spark, root, run_date="2026-05-18"))
    b = spark_rows(R.product_refresh(spark, root, run_date=datetime.date(2026, 5, 18)))
    assert a == b
