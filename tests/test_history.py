"""Replays, the page archive, listing status, family report and complaint themes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shelfspark.plans import learning, review_store
from shelfspark.plans.captures import typed_reviews
from shelfspark.sources import tables
from table_helpers import data_dir, duck, spark_rows, sql_rows


FAMILY_TOTALS_SQL = f"""
WITH {review_store.CURRENT_SQL}
SELECT date_trunc('month', date)::DATE AS month, count(*) AS reviews, count(DISTINCT pid) AS products,
       avg(star) AS mean_star, avg((review_type = 'negative')::INT) AS critical_share
FROM cur WHERE date IS NOT NULL AND star IS NOT NULL GROUP BY GROUPING SETS ((1), ())
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_family_report_totals(spark, folder):
    root = data_dir(folder)
    report = review_store.family_review_report(spark, root)
    totals = report.where("series is null").drop("series")
    assert spark_rows(totals) == sql_rows(duck(root), FAMILY_TOTALS_SQL, totals.columns)
    assert report.where("series is not null and month is not null").agg(F.sum("reviews")).first() == \
        report.where("series is null and month is null").select("reviews").first()


def test_complaint_themes(spark):
    rows = learning.complaint_themes(spark, data_dir("sf0.001"), themes=4).collect()
    assert {r.theme for r in rows} == set(range(4)) and all(r.terms for r in rows)
    for series in {r.series for r in rows}:
        assert sum(r.weight for r in rows if r.series == series) == pytest.approx(1)
