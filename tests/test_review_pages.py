"""First good attempt, page plan and kept-page rules on made-up captures."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from pagegen import CAPTCHA, RUN, header_html, list_html, list_url, review_block, row, write_snapshots
from shelfspark.operators import extract as X
from shelfspark.operators import review_pages as RP
from shelfspark.plans import captures as C
from shelfspark.plans.refresh import review_batch
from shelfspark.sources import tables
from shelfspark.streaming.captures import run_until_drained, snapshot_stream


def blocks(prefix, n, **kw):
    return [review_block(f"{prefix}{i:02d}", **kw) for i in range(n)]


def scenario(spark, tmp_path):
    p = "B0TEST0001"
    rows = [
        row(list_url(p, "positive"), header_html(25), 1),
        row(list_url(p, "positive", 1), CAPTCHA, 1),
        row(list_url(p, "positive", 1), "<html><body>Service Unavailable</body></html>", 2, status=503),
        row(list_url(p, "positive", 1), list_html(blocks("RA", 10)), 3),
        row(list_url(p, "positive", 2), list_html(blocks("RB", 10)), 1),
        row(list_url(p, "positive", 2), list_html(blocks("RB", 10)), 1),
        row(list_url(p, "positive", 3), list_html(blocks("RC", 5)), 9),
        row(list_url(p, "negative"), header_html(31), 1),
        row(list_url(p, "negative", 1), list_html(blocks("RD", 9) + [review_block("RDX", date="2021年2月30日")]), 1),
        row(list_url(p, "negative", 2), list_html([]), 1),
        row(list_url(p, "negative", 3), list_html(blocks("RE", 10)), 1),
    ]
    return write_snapshots(spark, rows, str(tmp_path))


def test_first_good_attempt_and_kept_pages(spark, tmp_path):
    root = scenario(spark, tmp_path)
    good = {(r["review_type"], r["page_no"]): r["attempt"] for r in C.first_good_attempt(spark, root).collect()}
    assert good == {("positive", 1): 3, ("positive", 2): 1, ("negative", 1): 1, ("negative", 2): 1,
                    ("negative", 3): 1}
    plan = {(r["review_type"], r["page_no"]) for r in C.review_page_plan(spark, root).collect()}
    assert plan == {("positive", 1), ("positive", 2), ("positive", 3),
                    ("negative", 1), ("negative", 2), ("negative", 3), ("negative", 4)}
    kept = {(r["review_type"], r["page_no"]): (r["attempt"], r["n_reviews"])
            for r in C.kept_review_pages(spark, root).collect()}
    assert kept == {("positive", 1): (3, 10), ("positive", 2): (1, 10), ("negative", 1): (1, 10)}


def test_typed_reviews_leave_out_only_the_bad_review(spark, tmp_path):
    root = scenario(spark, tmp_path)
    typed = C.typed_reviews(spark, root)
    ids = sorted(r["id"] for r in typed.collect())
    assert len(ids) == 29 and "RDX" not in ids and len(set(ids)) == 29


def test_review_rejects(spark, tmp_path):
    root = scenario(spark, tmp_path)
    catalog = spark.createDataFrame([("Amazon", "u", "B0TEST0001")], "platform string, item_url string, pid string")
    snaps = tables.read_snapshots(spark, root)
    batch, rejects = review_batch(spark, catalog, snaps, snaps.agg(F.max("run_date")).first()[0])
    counts = {(r["stage"], r["reason"]): r["n"] for r in
              rejects.groupBy("stage", "reason").agg(F.count("*").alias("n")).collect()}
    assert counts == {("list", "page_missing"): 1, ("list", "page_cut"): 2, ("review", "bad_date"): 1}
    assert batch.count() == 29


def test_list_pages_are_parsed_once_per_plan(spark, tmp_path):
    root = scenario(spark, tmp_path)
    typed = C.typed_reviews(spark, root)
    # The parsed pages are already written; the plan that reads them parses nothing.
    assert "MapInArrow" not in typed._jdf.queryExecution().executedPlan().toString()
    assert typed.count() == 29


def test_repeated_captures_are_read_once_without_moving_reviews(spark, tmp_path):
    reviews = C.extract_reviews(spark, scenario(spark, tmp_path))
    assert "Exchange" not in reviews._jdf.queryExecution().executedPlan().toString().split("MapInArrow")[0]
    assert reviews.where("id LIKE 'RB%'").count() == 10


def test_planned_pages_are_never_broadcast(spark):
    """A list may have any number of pages, however small the table of lists looks."""
    totals = spark.createDataFrame([(RUN, "B0TEST0001", "positive", 25)], "run_date date, pid string, review_type string, n long")
    good = spark.createDataFrame([(RUN, list_url("B0TEST0001", "positive", 1), 1, 9)],
                                 "run_date date, url string, attempt int, n_reviews int")
    kept = RP.kept_pages(RP.plan_review_pages(totals), good).where("kept AND ok")
    joins = re.findall(r"(\w+Join) \[run_date#\d+, url#\d+\]", kept._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {"SortMergeJoin"}


def test_pages_of_one_row_group_are_parsed_in_several_tasks(spark, tmp_path):
    """Made-up pages that hardly compress, stored so that a single task reads them all."""
    noise = np.random.default_rng(1)
    rows = [row(list_url("B0TEST0001", "positive", n), list_html([f"<p>{noise.bytes(100_000).hex()}</p>"]), 1)
            for n in range(1, 41)]
    write_snapshots(spark, rows, str(tmp_path))
    snapshots = tables.read_snapshots(spark, str(tmp_path)).coalesce(1)
    read = X.review_pages(snapshots).select("page_no", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_no for r in read) == list(range(1, 41))
    assert len({r.task for r in read}) > 1


def test_streamed_pages_of_one_row_group_are_parsed_in_several_tasks(spark, tmp_path):
    """Made-up pages that hardly compress, as above, arriving in one file."""
    noise, read = np.random.default_rng(1), []
    rows = [row(list_url("B0TEST0001", "positive", n), list_html([f"<p>{noise.bytes(100_000).hex()}</p>"]), 1)
            for n in range(1, 41)]
    write_snapshots(spark, rows, str(tmp_path))
    pages = X.review_pages(snapshot_stream(spark, str(tmp_path))).select("page_no", F.spark_partition_id().alias("task"))
    run_until_drained(pages, str(tmp_path / "stream"), lambda batch, _: read.extend(batch.collect()))
    assert sorted(r.page_no for r in read) == list(range(1, 41))
    assert len({r.task for r in read}) > 1
