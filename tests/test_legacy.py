"""Legacy readings of page values, on made-up pages."""

from __future__ import annotations

import datetime

from pagegen import BASE, header_html, list_html, list_url, review_block, row, write_snapshots
from table_helpers import data_dir

from shelfspark.plans import legacy, refresh
from shelfspark.profile import PLATFORM


def _run(spark, tmp_path, rows, pids):
    spark.createDataFrame([(PLATFORM, p) for p in pids], "platform string, pid string").write.parquet(f"{tmp_path}/catalog.parquet")
    root = write_snapshots(spark, rows, str(tmp_path))
    found = legacy.legacy_reviews(spark, root, rejects=f"{tmp_path}/lost")
    lost = spark.read.parquet(f"{tmp_path}/lost/*")
    return {(r.pid, r.id): r for r in found.collect()}, {r.pid: r.reason for r in lost.collect()}


def _block(rid, variant="色: 黒", **kwargs):
    """A review with a variant strip, or without one if it is None."""
    strip = f'<div class="a-row a-spacing-mini review-data review-format-strip">{variant}</div>' if variant else ""
    return review_block(rid, **kwargs).replace("<span class=\"review-date\"", strip + "<span class=\"review-date\"")


def test_missing_values_move_later_ones_up(spark, tmp_path):
    title = '<a class="review-title-content"><span>T</span></a>'
    untitled = _block("R1", star="5つ星のうち1.0").replace(title, "")
    titled = _block("R2", star="5つ星のうち2.0").replace("<span>T</span>", "<span>second</span>")
    nameless = _block("R3").replace('<span class="a-profile-name">名前</span>', "").replace(title, "")
    rows = [row(list_url("P1", "negative"), header_html(3), 1),
            row(list_url("P1", "negative", 1), list_html([untitled, titled, nameless]), 1),
            row(list_url("P2", "positive"), header_html(2), 1),
            row(list_url("P2", "positive", 1), list_html([untitled, titled]), 1)]
    found, lost = _run(spark, tmp_path, rows, ["P1", "P2"])
    assert {k: (r.title, r.star) for k, r in found.items()} == {
        ("P1", "R1"): ("second", 1.0), ("P1", "R2"): ("NO TITLE", 2.0)}
    assert lost == {"P2": "bad_title"}


def test_one_bad_review_loses_the_product(spark, tmp_path):
    rows = []
    for pid, block in (("P1", _block("R1", date="2021年3月5日に英国でレビュー済み")), ("P2", _block("R1", variant=None)),
                       ("P3", _block("R1", date="2021年3月5日にカナダでレビュー済み"))):
        rows += [row(list_url(pid, "positive"), header_html(2), 1), row(list_url(pid, "positive", 1), list_html([_block("R0"), block]), 1),
                 row(list_url(pid, "negative"), header_html(1_000), 1)]
    found, lost = _run(spark, tmp_path, rows, ["P1", "P2", "P3"])
    assert found.keys() == {("P3", "R0"), ("P3", "R1")}
    assert found["P3", "R1"].date == datetime.date(2021, 3, 5)
    assert lost == {"P1": "bad_date", "P2": "bad_model"}


def test_products_differ_only_in_counts_and_shares(spark):
    root = data_dir("odd")
    new = {r.item_url: r.asDict() for r in refresh.product_refresh(spark, root).collect()}
    old = {r.item_url: r.asDict() for r in legacy.legacy_products(spark, root).collect()}
    assert old and old.keys() <= new.keys()
    for url, values in old.items():
        changed = {k for k, v in values.items() if v != new[url][k]}
        assert changed <= {"pos_count", "neg_count", "star1", "star2", "star3", "star4", "star5"}
        for side in ("pos_count", "neg_count"):
            assert values[side] == new[url][side] % 1000


def test_untitled_lines_and_unreadable_counts(spark, tmp_path):
    sample = next(r for r in spark.read.parquet(f"{data_dir('odd')}/snapshots.parquet").where(
        f"url like '{BASE}/dp/%' and status = 200").collect() if r.html and r.html.count("a-text-right a-nowrap") == 5)
    search = next(r for r in spark.read.parquet(f"{data_dir('odd')}/snapshots.parquet").where(
        f"url like '{BASE}/s?k=%' and status = 200").collect() if r.html and "s-result-item" in r.html
        and "a-size-base-plus a-color-base a-text-normal" not in r.html)
    rows = []
    for pid in ("P1", "P2", "P3"):
        rows += [row(f"{BASE}/s?k={pid}", search.html, 1), row(f"{BASE}/dp/{pid}", sample.html, 1)]
    rows.append(row(list_url("P3", "positive"), header_html(5).replace("5 グローバルレビュー", "x グローバルレビュー"), 1))
    root = write_snapshots(spark, rows, str(tmp_path))
    spark.createDataFrame([("P1", None, 1), ("P1", "Second line", 2), ("P2", None, 3), ("P3", "Uncounted", 4)],
                          "Product string, Item string, line_no long").write.parquet(f"{tmp_path}/product_list.parquet")
    found = legacy.legacy_products(spark, root, rejects=f"{tmp_path}/lost").collect()
    assert [(r.pid, r.ori_title) for r in found] == [("P1", "SECOND LINE")]
    lost = {(r.pid, r.stage, r.reason) for r in spark.read.parquet(f"{tmp_path}/lost/*").collect()}
    assert lost == {("P2", "search", "no_title"), ("P3", "product", "bad_review_total")}
