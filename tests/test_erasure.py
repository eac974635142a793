"""Erased reviews are gone from the store and the captures, and nothing else is."""

from __future__ import annotations

from pyspark.sql import functions as F

import pagegen as G
from shelfspark.functions.pages import blank_reviews, read_review_page
from shelfspark.plans import captures
from shelfspark.plans.erasure import erase_reviews
from shelfspark.sources import tables
from table_helpers import data_dir, spark_rows


def test_erasure_of_every_seventh_review_and_an_unknown_one(spark, tmp_path):
    root, out, again = data_dir("odd"), str(tmp_path / "out"), str(tmp_path / "again")
    before = captures.extract_reviews(spark, root)
    store = tables.read_review_store(spark, root)
    some = before.select("id").union(store.select("id")).where(F.crc32("id") % 7 == 0).distinct()
    ids = {r.id for r in some.collect()} | {"nobody"}
    asked = spark.createDataFrame([(i,) for i in [*ids, "nobody", None]], "id string")

    report = {r.id: (r.stored_rows, r.captures) for r in erase_reviews(spark, root, asked, out).collect()}
    stored = [r.id for r in store.select("id").collect()]
    seen = [r.id for r in before.select("id", "url", "run_date", "attempt").distinct().collect()]
    assert report == {i: (stored.count(i), seen.count(i)) for i in ids} and report["nobody"] == (0, 0)

    assert spark_rows(tables.read_review_store(spark, out)) == spark_rows(store.where(~F.col("id").isin(*ids)))
    typed = captures.typed_reviews(spark, root)
    assert spark_rows(captures.typed_reviews(spark, out)) == spark_rows(typed.where(~F.col("id").isin(*ids)))
    pages, cleaned = tables.read_snapshots(spark, root), tables.read_snapshots(spark, out)
    assert spark_rows(pages.drop("html")) == spark_rows(cleaned.drop("html"))
    left = "".join(r.html or "" for r in cleaned.select("html").collect())
    assert not [i for i in ids if i in left]
    rest = erase_reviews(spark, out, asked, again).agg(F.sum("stored_rows"), F.sum("captures")).first()
    assert tuple(rest) == (0, 0)
    assert spark_rows(tables.read_snapshots(spark, again)) == spark_rows(cleaned)


def test_blanked_pages_keep_positions():
    blocks = [G.review_block(f"R{i}", body=f"text {i}") for i in range(4)]
    page = G.list_html(blocks)
    assert blank_reviews(page, {"R9"}) == page
    for html in (page, G.list_html([b.removesuffix("</div>") for b in blocks])):  # the second leaves all reviews open
        was, now = read_review_page(html)[1], read_review_page(blank_reviews(html, {"R0", "R2"}))[1]
        assert [r["id"] for r in now] == [None, "R1", None, "R3"]
        assert now[1::2] == was[1::2] and now[0]["star_text"] is now[2]["date_text"] is None
        assert "text 2" not in blank_reviews(html, {"R0", "R2"})


def test_a_page_of_erased_reviews_does_not_end_its_list(spark, tmp_path):
    rows = [G.row(G.list_url("P1", "positive"), G.header_html(20), 1),
            G.row(G.list_url("P1", "positive", 1), G.list_html([G.review_block("R1")]), 1),
            G.row(G.list_url("P1", "positive", 2), G.list_html([G.review_block("R2")]), 1)]
    root = G.write_snapshots(spark, rows, str(tmp_path / "in"))
    spark.createDataFrame([], "_id string, id string, pid string").write.parquet(f"{root}/review_store.parquet")
    erase_reviews(spark, root, spark.createDataFrame([("R1",)], "id string"), str(tmp_path / "out"))
    assert [r.id for r in captures.typed_reviews(spark, str(tmp_path / "out")).collect()] == ["R2"]
