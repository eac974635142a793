"""Refresh properties: outcomes account for every line, merges are idempotent."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir
from shelfspark import schemas as S
from shelfspark.operators import review_pages as RP
from shelfspark.plans import captures as C
from shelfspark.plans import refresh as R
from shelfspark.plans import review_store
from shelfspark.sources import tables, versions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_listed_line_has_one_outcome(spark, folder):
    root = data_dir(folder)
    out = R.listing_outcomes(spark, root)
    plist = tables.read_product_list(spark, root)
    assert out.count() == plist.count() == out.select("line_no").distinct().count()
    kept = {r["Product"] for r in out.where("outcome = 'kept'").collect()}
    batch = {r["pid"] for r in R.product_refresh(spark, root).collect()}
    assert kept == batch
    rejected = out.where("outcome = 'rejected'")
    assert rejected.where(F.col("stage").isNull() | F.col("reason").isNull()).count() == 0
    report = {(r["stage"], r["reason"]): r["n"] for r in R.reject_report(spark, root).collect()
              if r["stage"] in ("search", "product")}
    listed = {(r["stage"], r["reason"]): r["n"] for r in
              rejected.groupBy("stage", "reason").agg(F.count("*").alias("n")).collect()}
    assert report == listed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_batch_shape(spark, folder):
    batch = R.product_refresh(spark, data_dir(folder))
    assert batch.columns == list(S.PRODUCT_FIELDS)
    assert batch.count() == batch.select("platform", "item_url").distinct().count()
    root = data_dir(folder)
    d = tables.latest_run_date(tables.read_snapshots(spark, root))
    counts = (C.polarity_counts(spark, root).where(F.col("run_date") == F.lit(d))
              .select("pid", F.col("pos_count").alias("p"), F.col("neg_count").alias("q")))
    joined = batch.join(counts, "pid", "left")
    assert joined.where(F.col("p").isNull() & F.col("pos_count").isNotNull() & (F.col("pos_count") != 0)).count() == 0
    assert joined.where(F.col("p").isNotNull() & ~F.col("pos_count").eqNullSafe(F.col("p"))).count() == 0
    assert joined.where(F.col("q").isNotNull() & ~F.col("neg_count").eqNullSafe(F.col("q"))).count() == 0


def test_review_batch_prefers_negative_then_later_pages(spark, monkeypatch):
    """Readable rows made up for the test, as the page readers would give them."""
    places = [("R1", "positive", 3, 1), ("R1", "negative", 1, 1), ("R2", "positive", 1, 2), ("R2", "positive", 2, 1)]
    typed = spark.createDataFrame(places, "id string, review_type string, page_no int, position int").select(
        "*", F.lit("c").alias("comment"), F.lit("P").alias("pid"), F.lit(1.0).alias("star"), F.current_date().alias("date"),
        *(F.lit(None).cast("string").alias(c) for c in ("url", "star_text", "date_text")),
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in S.REVIEWS.fields
          if f.name not in ("id", "comment", "pid", "star", "date", "review_type")))
    lost = spark.createDataFrame([], "pid string, url string, page_no int, first_gap int, attempt int, kept boolean")
    monkeypatch.setattr(R, "typed_review_rows", lambda *a, **k: (typed, lost))
    batch, _ = R.review_batch(spark, tables.read_catalog(spark, data_dir("odd")), None, None)
    assert {(r.id, r.review_type, r.page_no) for r in batch.collect()} == {("R1", "negative", 1), ("R2", "positive", 2)}


def test_daily_refresh_keeps_earlier_runs_and_resumes(spark, monkeypatch):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="daily-")
    first = R.run_daily_refresh(spark, root, out, "2026-05-18")
    for stage in first:
        assert stage["batch_rows"] == stage["inserted"] + stage["updated"]
    held = versions.read_latest(spark, f"{out}/review_store").select("id", "pid", "comment")
    # The next run stops after its table is written, before that is noted.
    mark = versions.write_marker

    def stop(spark, folder, name, text=""):
        if name == "_reviews_done":
            raise RuntimeError("stopped")
        mark(spark, folder, name, text)

    with monkeypatch.context() as m:
        m.setattr(versions, "write_marker", stop)
        with pytest.raises(RuntimeError):
            R.run_daily_refresh(spark, root, out, "2026-05-25")
    R.run_daily_refresh(spark, root, out, "2026-05-25")
    for table in ("catalog", "review_store"):
        assert versions.committed_versions(spark, f"{out}/{table}") == [0, 1]
    now = versions.read_latest(spark, f"{out}/review_store").select("id", "pid", "comment")
    assert held.exceptAll(now).count() == 0
    again = R.run_daily_refresh(spark, root, out, "2026-05-25")
    assert [s["inserted"] for s in again] == [0, 0]


def test_a_resumed_run_keeps_what_others_wrote_meanwhile(spark, monkeypatch, tmp_path):
    root, out = data_dir("odd"), str(tmp_path)
    write = versions.write_version

    def stop(df, table, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versions, "write_version", stop)
        with pytest.raises(RuntimeError):
            R.refresh_products(spark, root, "2026-05-25", out)
    R.refresh_products(spark, root, "2026-05-18", out)
    other = versions.read_latest(spark, f"{out}/catalog").select("platform", "item_url")
    # The first run goes on, and is stopped again once its version is committed.
    mark = versions.write_marker
    with monkeypatch.context() as m:
        m.setattr(versions, "write_marker", lambda s, d, name, text="": stop(s, d) if name == "_products_done" else mark(s, d, name, text))
        with pytest.raises(RuntimeError):
            R.refresh_products(spark, root, "2026-05-25", out)
    assert versions.committed_versions(spark, f"{out}/catalog") == [0, 1]
    R.refresh_products(spark, root, "2026-05-11", out)
    newest = versions.read_latest(spark, f"{out}/catalog")
    batch = R.refresh_products(spark, root, "2026-05-25", out)
    assert versions.committed_versions(spark, f"{out}/catalog") == [0, 1, 2] and write is versions.write_version
    held = newest.select("platform", "item_url")
    assert other.exceptAll(held).count() == 0 and batch.select("platform", "item_url").exceptAll(held).count() == 0
    note = versions.version_notes(spark, f"{out}/catalog")[1]["counts"]
    assert note["batch_rows"] == batch.count() == note["inserted"] + note["updated"]
    assert note["stored_rows"] == other.count() + note["inserted"]


def test_implausible_counts_stay_readable_but_plan_no_pages(spark):
    headers = spark.createDataFrame([("p", "positive", 1, "1 グローバル評価 | 99,000,000,000 グローバルレビュー")],
                                    "pid string, review_type string, attempt int, header_text string").withColumn("run_date", F.current_date())
    totals = RP.list_totals(headers)
    assert totals.first()["n"] == 99_000_000_000 and RP.plan_review_pages(totals).count() == 0


def test_documents_of_uneven_types(spark, tmp_path):
    """Documents made up for the test."""
    (tmp_path / "d.json").write_text(
        '{"_id":{"$oid":"a"},"pid":"B0 ","creatDate":{"$date":{"$numberLong":"1777852800000"}},"review_count":12.0,"star1":NaN,"tags":[]}\n'
        '{"tags":["x",null,"x"],"title":"a\\nb","review_count":{"$numberInt":"7"},"average_star":{"$numberDouble":"NaN"},"point":5,'
        '"creatDate":"2026-05-04","_id":"b","star1":"none"}\n', encoding="utf-8")
    a, b = tables.read_catalog_documents(spark, str(tmp_path / "d.json")).orderBy("_id").collect()
    assert (a._id, a.pid, str(a.creatDate), a.review_count, a.star1, a.tags, a.title) == ("a", "B0 ", "2026-05-04", 12, None, [], None)
    assert (b._id, str(b.creatDate), b.review_count, b.average_star, b.point, b.tags, b.title, b.star1) == \
        ("b", "2026-05-04", 7, None, "5", ["x", None, "x"], "a\nb", None)


def test_products_from_a_csv_list(spark, tmp_path):
    root = data_dir("odd")
    (tmp_path / "list.csv").write_text('Product,Item\n0123456789,"Watch 5"" band, blue"\nB000000001,\n', encoding="utf-8")
    listed = tables.read_seeds_csv(spark, str(tmp_path / "list.csv"))
    assert [tuple(r)[:2] for r in listed.orderBy("line_no").collect()] == [("0123456789", 'Watch 5" band, blue'), ("B000000001", None)]
    assert R.refresh_products(spark, root, product_list=listed).count() == 0


def test_a_list_in_several_files_is_numbered_as_one(spark, tmp_path):
    rows = [(f"P{i}", f"item {i}\nsecond line" if i % 3 else None) for i in range(60)]
    start = 0
    for name, n in (("a.csv", 2), ("b.csv", 40), ("c.csv", 0), ("d.csv", 18)):
        lines = "".join(f'{p},"{item}"\n' if item else f"{p},\n" for p, item in rows[start:start + n])
        (tmp_path / name).write_text("Product,Item\n" + lines, encoding="utf-8")
        start += n
    got = tables.read_seeds_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(rows, start=1)]


def test_pseudonym_key_stays_out_of_plans(spark):
    masked = review_store.review_pii_mask(spark, data_dir("odd"), key="secret-made-up")
    assert "secret-made-up" not in masked._jdf.queryExecution().toString()
    names = {r[0] for r in masked.select("name").collect()}
    assert names == {r[0] for r in review_store.review_pii_mask(spark, data_dir("odd"), key="secret-made-up").select("name").collect()}


def test_reject_rows_add_up_to_the_report(spark):
    root = data_dir("odd")
    rows = R.run_rejects(spark, root)
    counted = {(r["stage"], r["reason"]): r["n"] for r in
               rows.groupBy("stage", "reason").agg(F.count("*").alias("n")).collect()}
    report = {(r["stage"], r["reason"]): r["n"] for r in R.reject_report(spark, root).collect()}
    assert counted == report


def test_pages_to_fetch_are_the_uncaptured_plan(spark):
    root = data_dir("odd")
    plan = R.fetch_plan(spark, root)
    todo = R.pages_to_fetch(spark, root)
    assert todo.count() == plan.where(~F.col("captured")).count()
    assert plan.count() == plan.select("url").distinct().count()
