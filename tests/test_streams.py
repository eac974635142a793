"""Streams drained to the end equal the batch queries over the whole table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_helpers import data_dir, spark_rows
from shelfspark.plans import captures as C
from shelfspark.streaming import captures as S


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_stream_equals_typed_reviews(spark, folder):
    root = data_dir(folder)
    out = tempfile.mkdtemp(prefix="stream-")
    streamed = S.snapshot_stream_reviews(spark, root, out=out)
    batch = C.typed_reviews(spark, root).select(*S.TYPED_SCHEMA.fieldNames())
    assert spark_rows(streamed) == spark_rows(batch)
    again = S.snapshot_stream_reviews(spark, root, out=out)
    assert spark_rows(again) == spark_rows(batch)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_review_stream(spark, folder):
    root = data_dir(folder)
    out = tempfile.mkdtemp(prefix="stream-")
    got = S.daily_review_stream(spark, root, out=out)
    typed = C.typed_reviews(spark, root)
    want = (typed.select("id", "pid", "review_type", "date").distinct()
            .groupBy("date", "review_type").agg(F.count("*").alias("reviews")))
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_stream_keeps_latest_run(spark, folder):
    root = data_dir(folder)
    got = S.snapshot_stream_products(spark, root, out=tempfile.mkdtemp(prefix="stream-"))
    kept = C.product_records(spark, root).where("kept")
    cols = [c for c in kept.columns if c != "pid"]
    want = (kept.groupBy("pid").agg(F.max_by(F.struct(*cols), "run_date").alias("r"))
            .select("pid", "r.*").select(*kept.columns))
    assert spark_rows(got.select(*kept.columns)) == spark_rows(want)


def _split_by_capture_time(spark, folder, parts, out):
    """Copy the snapshots into ``parts`` files in capture-time order (made-up arrival)."""
    import glob
    import shutil

    from pyspark.sql import Window

    snaps = spark.read.parquet(f"{data_dir(folder)}/snapshots.parquet")
    ordered = snaps.withColumn("slot", F.ntile(parts).over(Window.orderBy("fetched_at", "url", "attempt")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("slot") == i).drop("slot").coalesce(1)
         .write.mode("overwrite").parquet(f"{out}/part{i:03d}"))
        src = glob.glob(f"{out}/part{i:03d}/*.parquet")[0]
        shutil.copy(src, f"{out}/snapshots_{i:03d}.parquet")


def test_review_stream_over_many_batches_and_a_restart(spark):
    import os

    folder = "odd"
    staged = tempfile.mkdtemp(prefix="arrivals-")
    _split_by_capture_time(spark, folder, 6, staged)
    live = tempfile.mkdtemp(prefix="live-")
    state = tempfile.mkdtemp(prefix="stream-")
    files = sorted(f for f in os.listdir(staged) if f.startswith("snapshots_"))
    import shutil

    for f in files[:3]:
        shutil.copy(f"{staged}/{f}", f"{live}/{f}")
    S.ingest_review_stream(spark, live, out=state, max_files_per_trigger=1)
    partial = spark_rows(S.snapshot_stream_reviews(spark, live, out=state))
    for f in files[3:]:
        shutil.copy(f"{staged}/{f}", f"{live}/{f}")
    final = spark_rows(S.snapshot_stream_reviews(spark, live, out=state, max_files_per_trigger=1))
    assert len([p for p in os.listdir(f"{state}/out") if p.startswith("batch=")]) == len(files)
    batch = spark_rows(C.typed_reviews(spark, data_dir(folder)).select(*S.TYPED_SCHEMA.fieldNames()))
    assert final == batch
    assert set(partial) <= set(final)


def test_streams_read_a_folder_of_part_files(spark, tmp_path):
    root = data_dir("sf0.001")
    spark.read.parquet(f"{root}/snapshots.parquet").repartition(3).write.parquet(str(tmp_path / "snapshots.parquet"))
    got = S.hourly_capture_stream(spark, str(tmp_path), out=str(tmp_path / "parts"))
    want = S.hourly_capture_stream(spark, root, out=str(tmp_path / "file"))
    assert got.count() > 0 and spark_rows(got) == spark_rows(want)


def test_product_stream_over_many_batches_and_a_restart(spark, tmp_path):
    import shutil

    staged, live, state = tmp_path / "staged", tmp_path / "live", str(tmp_path / "state")
    staged.mkdir()
    live.mkdir()
    _split_by_capture_time(spark, "odd", 4, staged)
    files = sorted(staged.glob("snapshots_*"))
    for some in (files[:2], files[2:], []):
        for f in some:
            shutil.copy(f, live)
        got = S.snapshot_stream_products(spark, str(live), out=state, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(S.latest_per_pid(C.product_records(spark, data_dir("odd")).where("kept")))
