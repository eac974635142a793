"""Structured Streaming over captured pages, arriving in capture-time order.

Each stream reads the snapshots folder as a file stream and processes
micro-batches with ``foreachBatch``.  Exactly-once output comes from the
stream checkpoint plus idempotent writes: batch ``k`` always writes the
folders ``.../batch=k`` (overwritten when Spark replays the batch after a
stop), so a restart neither loses nor repeats rows.  Review lists that are
still incomplete are kept as keyed state, so that a batch costs what it
brings, however many came before it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions import checks, urls
from shelfspark.operators import extract as X
from shelfspark.operators import products as PR
from shelfspark.operators import review_pages as RP
from shelfspark.profile import DEFAULT_PROFILE, SiteProfile
from shelfspark.session import checkpoint_dir
from shelfspark.sources import versions
from shelfspark.streaming.lists import complete_pages

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("html", T.StringType()),
    T.StructField("run_date", T.DateType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
])


def snapshot_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The snapshots table of ``root`` as a stream (new files become new micro-batches).

    Each ``snapshots*.parquet`` may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/snapshots*.parquet")


def stream_folder(spark: SparkSession, name: str, root: str, out: str | None = None) -> str:
    """Where a stream keeps its checkpoint, state tables and output.

    Stable per (query, input folder), so calling the query again resumes
    from the stream checkpoint instead of starting over.
    """
    if out:
        return out
    tag = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{tag}"


def run_until_drained(stream: DataFrame, base: str, per_batch) -> None:
    """Process everything available now, then stop (restartable).

    State lies on the workers' disks and in the checkpoint, not in their memory.
    """
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (stream.writeStream.foreachBatch(per_batch)
                 .option("checkpointLocation", f"{base}/_checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _part(base: str, kind: str, batch_id: int) -> str:
    return f"{base}/{kind}/batch={batch_id}"


def _write(df: DataFrame, base: str, kind: str, batch_id: int) -> None:
    """Write one batch's rows; run-dated tables are partitioned by run_date."""
    writer = df.write.mode("overwrite")
    if "run_date" in df.columns:
        writer = writer.partitionBy("run_date")
    writer.parquet(_part(base, kind, batch_id))


def _read(spark: SparkSession, base: str, kind: str, schema: T.StructType,
          before: int | None = None) -> DataFrame:
    path = f"{base}/{kind}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not versions.exists(spark, path):
        return spark.createDataFrame([], full).drop("batch")
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch").select(*schema.fieldNames())


# ---------------------------------------------------------------------------
# hourly capture counts


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("outcome", T.StringType()),
                              T.StructField("rows", T.LongType())])


def hourly_capture_stream(spark: SparkSession, root: str, out: str | None = None,
                          profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Captures per UTC hour of capture time and outcome, late arrivals included.

    Each micro-batch writes its own partial counts; the result sums them.
    No watermark drops anything, and no streaming state grows with time.
    """
    base = stream_folder(spark, "hourly_capture_stream", root, out)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        kinds = batch.withColumn("page_kind", checks.page_kind(F.col("url"), profile))
        outcome = checks.attempt_outcome(F.col("page_kind"), F.col("html"), F.col("status"), profile)
        counts = (kinds.select(F.window("fetched_at", "1 hour").start.alias("window_start"),
                               outcome.alias("outcome"))
                  .groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("rows")))
        _write(counts, base, "out", batch_id)

    run_until_drained(snapshot_stream(spark, root), base, per_batch)
    parts = _read(spark, base, "out", HOURLY_SCHEMA)
    return parts.groupBy("window_start", "outcome").agg(F.sum("rows").alias("rows"))


# ---------------------------------------------------------------------------
# typed reviews


TYPED_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("pid", T.StringType()),
    T.StructField("review_type", T.StringType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("position", T.IntegerType()), T.StructField("id", T.StringType()),
    T.StructField("comment", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("star", T.DoubleType()), T.StructField("title", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("model", T.StringType()),
    T.StructField("image_count", T.IntegerType()), T.StructField("src", T.ArrayType(T.StringType())),
    T.StructField("mp4", T.ArrayType(T.StringType())), T.StructField("reply_url", T.StringType()),
    T.StructField("platform", T.StringType())])


def ingest_review_stream(spark: SparkSession, root: str, out: str | None = None,
                         profile: SiteProfile = DEFAULT_PROFILE, max_files_per_trigger: int | None = None) -> str:
    """Run the review ingestion stream until drained; returns its folder."""
    base = stream_folder(spark, "snapshot_stream_reviews", root, out)

    def per_batch(pages: DataFrame, batch_id: int) -> None:
        url = urls.list_url(F.col("pid"), F.col("review_type"), F.col("page_no"), profile)
        typed = RP.type_reviews(pages.select("*", url.alias("url"), F.inline("reviews")), profile)
        _write(typed.where("star IS NOT NULL AND date IS NOT NULL").select(*TYPED_SCHEMA.fieldNames()), base, "out", batch_id)

    run_until_drained(complete_pages(snapshot_stream(spark, root, max_files_per_trigger), profile), base, per_batch)
    return base


def snapshot_stream_reviews(spark: SparkSession, root: str, out: str | None = None,
                            profile: SiteProfile = DEFAULT_PROFILE,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed reviews of review-list captures as they arrive, late captures included.

    A page's rows are emitted once, in the batch where the page first
    belongs to its list's kept prefix (header known, every earlier page
    good).  Later captures can only extend a prefix, so emitted rows are
    final.
    """
    base = ingest_review_stream(spark, root, out, profile, max_files_per_trigger)
    return _read(spark, base, "out", TYPED_SCHEMA)


DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("review_type", T.StringType()),
                             T.StructField("reviews", T.LongType())])


def daily_review_stream(spark: SparkSession, root: str, out: str | None = None,
                        profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct newly captured reviews per review date and list.

    A second stream reads the typed-review stream's output and drops
    reviews already counted (streaming de-duplication state), writing
    per-batch partial counts that the result sums.
    """
    reviews_base = ingest_review_stream(spark, root, None if out is None else f"{out}/reviews", profile)
    base = stream_folder(spark, "daily_review_stream", root, None if out is None else f"{out}/daily")
    full = T.StructType(list(TYPED_SCHEMA.fields) + [T.StructField("batch", T.LongType())])
    if not versions.exists(spark, f"{reviews_base}/out"):
        return spark.createDataFrame([], DAILY_SCHEMA)
    source = (spark.readStream.schema(full).parquet(f"{reviews_base}/out")
              .select("id", "pid", "review_type", "date")
              .dropDuplicates(["id", "pid", "review_type", "date"]))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("date", "review_type").agg(F.count(F.lit(1)).alias("reviews"))
        _write(counts, base, "out", batch_id)

    run_until_drained(source, base, per_batch)
    parts = _read(spark, base, "out", DAILY_SCHEMA)
    return parts.groupBy("date", "review_type").agg(F.sum("reviews").alias("reviews"))


# ---------------------------------------------------------------------------
# latest product values


RECORD_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("pid", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("kept", T.BooleanType()),
    T.StructField("reject_reason", T.StringType()), T.StructField("brand", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("average_star", T.DoubleType()), T.StructField("star1", T.DoubleType()),
    T.StructField("star2", T.DoubleType()), T.StructField("star3", T.DoubleType()),
    T.StructField("star4", T.DoubleType()), T.StructField("star5", T.DoubleType()),
    T.StructField("review_count", T.LongType())])


def latest_per_pid(records: DataFrame) -> DataFrame:
    cols = [c for c in RECORD_SCHEMA.fieldNames() if c != "pid"]
    return (records.groupBy("pid").agg(F.max_by(F.struct(*cols), F.col("run_date")).alias("r"))
            .select("pid", "r.*").select(*RECORD_SCHEMA.fieldNames()))


def snapshot_stream_products(spark: SparkSession, root: str, out: str | None = None,
                             profile: SiteProfile = DEFAULT_PROFILE,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest kept product values per pid, upserted as product-page captures arrive.

    The first OK capture of a (run_date, pid) decides its record; a record
    replaces the stored one only when its run date is newer, so a late
    capture of an older run never overwrites newer values.  Batches only add
    their own records; the table of latest values is written once the stream
    is drained, as its next version.
    """
    base = stream_folder(spark, "snapshot_stream_products", root, out)
    product_root = profile.url(profile.product_path.replace("{pid}", ""))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        pages = X.product_pages(batch.where(F.col("url").startswith(product_root)), profile)
        records = PR.product_records(pages, profile).select(*RECORD_SCHEMA.fieldNames())
        decided = _read(spark, base, "state/records", RECORD_SCHEMA, before=batch_id).select("run_date", "pid")
        new = records.join(decided, ["run_date", "pid"], "left_anti")
        _write(new, base, "state/records", batch_id)

    run_until_drained(snapshot_stream(spark, root, max_files_per_trigger), base, per_batch)
    latest = latest_per_pid(_read(spark, base, "state/records", RECORD_SCHEMA).where("kept"))
    return spark.read.parquet(versions.write_version(latest, f"{base}/latest"))
