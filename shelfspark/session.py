"""Session helpers: shipping the package to executors and the checkpoint folder."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_KEY = "spark.shelfspark.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``shelfspark`` importable in Python workers (once per context).

    Extraction runs Python inside Spark tasks; the package is zipped in
    memory, written to the shared checkpoint folder and added with
    ``addPyFile``, from where every executor fetches it.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or getattr(sc, "_shelfspark_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    folder = scratch_path(spark, "package")
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(folder, "shelfspark.zip")
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target.toString())
    sc._shelfspark_shipped = True


def _new_folder(spark: SparkSession, path: str) -> str:
    """Make a folder that the driver deletes, with all it holds, when the application ends."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return fs.makeQualified(folder).toString()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (local runs, tests), a fresh folder on
    Hadoop's default file system is taken and set, so that lineage can still
    be cut with ``checkpoint()``.  A cluster whose default file system is each
    machine's own disk has to name one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        default = sc._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(sc._jsc.hadoopConfiguration())
        if default.getScheme() == "file" and not sc._jsc.isLocal():
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = _new_folder(spark, f"/tmp/shelfspark-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for a written intermediate table, on the shared checkpoint folder.

    It lies in one folder per application, which is deleted when the
    application ends; until then DataFrames given to the caller may read it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shelfspark_scratch", None) is None:
        base = checkpoint_dir(spark).rstrip("/")
        sc._shelfspark_scratch = _new_folder(spark, f"{base}/shelfspark-{uuid.uuid4().hex[:12]}")
    return f"{sc._shelfspark_scratch}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    For parsed pages that several branches of one plan read: without it each
    branch re-runs the Python parse (the branches prune different columns, so
    Spark cannot reuse one exchange for all of them).  The written table also
    cuts the lineage, so a lost executor costs a file re-read, not a re-parse.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfspark",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the engine is tuned for."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # Pages are large rows: keep Arrow batches sent to the parser small.
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
