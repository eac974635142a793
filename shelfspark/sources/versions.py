"""Versioned Parquet tables: each write is a new folder, committed by a marker.

A merge reads version k and writes version k+1 beside it, never over the
folder being read.  A version counts only once its ``_COMMITTED`` marker is
written, so a job stopped half-way leaves no visible partial version and a
rerun writes the same version again.  File-system access goes through
Hadoop's FileSystem API, so the same code works on local disks, HDFS and
object stores.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"
_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, hpath, jvm = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)
            if fs.exists(marker):
                try:
                    found.append(int(name[len(_PREFIX):]))
                except ValueError:
                    continue
    return sorted(found)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:06d}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    v = latest_version(spark, table)
    return None if v is None else spark.read.parquet(version_path(table, v))


def write_version(df: DataFrame, table: str, version: int | None = None,
                  partition_by: list[str] | None = None, note: Callable[[], dict] | None = None) -> str:
    """Write ``df`` as the next (or the given) version and commit it.

    A folder left uncommitted by a stop is overwritten.  ``note`` gives what
    the commit marker says about the version; it is asked once the data is
    written, so it may hold figures observed on the way.
    """
    spark = df.sparkSession
    if version is None:
        latest = latest_version(spark, table)
        version = 0 if latest is None else latest + 1
    path = version_path(table, version)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_marker(spark, path, _MARKER, json.dumps(note()) if note else "")
    return path


def version_notes(spark: SparkSession, table: str) -> dict[int, dict]:
    """What the committed versions' markers say, latest version first."""
    texts = {v: read_marker(spark, version_path(table, v), _MARKER) for v in reversed(committed_versions(spark, table))}
    return {v: json.loads(text) if text else {} for v, text in texts.items()}


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    fs, _hpath, jvm = _fs(spark, folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, name), True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, folder: str, name: str) -> str | None:
    fs, _hpath, jvm = _fs(spark, folder)
    p = jvm.org.apache.hadoop.fs.Path(folder, name)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
