"""Helpers of the table tests: folders, DuckDB views and comparable rows."""

from __future__ import annotations

import math
import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ("product_list", "snapshots", "catalog", "review_store")


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    return value


def rows_of(records, columns) -> list:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> list:
    cols = df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def sql_rows(con, sql: str, columns) -> list:
    rel = con.sql(sql)
    names = rel.columns
    return rows_of([dict(zip(names, t)) for t in rel.fetchall()], columns)
