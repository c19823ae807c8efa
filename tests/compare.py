"""Comparing a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "doctors", "price_list", "patients", "staff_users", "appointments", "bills", "bill_items",
    "payments", "medical_records", "lab_orders", "audit_logs", "change_requests",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def assert_same(df, sql: str, data_dir: str, max_show: int = 5) -> int:
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    con = duck(data_dir)
    cols, want = rows_of_duck(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    if got_s != want_s:
        gs, ws = set(got_s), set(want_s)
        only_got = [r for r in got_s if r not in ws][:max_show]
        only_want = [r for r in want_s if r not in gs][:max_show]
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only in Spark: {only_got}; only in SQL: {only_want}"
        )
    return len(got)
