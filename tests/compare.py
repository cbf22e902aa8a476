"""Multiset comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from marquee.schemas import ALL_TABLES


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone(dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_sql(tables_dir: str, sql: str) -> Counter:
    con = duck_connection(tables_dir)
    try:
        return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """Equal as multisets of rows; doubles compare with a relative tolerance of 1e-9."""
    got, want = rows_of_spark(df), rows_of_sql(tables_dir, sql)
    if got == want:
        return
    g = sorted(got.elements(), key=_sort_key)
    w = sorted(want.elements(), key=_sort_key)
    if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
        return
    missing = list((want - got).items())[:5]
    extra = list((got - want).items())[:5]
    raise AssertionError(f"{len(g)} rows vs {len(w)} expected;\nmissing {missing}\nextra {extra}")
