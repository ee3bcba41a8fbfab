"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TOL = 1e-9


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= TOL * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str) -> int:
    """Assert the Spark frame and the SQL give the same multiset of rows."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    cols = con.sql(sql).columns
    assert list(df.columns) == list(cols), (df.columns, cols)
    if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
