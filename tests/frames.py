"""Compare a Spark DataFrame with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("marks", "uploads", "sheet_lines", "analyze_requests")


def duck(tables_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isinf(f):
            return ("inf", f > 0)
        return round(f, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, pd.Timestamp):
        return norm(v.to_pydatetime())
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        row = dict(zip(names, r))
        out.append(tuple(norm(row[c]) for c in columns))
    return out


def assert_same(df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows (columns by name)."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    key = repr
    got_sorted, want_sorted = sorted(got, key=key), sorted(want, key=key)
    assert len(got_sorted) == len(want_sorted), f"{len(got_sorted)} rows, expected {len(want_sorted)}"
    diffs = [(g, w) for g, w in zip(got_sorted, want_sorted) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
