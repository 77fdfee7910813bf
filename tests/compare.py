"""Comparing a Spark result with independent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "feed_files", "regional_feed", "national_feed", "generation_feed", "price_feed", "weather_feed",
    "capacity_records", "gust_days", "flood_warnings", "flood_areas", "insured_portfolio", "loss_events",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, rtol: float = 1e-6, atol: float = 1e-6) -> int:
    """Assert the Spark result and the SQL result hold the same rows (any order); returns the count."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], f"columns {got_cols} != {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rtol, atol), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
    return len(got)
