"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = ["markets_raw", "market_meta", "market_versions", "trades_raw", "book_lines", "live_trade_events", "market_epochs"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def assert_same_rows(df, sql: str, root: str):
    con = duck(root)
    cur = con.execute(sql)
    expected = cur.fetchall()
    assert [d[0] for d in cur.description] == df.columns
    got = bag(df.collect())
    want = bag(expected)
    assert got == want, f"only in Spark: {list((got - want).elements())[:3]}; only in SQL: {list((want - got).elements())[:3]}"
