"""Multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("atm_messages", "atm_history", "alert_messages")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def spark_bag(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_bag(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in row) for row in con.execute(sql).fetchall())


def diff(a: collections.Counter, b: collections.Counter, show: int = 3) -> str:
    only_a = list((a - b).items())[:show]
    only_b = list((b - a).items())[:show]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly reference ({sum((b - a).values())}): {only_b}"
