"""Helpers shared by the tests: DuckDB views over landed tables and
order-insensitive comparison of result sets."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["price_snapshots", "market_responses", "snapshot_lines", "watchlist"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(expected, actual, limit: int = 5) -> str:
    e, a = normalize(expected), normalize(actual)
    missing = list((e - a).items())[:limit]
    extra = list((a - e).items())[:limit]
    return f"missing {sum((e - a).values())} e.g. {missing}\nextra {sum((a - e).values())} e.g. {extra}"


def same_rows(expected, actual) -> bool:
    return normalize(expected) == normalize(actual)
