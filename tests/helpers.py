"""Comparison helpers for tests: rows as order-free multisets of plain values."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "staff_base", "staff_now", "staff_edits", "emp_changelog", "cdc_topic", "dlq_topic",
    "consumer_offsets", "roster_csv", "live_topic", "change_commits",
]


def _plain(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_plain(v) for v in r) for r in df.collect())


def duck_rows(folder: str, sql: str, extra: dict[str, str] | None = None) -> Counter:
    """Rows of ``sql`` over the folder's tables; ``extra`` maps more view names to Parquet paths."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    views = {t: os.path.join(folder, f"{t}.parquet") for t in TABLES}
    views.update(extra or {})
    for name, path in views.items():
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    return f"only left: {list((a - b).items())[:n]}\nonly right: {list((b - a).items())[:n]}"
