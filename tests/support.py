"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "order_events",
    "payment_events",
    "movement_events",
    "shipment_events",
    "return_events",
    "bronze_lines",
    "ready_markers",
    "monitor_samples",
    "feed_contracts",
    "contract_fields",
    "events",
)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normal(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if hasattr(value, "tolist"):
        return normal(value.tolist())
    return value


def spark_rows(frame) -> tuple[list[str], list[tuple]]:
    return frame.columns, [tuple(r) for r in frame.collect()]


def as_bag(names: list[str], rows: list[tuple], columns: list[str]) -> Counter:
    idx = [names.index(c) for c in columns]
    return Counter(tuple(normal(r[i]) for i in idx) for r in rows)


def compare(frame, root: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in the SQL result (multisets)."""
    s_names, s_rows = spark_rows(frame)
    d_names, d_rows = duckdb_rows(root, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    cols = [c for c in s_names if c not in ignore]
    s_bag, d_bag = as_bag(s_names, s_rows, cols), as_bag(d_names, d_rows, cols)
    return s_bag - d_bag, d_bag - s_bag
