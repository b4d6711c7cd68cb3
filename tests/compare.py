"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("bookings", "booking_deliveries", "hotel_messages", "offset_commits")
PACKAGE = Path(__file__).resolve().parent.parent / "innkeep"


def sql_for(name: str) -> str:
    found = list(PACKAGE.glob(f"*/{name}.sql"))
    assert found, f"no SQL for {name}"
    return found[0].read_text()


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(_coarse(r)))


def assert_same(spark_df, folder: str, sql: str):
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, drows = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    srows = [tuple(r) for r in spark_df.collect()]
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    if all(_close(a, b) for a, b in zip(_sorted(srows), _sorted(drows))):
        return
    left, right = normalize(srows), normalize(drows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: {sum(left.values())} vs {sum(right.values())}\n"
                             f"only in Spark: {only_spark}\nonly in SQL: {only_duck}")
