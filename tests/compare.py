"""Helpers that compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("complaints_raw", "landed_files", "borough_lookup", "complaint_type_lookup", "resolution_targets")


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly reference ({sum((b - a).values())}): {only_b}"
