"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("trades", "listings", "actions", "payloads", "indicator_payloads", "forecasts", "documents", "embeddings")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            if not os.path.exists(f"{data_dir}/{t}.parquet"):
                continue
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 1e-9, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, tolerance: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when they agree).

    Rows are compared as multisets after rounding doubles to 6 decimals; rows that differ
    only by rounding at the 6th decimal are matched with ``tolerance``.
    """
    cols, rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: {cols} vs {spark_df.columns}")
        return problems
    left = normalized(tuple(r) for r in spark_df.collect())
    right = normalized(rows)
    only_left = left - right
    only_right = right - left
    if only_left or only_right:
        unmatched_l = sorted(only_left.elements(), key=repr)
        unmatched_r = sorted(only_right.elements(), key=repr)
        if len(unmatched_l) == len(unmatched_r) and all(
            _close(a, b, tolerance) for a, b in zip(unmatched_l, unmatched_r)
        ):
            return problems
        problems.append(f"{len(unmatched_l)} rows only in Spark, e.g. {unmatched_l[:3]}")
        problems.append(f"{len(unmatched_r)} rows only in SQL, e.g. {unmatched_r[:3]}")
    return problems


def _close(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, tol):
                return False
        elif x != y:
            return False
    return True
