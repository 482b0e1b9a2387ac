"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["trip_records", "landed_objects", "served_trips", "served_zone_hour", "served_daily"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize_rows(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def _rel_close(a, b, tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_df, con, sql: str, ordered: bool = False, places: int = 6):
    """Return (ok, message). Multiset comparison unless ordered; floats to ``places``."""
    cols = spark_df.columns
    srows = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        idx = {c.lower(): i for i, c in enumerate(dcols)}
        if set(idx) != {c.lower() for c in cols}:
            return False, f"columns differ: spark {cols} duck {dcols}"
        drows = [tuple(r[idx[c.lower()]] for c in cols) for r in drows]
    if ordered:
        a = [tuple(_norm(v, places) for v in r) for r in srows]
        b = [tuple(_norm(v, places) for v in r) for r in drows]
        return a == b, f"{len(a)} vs {len(b)} rows (ordered)"
    a, b = normalize_rows(srows, places), normalize_rows(drows, places)
    if a == b:
        return True, f"{len(srows)} rows"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"spark {len(srows)} rows, duck {len(drows)} rows; spark-only {only_s}; duck-only {only_d}"
