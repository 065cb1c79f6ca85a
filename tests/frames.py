"""Comparing a Spark result with the rows of its oracle SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

RAW_TABLES = ("taxi_trips", "trip_records_json", "row_expectations")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "__float__") and not isinstance(v, (bool, int)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_cols, spark_rows_, sql_cols, sql_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two results, ignoring row order; empty when equal."""
    out = []
    if list(spark_cols) != list(sql_cols):
        out.append(f"columns differ: {list(spark_cols)} vs {list(sql_cols)}")
        return out
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows_), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        out.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not _close(ra, rb):
            bad = [(c, x, y) for c, x, y in zip(spark_cols, ra, rb) if not _close(x, y)]
            out.append(f"row differs at {bad[:4]}")
            if len(out) >= limit:
                break
    return out
