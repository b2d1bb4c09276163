"""Helpers that compare a Spark result with the DuckDB reference on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["loan_records", "filing_chunks", "filings", "deals", "field_mapping", "recoveries"]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(base, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row sets (order ignored, floats compared with tolerance)."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
        sa, sb = set(map(_key, a)), set(map(_key, b))
        only_a = [r for r in a if _key(r) not in sb][:limit]
        only_b = [r for r in b if _key(r) not in sa][:limit]
        problems.append(f"only in spark: {only_a}")
        problems.append(f"only in reference: {only_b}")
        return problems
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(spark_cols, ra, rb) if not _close(x, y)]
        if bad:
            problems.append(f"{bad}: {ra} vs {rb}")
            if len(problems) >= limit:
                break
    return problems
