"""Checking a Spark job against a plain-SQL statement of the same result.

The statement runs in DuckDB, in-process, over the same Parquet files, with
each table registered as a view under its name. Results are compared as
multisets of rows after normalizing values (floats to 9 significant digits,
arrays to tuples, infinities and NaN to text).
"""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd

TABLES = ("listings", "new_listings", "listing_json", "listing_fixes")


def run_sql_statement(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the tables under ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(root, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or hasattr(v, "dtype") and getattr(v, "dtype").kind == "f":
        v = float(v)
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "Inf" if v > 0 else "-Inf"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        items = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(items, list):
            return tuple(_norm(x) for x in items)
        return _norm(items)
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or hasattr(v, "dtype") and getattr(v, "dtype").kind in "iub":
        return int(v) if not isinstance(v, bool) else v
    return v


def _is_missing(v) -> bool:
    try:
        return v is None or v is pd.NaT or (not isinstance(v, (list, tuple, str)) and pd.isna(v) is True)
    except (TypeError, ValueError):
        return False


def normalized_rows(pdf: pd.DataFrame) -> Counter:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(None if _is_missing(v) else _norm(v) for v in rec))
    return Counter(rows)


def compare(actual: pd.DataFrame, expected: pd.DataFrame, show: int = 5) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        common = [c for c in actual.columns if c in expected.columns]
        actual, expected = actual[common], expected[common]
    a, e = normalized_rows(actual), normalized_rows(expected)
    if a != e:
        extra, missing = a - e, e - a
        problems.append(f"rows: {sum(a.values())} vs {sum(e.values())}; "
                        f"{sum(extra.values())} unexpected, {sum(missing.values())} missing")
        problems += [f"  unexpected {r}" for r in list(extra)[:show]]
        problems += [f"  missing    {r}" for r in list(missing)[:show]]
    return problems


def check_job(spark_df, root: str, sql: str) -> list[str]:
    """Compare a Spark DataFrame with the result of ``sql`` over ``root``."""
    return compare(spark_df.toPandas(), run_sql_statement(root, sql))
