"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        # Nested structs compare by their field values in order (Spark returns them as plain tuples).
        return [_norm(x) for x in v.values()]
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        return v.strftime("%Y-%m-%d") if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def _top(v):
    # A map column compares as (key, value) pairs sorted by key, whatever order an engine keeps.
    if isinstance(v, dict):
        return sorted(([str(k), _norm(x)] for k, x in v.items()), key=lambda kv: kv[0])
    return _norm(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_top(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel=1e-9, abs_=1e-6):
    """Same columns and the same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    order = key or columns
    got_rows = sorted(rows_of(got, order + [c for c in columns if c not in order]), key=_sort_key)
    exp_rows = sorted(rows_of(expected, order + [c for c in columns if c not in order]), key=_sort_key)
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), f"\n spark:  {g}\n duckdb: {e}"
    return len(got_rows)
