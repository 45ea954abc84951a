"""Compare a Spark query with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "source_files",
    "accident_rows",
    "survey_rows",
    "bank_customers",
)


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray) or isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def _sort_key(row):
    return tuple(
        (1, float(f"{v:.4g}")) if isinstance(v, float) else (0, repr(v)) if v is not None else (-1, "")
        for v in row
    )


def _close(g: Counter, w: Counter) -> bool:
    """Multisets equal up to a relative tolerance on floating-point values."""
    a = sorted(g.elements(), key=_sort_key)
    b = sorted(w.elements(), key=_sort_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-8, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def compare(spark_df, sql: str, data_dir: str) -> list[str]:
    """Differences between a Spark DataFrame and the SQL's result; empty when they agree."""
    got = spark_df.toPandas()
    want = run_sql(sql, data_dir)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} != {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = rows_of(got), rows_of(want)
    if g != w and _close(g, w):
        return problems
    if g != w:
        extra, missing = g - w, w - g
        problems.append(f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:2]}")
        problems.append(f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:2]}")
    return problems
