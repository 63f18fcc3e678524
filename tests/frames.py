"""Helpers to compare Spark results with DuckDB results in tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "customers", "products")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        v = v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).date().isoformat() if len(str(v)) <= 10 or \
                pd.Timestamp(v) == pd.Timestamp(v).normalize() else pd.Timestamp(v).isoformat()
        except Exception:
            return str(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{v:030.10f}")
                 for v in row)


def values_close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False) -> None:
    """Assert equal rows (same columns, same multiset; numbers within tolerance)."""
    cols = list(spark_df.columns)
    assert list(duck_df.columns) == cols, f"columns differ: {cols} vs {list(duck_df.columns)}"
    s_pdf = spark_df.toPandas()
    left, right = rows_of(s_pdf, cols), rows_of(duck_df, cols)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
        left = sorted(left, key=lambda r: _sort_key([r[i] for i in idx]))
        right = sorted(right, key=lambda r: _sort_key([r[i] for i in idx]))
    for lrow, rrow in zip(left, right):
        for c, a, b in zip(cols, lrow, rrow):
            assert values_close(a, b, rel, abs_tol), f"column {c}: {a!r} != {b!r}\n{lrow}\n{rrow}"
