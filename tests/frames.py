"""Helpers to compare a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

LANDED_TABLES = ["fund_master", "nav_history", "investor_transactions", "scheme_performance",
                 "portfolio_holdings", "nav_feed", "benchmark_indices", "aum_by_fund_house",
                 "monthly_sip_inflows", "category_inflows", "industry_folio_count"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                            if not isinstance(v, float) else (False, "f", round(v, 6))
                                            for v in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def compare(spark_df: pd.DataFrame, ref_df: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within tolerance), else a description."""
    if list(spark_df.columns) != list(ref_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}"
    if len(spark_df) != len(ref_df):
        return f"row counts differ: {len(spark_df)} vs {len(ref_df)}"
    a, b = _rows(spark_df), _rows(ref_df)
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            return f"first differing row: {ra} vs {rb}"
    return None
