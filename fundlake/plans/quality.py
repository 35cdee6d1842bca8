"""Data-quality profiles of landed tables and fund-code orphan reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Landed tables covered by the profile.
PROFILED_TABLES = ["fund_master", "nav_history", "investor_transactions", "scheme_performance",
                   "portfolio_holdings", "nav_feed", "benchmark_indices", "aum_by_fund_house",
                   "monthly_sip_inflows", "category_inflows", "industry_folio_count"]
#: Landed tables whose fund codes are checked against the fund master.
FUND_KEYED_TABLES = ["nav_history", "investor_transactions", "scheme_performance", "portfolio_holdings",
                     "nav_feed"]


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: table size, repeated rows, NULLs per column and in total.

    Repeated rows are copies beyond the first among rows equal in every column
    (NULL equal to NULL). They are found by two 64-bit hashes of the whole row, so wide rows
    aren't held or shuffled; the partial aggregate collapses a heavily repeated row before the shuffle.
    """
    cols = df.columns
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)])
    # Hashes pass over NULLs, so which columns are NULL is hashed too.
    row = [F.concat(*[F.col(c).isNull().cast("string") for c in cols]), *cols]
    dups = (df.groupBy(F.xxhash64(*row), F.xxhash64(F.lit(1), *row)).agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("_dups")))
    total = None
    for i in range(len(cols)):
        total = F.col(f"_null_{i}") if total is None else total + F.col(f"_null_{i}")
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(cols)])).alias("x")
    return (nulls.crossJoin(dups)
            .select(F.lit(name).alias("table_name"), per_column, F.col("_rows").cast("bigint").alias("table_rows"),
                    F.lit(len(cols)).cast("int").alias("table_columns"), F.col("_dups").alias("duplicate_rows"),
                    total.cast("bigint").alias("total_nulls"))
            .select("table_name", "x.column_name", "table_rows", "table_columns", "duplicate_rows",
                    "x.null_count", "total_nulls", (F.col("duplicate_rows") == 0).alias("passed")))


def data_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile rows for every given landed table."""
    parts = [profile_table(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fund_orphans(fund_master: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each fund code that is NULL or absent from the fund master, with its landed row count."""
    valid = fund_master.select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()
    parts = []
    for name, df in tables.items():
        bad = df.select("amfi_code").join(valid, "amfi_code", "left_anti")
        parts.append(bad.groupBy("amfi_code").agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(name).alias("table_name"), "amfi_code", "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
