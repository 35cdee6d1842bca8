"""Star-schema warehouse: load, date dimension and validation.

The load writes each warehouse table as Parquet under a run folder and
registers it as a temporary view, so ``spark.sql`` can query the warehouse by
table name. Validation reads the written tables back: reconciliation compares
the clean row counts with what was actually written, and the constraint and
foreign-key checks run on the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import date_parts_columns, month_start
from fundlake.operators.order_stats import add_surrogate_key
from fundlake.plans import reports
from fundlake.sources.landed import table_exists


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: its clean source and how the clean rows map onto it."""

    name: str
    source: str
    transform: Callable[[DataFrame], DataFrame]


def _rename(mapping: dict[str, str]):
    return lambda df: df.withColumnsRenamed(mapping)


def _month_to_date(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "month"]
    return df.select(month_start("month").alias("month_date"), *cols)


def _same(df: DataFrame) -> DataFrame:
    return df


#: Warehouse tables fed by a clean dataset, in load order (dim_date is derived).
TABLE_SPECS = [
    TableSpec("dim_fund", "fund_master", _same),
    TableSpec("fact_nav", "nav_history", _rename({"date": "nav_date"})),
    TableSpec("fact_transactions", "investor_transactions", _same),
    TableSpec("fact_performance", "scheme_performance", _same),
    TableSpec("fact_aum", "aum_by_fund_house", _same),
    TableSpec("portfolio_holdings", "portfolio_holdings", _same),
    TableSpec("monthly_sip_inflows", "monthly_sip_inflows", _month_to_date),
    TableSpec("category_inflows", "category_inflows", _month_to_date),
    TableSpec("industry_folio_count", "industry_folio_count", _month_to_date),
    TableSpec("benchmark_indices", "benchmark_indices", _same),
]

#: Generated surrogate keys: table -> id column.
SURROGATE_KEYS = {"fact_transactions": "transaction_id", "portfolio_holdings": "holding_id"}

#: Primary keys of every warehouse table.
PRIMARY_KEYS = {
    "dim_fund": ["amfi_code"],
    "dim_date": ["date"],
    "fact_nav": ["amfi_code", "nav_date"],
    "fact_performance": ["amfi_code"],
    "fact_aum": ["date", "fund_house"],
    "monthly_sip_inflows": ["month_date"],
    "category_inflows": ["month_date", "category"],
    "industry_folio_count": ["month_date"],
    "benchmark_indices": ["date", "index_name"],
    "fact_transactions": ["transaction_id"],
    "portfolio_holdings": ["holding_id"],
}

#: NOT NULL columns beyond the primary keys.
NOT_NULL = {
    "dim_fund": ["fund_house", "scheme_name"],
    "fact_nav": ["nav"],
    "fact_transactions": ["investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr"],
    "portfolio_holdings": ["amfi_code", "stock_symbol", "stock_name", "portfolio_date"],
    "benchmark_indices": ["close_value"],
}

#: Foreign keys: (table, column, target table, target column).
FOREIGN_KEYS = [
    ("fact_nav", "amfi_code", "dim_fund", "amfi_code"),
    ("fact_transactions", "amfi_code", "dim_fund", "amfi_code"),
    ("fact_performance", "amfi_code", "dim_fund", "amfi_code"),
    ("portfolio_holdings", "amfi_code", "dim_fund", "amfi_code"),
    ("fact_nav", "nav_date", "dim_date", "date"),
    ("fact_transactions", "transaction_date", "dim_date", "date"),
    ("fact_aum", "date", "dim_date", "date"),
    ("portfolio_holdings", "portfolio_date", "dim_date", "date"),
    ("monthly_sip_inflows", "month_date", "dim_date", "date"),
    ("category_inflows", "month_date", "dim_date", "date"),
    ("industry_folio_count", "month_date", "dim_date", "date"),
    ("benchmark_indices", "date", "dim_date", "date"),
]

#: Date columns that make up the date dimension (the launch date is excluded).
DATE_SOURCES = [
    ("fact_nav", "nav_date"), ("fact_transactions", "transaction_date"), ("fact_aum", "date"),
    ("portfolio_holdings", "portfolio_date"), ("benchmark_indices", "date"),
    ("monthly_sip_inflows", "month_date"), ("category_inflows", "month_date"),
    ("industry_folio_count", "month_date"),
]


def shape_tables(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Map clean datasets onto warehouse tables (renames and month dates; no ids yet)."""
    return {spec.name: spec.transform(clean[spec.source]) for spec in TABLE_SPECS if spec.source in clean}


def build_dim_date(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per date observed in the facts, with calendar parts; no gaps are filled."""
    dates = None
    for table, column in DATE_SOURCES:
        if table not in tables:
            continue
        d = tables[table].select(F.col(column).alias("date")).where(F.col("date").isNotNull()).distinct()
        dates = d if dates is None else dates.unionByName(d)
    dates = dates.distinct()
    parts = date_parts_columns("date")
    return dates.select("date", *[c.alias(n) for n, c in parts.items()])


def write_warehouse(spark: SparkSession, clean: dict[str, DataFrame], location: str) -> dict[str, DataFrame]:
    """Write every warehouse table under ``location`` and register each as a view.

    Tables whose source is missing are skipped. Surrogate ids are assigned on
    the rows as written (read back from files, so the numbering is stable under
    recomputation). Returns the tables as read back.
    """
    shaped = shape_tables(clean)
    stored: dict[str, DataFrame] = {}
    for name, df in shaped.items():
        path = f"{location}/{name}"
        if name in SURROGATE_KEYS:
            # Stage the clean rows once, then number the staged file splits: the
            # cleaning plan runs once and the numbering is stable under retries.
            staging = f"{location}/_staging/{name}"
            df.write.mode("errorifexists").parquet(staging)
            df = add_surrogate_key(spark.read.parquet(staging), SURROGATE_KEYS[name])
            df = df.select(SURROGATE_KEYS[name], *[c for c in df.columns if c != SURROGATE_KEYS[name]])
        df.write.mode("errorifexists").parquet(path)
        stored[name] = spark.read.parquet(path)
    if not stored:
        raise ValueError("no warehouse table could be loaded")
    build_dim_date(stored).write.mode("errorifexists").parquet(f"{location}/dim_date")
    return open_warehouse(spark, location)


def open_warehouse(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The tables of a loaded warehouse, each registered as a view, so that ``spark.sql`` can query them."""
    names = [*(spec.name for spec in TABLE_SPECS), "dim_date"]
    stored = {name: spark.read.parquet(f"{location}/{name}") for name in names if table_exists(spark, f"{location}/{name}")}
    if "dim_date" not in stored:  # the last table that a load writes
        raise ValueError(f"no completely loaded warehouse at {location}")
    for name, df in stored.items():
        df.createOrReplaceTempView(name)
    return stored


def reconcile_counts(spark: SparkSession, clean: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Clean row counts against rows actually written, PASS/FAIL per warehouse table."""
    rows = []
    for spec in TABLE_SPECS:
        src = clean[spec.source].agg(F.count(F.lit(1)).alias("source_rows")) if spec.source in clean else None
        loaded = (stored[spec.name].agg(F.count(F.lit(1)).alias("loaded_rows")) if spec.name in stored
                  else spark.range(1).select(F.lit(None).cast("bigint").alias("loaded_rows")))
        if src is None:
            src = spark.range(1).select(F.lit(None).cast("bigint").alias("source_rows"))
        rows.append(src.crossJoin(loaded).select(F.lit(spec.name).alias("table_name"), "source_rows", "loaded_rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    ok = F.col("loaded_rows").isNotNull() & (F.col("source_rows") == F.col("loaded_rows"))
    return out.withColumn("status", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))


def check_constraints(stored: dict[str, DataFrame]) -> DataFrame:
    """Primary-key (repeated or NULL keys) and NOT NULL violations per table."""
    parts = []
    for table, keys in PRIMARY_KEYS.items():
        if table not in stored:
            continue
        df = stored[table]
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
        null_keys = df.agg(F.count_if(any_null).alias("_v"))
        repeated = (df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
                    .agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("_r")))
        parts.append(null_keys.crossJoin(repeated).select(
            F.lit(table).alias("table_name"), F.lit("pk").alias("constraint_name"),
            (F.col("_v") + F.col("_r")).cast("bigint").alias("violations")))
        if table in NOT_NULL:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL[table]])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(f"not_null:{c}").alias("constraint_name"),
                         F.col(c).cast("bigint").alias("violations")) for c in NOT_NULL[table]])).alias("x"))
                .select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(stored: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows (non-NULL values absent from the target) per foreign key."""
    parts = []
    for table, column, target, target_col in FOREIGN_KEYS:
        if table not in stored or target not in stored:
            continue
        keys = stored[target].select(F.col(target_col).alias(column)).distinct()
        orphan_rows = (stored[table].select(column).where(F.col(column).isNotNull())
                       .join(keys, column, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows")))
        parts.append(orphan_rows.select(F.lit(f"{table}.{column}").alias("foreign_key"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("orphan_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def loaded_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """Row count of every warehouse table as stored."""
    parts = [df.agg(F.count(F.lit(1)).alias("loaded_rows")).select(F.lit(name).alias("table_name"), "loaded_rows")
             for name, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_reports(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten standard reports over the warehouse's tables, in report order."""
    funds, performance, transactions = stored["dim_fund"], stored["fact_performance"], stored["fact_transactions"]
    sip = stored["monthly_sip_inflows"].withColumn("month", F.date_format("month_date", "yyyy-MM"))
    return {
        "top_funds_by_aum": reports.top_funds_by_aum(performance, funds),
        "monthly_average_nav": reports.monthly_average_nav(stored["fact_nav"].withColumnRenamed("nav_date", "date"), funds),
        "sip_yoy_trend": reports.sip_yoy_trend(sip),
        "transactions_by_state": reports.transactions_by_state(transactions),
        "low_cost_funds": reports.low_cost_funds(funds),
        "top_funds_by_return": reports.top_funds_by_return(performance, funds),
        "investment_by_age_group": reports.investment_by_age_group(transactions),
        "redemptions_by_city_tier": reports.redemptions_by_city_tier(transactions),
        "risk_distribution": reports.risk_distribution(funds),
        "fund_house_comparison": reports.fund_house_comparison(funds, performance),
    }


def write_reports(spark: SparkSession, stored: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each standard report as a table under ``location``; return (report_no, report, row_count)."""
    counts = []
    for number, (name, report) in enumerate(answer_reports(stored).items(), 1):
        report.write.mode("errorifexists").parquet(f"{location}/{name}")
        counts.append(spark.read.parquet(f"{location}/{name}").agg(F.count("*").alias("row_count"))
                      .select(F.lit(number).alias("report_no"), F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
