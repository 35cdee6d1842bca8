"""Warehouse reports and transaction / holdings summaries.

Reports read the clean tables (the same rows the warehouse holds). Amount
totals group on low-cardinality attributes (state, age group, tier), so the
partial aggregate before the shuffle reduces each input partition to a handful
of rows whatever the skew of the input.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import month_start
from fundlake.functions.numeric import round_half_away
from fundlake.operators.relational import spread, top_k
from fundlake.session import materialize

#: Exact decimal type for report sums and means. A double's shortest decimal form
#: converts exactly, so rounding a total or a mean never depends on the order in
#: which partitions were added up.
EXACT = "decimal(38,10)"
#: Funds in a block whose holdings are compared with another block's.
OVERLAP_FUNDS = 1024


def exact_sum(c: str, digits: int):
    """Sum in exact decimal arithmetic, rounded half away from zero, as a double."""
    return round_half_away(F.sum(F.col(c).cast(EXACT)), digits).cast("double")


def exact_avg(c: str, digits: int):
    """Mean in exact decimal arithmetic, rounded half away from zero, as a double."""
    return round_half_away(F.avg(F.col(c).cast(EXACT)), digits).cast("double")


def top_funds_by_aum(performance: DataFrame, funds: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` funds with the largest reported AUM (names from the fund master)."""
    joined = (performance.select("amfi_code", "aum_crore").where(F.col("aum_crore").isNotNull())
              .join(funds.select("amfi_code", "scheme_name", "fund_house"), "amfi_code"))
    return top_k(joined, "aum_crore", k).select("amfi_code", "scheme_name", "fund_house", "aum_crore")


def monthly_average_nav(nav: DataFrame, funds: DataFrame) -> DataFrame:
    """Average NAV per fund and calendar month (4 decimals, halves away from zero)."""
    monthly = (nav.groupBy("amfi_code", F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(exact_avg("nav", 4).alias("avg_nav")))
    return (monthly.join(funds.select("amfi_code", "scheme_name"), "amfi_code")
            .select("amfi_code", "scheme_name", "year", "month",
                    F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
                    "avg_nav")
            .orderBy(F.col("scheme_name").asc_nulls_first(), "year", "month", "amfi_code"))


def sip_yoy_trend(sip: DataFrame) -> DataFrame:
    """Monthly SIP figures with the stored year-on-year growth, by month."""
    return sip.select(month_start("month").alias("month_date"), "sip_inflow_crore",
                      "active_sip_accounts_crore", "sip_aum_lakh_crore",
                      "yoy_growth_pct").orderBy("month_date")


def _amount_summary(df: DataFrame, key: str, count_name: str, total_name: str, avg_name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        exact_sum("amount_inr", 2).alias(total_name),
        exact_avg("amount_inr", 2).alias(avg_name))


def transactions_by_state(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per state as stored (all types), largest total first."""
    return (_amount_summary(tx, "state", "total_transactions", "total_amount_inr", "avg_amount_inr")
            .orderBy(F.col("total_amount_inr").desc_nulls_last(), F.col("state").asc_nulls_first()))


def investment_by_age_group(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per age group, NULL group first."""
    return (_amount_summary(tx, "age_group", "transaction_count", "total_amount_inr", "avg_amount_inr")
            .orderBy(F.col("age_group").asc_nulls_first()))


def redemptions_by_city_tier(tx: DataFrame) -> DataFrame:
    """Redemption count, total and mean amount per city tier."""
    return _amount_summary(tx.where(F.col("transaction_type") == "REDEMPTION"), "city_tier",
                           "redemption_count", "total_redemption_inr", "avg_redemption_inr")


def low_cost_funds(funds: DataFrame, below: float = 1.0) -> DataFrame:
    """Funds with an expense ratio strictly below ``below``, cheapest first."""
    return (funds.where(F.col("expense_ratio_pct") < below)
            .select("amfi_code", "scheme_name", "fund_house", "category", "plan", "expense_ratio_pct")
            .orderBy("expense_ratio_pct", "amfi_code"))


def top_funds_by_return(performance: DataFrame, funds: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` funds with the highest reported 3-year return."""
    joined = (performance.where(F.col("return_3yr_pct").isNotNull())
              .select("amfi_code", "return_3yr_pct", "return_5yr_pct", "morningstar_rating", "risk_grade")
              .join(funds.select("amfi_code", "scheme_name", "fund_house"), "amfi_code"))
    return top_k(joined, "return_3yr_pct", k).select(
        "amfi_code", "scheme_name", "fund_house", "return_3yr_pct", "return_5yr_pct",
        "morningstar_rating", "risk_grade")


def risk_distribution(funds: DataFrame) -> DataFrame:
    """Fund count and mean expense ratio per risk category, most funds first."""
    return (funds.where(F.col("risk_category").isNotNull())
            .groupBy("risk_category")
            .agg(F.count(F.lit(1)).alias("scheme_count"),
                 exact_avg("expense_ratio_pct", 3).alias("avg_expense_ratio_pct"))
            .orderBy(F.col("scheme_count").desc(), "risk_category"))


def fund_house_comparison(funds: DataFrame, performance: DataFrame) -> DataFrame:
    """Scheme count, summed AUM, mean 3-year return and mean expense ratio per fund house."""
    joined = funds.select("amfi_code", "fund_house").join(
        performance.select("amfi_code", "aum_crore", "return_3yr_pct", "expense_ratio_pct"), "amfi_code")
    return (joined.groupBy("fund_house").agg(
        F.count_distinct("amfi_code").alias("total_schemes"),
        exact_sum("aum_crore", 2).alias("aggregated_schemes_aum_crore"),
        exact_avg("return_3yr_pct", 2).alias("avg_3yr_return_pct"),
        exact_avg("expense_ratio_pct", 3).alias("avg_expense_ratio_pct"))
        .orderBy(F.col("aggregated_schemes_aum_crore").desc_nulls_last(), F.col("fund_house").asc_nulls_first()))


def holdings_sector_exposure(holdings: DataFrame) -> DataFrame:
    """Positions, summed weight and market value per fund, portfolio date and sector."""
    return holdings.groupBy("amfi_code", "portfolio_date", "sector").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("weight_pct").alias("weight_pct"),
        F.sum("market_value_cr").alias("market_value_cr"))


def fund_net_flows(tx: DataFrame) -> DataFrame:
    """Monthly inflow (SIP + lump sum), outflow (redemptions) and net flow per fund."""
    is_out = F.col("transaction_type") == "REDEMPTION"
    return (tx.groupBy("amfi_code", F.date_format("transaction_date", "yyyy-MM").alias("month"))
            .agg(F.coalesce(F.sum(F.when(~is_out, F.col("amount_inr"))), F.lit(0.0)).alias("inflow"),
                 F.coalesce(F.sum(F.when(is_out, F.col("amount_inr"))), F.lit(0.0)).alias("outflow"),
                 F.count(F.lit(1)).alias("transactions"))
            .select("amfi_code", "month", "inflow", "outflow",
                    (F.col("inflow") - F.col("outflow")).alias("net_flow"), "transactions"))


def distinct_investors_by_fund(tx: DataFrame) -> DataFrame:
    """Exact distinct investors and transaction count per fund.

    Planned as an aggregate on (fund, investor) first, so a fund holding a large
    share of all transactions is split across investors before it is counted.
    """
    per_investor = tx.groupBy("amfi_code", "investor_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_investor.groupBy("amfi_code").agg(
        F.count("investor_id").alias("investors"), F.sum("_n").alias("transactions"))


def distinct_investors_by_fund_approx(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct investors (bounded memory per fund) and exact transaction count."""
    return tx.groupBy("amfi_code").agg(
        F.approx_count_distinct("investor_id", rsd).alias("investors_estimate"),
        F.count(F.lit(1)).alias("transactions"))


def aum_market_share(aum: DataFrame) -> DataFrame:
    """Each fund house's share of the industry AUM reported on the same date, with its rank.

    Shares are fractions of the date's total aum_crore (houses with NULL AUM get
    NULL share and no rank). Grouping is by report date, a low-cardinality key,
    and the per-date window holds one row per house.
    """
    from pyspark.sql import Window
    totals = aum.groupBy("date").agg(F.sum("aum_crore").alias("_total"))
    w = Window.partitionBy("date").orderBy(F.col("aum_crore").desc(), F.col("fund_house"))
    return (aum.join(totals, "date")
            .select("date", "fund_house", "aum_crore",
                    F.try_divide(F.col("aum_crore"), F.col("_total")).alias("market_share"),
                    F.when(F.col("aum_crore").isNotNull(), F.rank().over(w)).cast("int").alias("house_rank")))


def category_flow_trend(flows: DataFrame, months: int = 12) -> DataFrame:
    """Net inflow per category and month with the trailing ``months``-month sum.

    The trailing window covers calendar months (month index range), so a
    missing month does not stretch it; NULL inflows are skipped in the sum.
    """
    from pyspark.sql import Window
    month_index = F.year(month_start("month")) * 12 + F.month(month_start("month"))
    w = Window.partitionBy("category").orderBy("_m").rangeBetween(-(months - 1), 0)
    return (flows.withColumn("_m", month_index)
            .select("category", "month", "net_inflow_crore",
                    F.sum("net_inflow_crore").over(w).alias("trailing_net_inflow_crore"),
                    F.count("net_inflow_crore").over(w).alias("months_in_window")))


def folio_mix(folios: DataFrame) -> DataFrame:
    """Share of equity, debt, hybrid and other folios in the month's total folios."""
    parts = ["equity", "debt", "hybrid", "others"]
    return folios.select(
        month_start("month").alias("month_date"), "total_folios_crore",
        *[F.try_divide(F.col(f"{p}_folios_crore"), F.col("total_folios_crore")).alias(f"{p}_share")
          for p in parts]).orderBy("month_date")


def aum_growth_by_house(aum: DataFrame) -> DataFrame:
    """AUM growth of each fund house between its consecutive reports.

    The previous report is the house's previous report date (a house that skips
    a quarter is compared with its last report). Growth is NULL on a house's
    first report and when either AUM is NULL or the previous one is 0. The
    window holds one house's reports, a few per year.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("fund_house").orderBy("date")
    return aum.select(
        "fund_house", "date", "aum_crore",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("aum_crore").over(w).alias("previous_aum_crore"),
    ).withColumn("growth", F.try_divide(F.col("aum_crore"), F.col("previous_aum_crore")) - F.lit(1.0))


def sip_yoy_recomputed(sip: DataFrame, tolerance_pct_points: float = 0.5) -> DataFrame:
    """Year-on-year SIP inflow growth recomputed from the inflows beside the stored figure.

    The comparison month is the same calendar month one year earlier (an equi-join
    on the month index, so a missing month gives NULL rather than a shifted
    row). ``agrees`` is true when both figures exist and differ by at most
    ``tolerance_pct_points`` percentage points.
    """
    index = F.year(month_start("month")) * 12 + F.month(month_start("month"))
    cur = sip.select(month_start("month").alias("month_date"), index.alias("_m"), "sip_inflow_crore",
                     "yoy_growth_pct")
    prev = sip.select((index + 12).alias("_m"), F.col("sip_inflow_crore").alias("_prev"))
    out = cur.join(prev, "_m", "left").select(
        "month_date", "sip_inflow_crore", F.col("yoy_growth_pct").alias("stored_yoy_pct"),
        ((F.try_divide(F.col("sip_inflow_crore"), F.col("_prev")) - F.lit(1.0)) * F.lit(100.0))
        .alias("computed_yoy_pct"))
    diff = F.col("computed_yoy_pct") - F.col("stored_yoy_pct")
    return out.select("*", diff.alias("difference_pct_points"),
                      F.coalesce(F.abs(diff) <= tolerance_pct_points, F.lit(False)).alias("agrees"))


def investor_cohorts(transactions: DataFrame) -> DataFrame:
    """Per first month and later month: the cohort's size, active investors and flows.

    Transactions are first summed per investor and month, so a busy investor or month is
    reduced before anything is joined.
    """
    month = F.date_format("transaction_date", "yyyy-MM")
    bought = F.when(F.col("transaction_type").isin("SIP", "LUMPSUM"), F.col("amount_inr")).otherwise(0.0)
    sold = F.when(F.col("transaction_type") == "REDEMPTION", F.col("amount_inr")).otherwise(0.0)
    monthly = (transactions.where("investor_id is not null").groupBy("investor_id", month.alias("month"))
               .agg(F.sum(bought).alias("inflow"), F.sum(sold).alias("outflow")))
    first = monthly.groupBy("investor_id").agg(F.min("month").alias("cohort_month"))
    cohorts = monthly.join(first, "investor_id").groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_investors"), F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    sizes = cohorts.where("month = cohort_month").select("cohort_month", F.col("active_investors").alias("cohort_investors"))
    since = F.months_between(F.to_date("month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM")).cast("int")
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "month", since.alias("months_since"), "cohort_investors", "active_investors", "inflow", "outflow",
        (F.col("inflow") - F.col("outflow")).alias("net_flow"))


def _common_weights(funds: pa.Table) -> pa.Table:
    """Common stocks and weight of the funds of block ``x`` with those of block ``y`` on one date."""
    x, y = funds.column("x")[0].as_py(), funds.column("y")[0].as_py()
    code, weight, block = (funds.column(c).to_numpy() for c in ("amfi_code", "weight", "block"))
    stock = funds.column("stock_symbol").combine_chunks().dictionary_encode().indices.to_numpy()
    code_a, code_b = np.unique(code[block == x]), np.unique(code[block == y])
    common, shared = np.zeros((len(code_a), len(code_b)), np.int64), np.zeros((len(code_a), len(code_b)))
    order = np.argsort(stock, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(stock[order])) + 1):
        a, b = rows[block[rows] == x], rows[block[rows] == y]
        pairs = np.ix_(np.searchsorted(code_a, code[a]), np.searchsorted(code_b, code[b]))
        common[pairs] += 1
        shared[pairs] += np.minimum.outer(weight[a], weight[b])
    i, j = np.nonzero(common)
    if x == y:  # within one block, every pair comes up twice
        once = i < j
        i, j = i[once], j[once]
    return pa.table({
        "portfolio_date": pa.repeat(funds.column("portfolio_date")[0], len(i)),
        "amfi_code_a": np.minimum(code_a[i], code_b[j]), "amfi_code_b": np.maximum(code_a[i], code_b[j]),
        "common_stocks": common[i, j], "overlap_pct": shared[i, j]})


def holdings_overlap(holdings: DataFrame, block_funds: int = OVERLAP_FUNDS) -> DataFrame:
    """Per date and pair of funds with common stocks: their number and the common weight.

    Funds fall into blocks of about ``block_funds``. Each pair of blocks is one table of sums, so a task holds
    no more however many funds share a stock.
    """
    weights = materialize(holdings.where("weight_pct is not null").groupBy("portfolio_date", "stock_symbol", "amfi_code")
                          .agg(F.sum("weight_pct").alias("weight")), "stock_weights")
    n_rows, n_funds = weights.agg(F.count("*"), F.count_distinct("amfi_code")).first()
    blocks = max(1, ceil(n_funds / block_funds))
    block = F.pmod(F.xxhash64("amfi_code"), F.lit(blocks)).cast("int")
    sent = weights.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = sent.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).drop("other")
    return spread(sent, ["portfolio_date", "x", "y"], n_rows * blocks).groupBy("portfolio_date", "x", "y").applyInArrow(
        _common_weights, "portfolio_date date, amfi_code_a bigint, amfi_code_b bigint, common_stocks bigint, overlap_pct double")
