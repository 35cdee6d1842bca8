"""Per-fund return and risk metrics.

All per-fund statistics are computed by :func:`fund_statistics` in one pass:
the NAV rows (paired with the benchmark's return on the same date through a
size-checked broadcast join) are shuffled once by fund, the windows (returns,
running peak, last date) run over that partitioning, and a single aggregate on
the same key produces every statistic. The public metric tables are
projections of that one-row-per-fund result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.dates import years_back
from fundlake.operators.timeseries import drawdown_series, nearest_observation, pct_change

#: Annual risk-free rate used by the Sharpe and Sortino ratios.
RISK_FREE_RATE = 0.065
#: Trading days per year.
PERIODS = 252
#: Minimum number of daily returns (or return pairs) for a ratio or regression.
MIN_OBSERVATIONS = 30
#: CAGR horizons in years.
HORIZONS = (1, 3, 5)
#: Minimum elapsed years for a CAGR (shorter spans give NULL).
MIN_CAGR_YEARS = 0.1
#: Stand-in for a zero standard deviation or running peak.
TINY = 1e-6
#: Benchmark used for alpha, beta and tracking error.
REFERENCE_INDEX = "NIFTY100"

FUND_ATTRIBUTES = ["amfi_code", "scheme_name", "fund_house", "category", "sub_category"]


def daily_returns(nav: DataFrame, pad: bool = True) -> DataFrame:
    """date, amfi_code, nav, daily_return: nav / previous observation's nav - 1 per fund."""
    out = pct_change(nav.select("amfi_code", "date", "nav"), "amfi_code", "date", "nav",
                     "daily_return", pad=pad)
    return out.select("date", "amfi_code", "nav", "daily_return")


def benchmark_returns(bench: DataFrame, index_name: str | None = None) -> DataFrame:
    """index_name, date, close_value, daily_return per index on its own calendar.

    NULL closes are padded with the last earlier close before taking returns;
    the landed close is output unchanged.
    """
    if index_name is not None:
        bench = bench.where(F.col("index_name") == index_name)
    out = pct_change(bench.select("index_name", "date", "close_value"), "index_name", "date",
                     "close_value", "daily_return", pad=True)
    return out.select("index_name", "date", "close_value", "daily_return")


def fund_statistics(nav: DataFrame, bench: DataFrame | None = None,
                    index_name: str = REFERENCE_INDEX, rf: float = RISK_FREE_RATE,
                    periods: int = PERIODS, horizons=HORIZONS) -> DataFrame:
    """One row per fund with every building block of the metric tables.

    Columns: amfi_code, rows, end_date, end_nav, start_<N>y (struct date/value
    of the row nearest end - N years), n_ret, mean_ret, sd_ret, mean_excess,
    downside_sq (mean squared shortfall below the daily risk-free rate),
    n_pairs, slope, intercept, dd (struct drawdown/date/peak_date of the worst
    drawdown).
    """
    daily_rf = rf / periods
    rows = nav.select("amfi_code", "date", "nav")
    if bench is not None:
        index_ret = (benchmark_returns(bench, index_name)
                     .select("date", F.col("daily_return").alias("index_return")))
        # One index after cleaning has at most one row per calendar date (its dedup
        # key), a few hundred rows per year of history, so it is safe to broadcast.
        rows = rows.join(F.broadcast(index_ret), "date", "left")
    else:
        rows = rows.withColumn("index_return", F.lit(None).cast("double"))
    rows = pct_change(rows, "amfi_code", "date", "nav", "r", pad=True)
    rows = drawdown_series(rows, "amfi_code", "date", "nav", zero_peak=TINY)
    whole = Window.partitionBy("amfi_code")
    rows = rows.withColumn("_end_date", F.max("date").over(whole))
    r = F.col("r")
    pair = r.isNotNull() & F.col("index_return").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.max("date").alias("end_date"),
        F.max_by("nav", "date").alias("end_nav"),
        F.count(r).alias("n_ret"),
        F.avg(r).alias("mean_ret"),
        F.stddev_samp(r).alias("sd_ret"),
        F.avg(r - F.lit(daily_rf)).alias("mean_excess"),
        F.avg(F.when(r.isNotNull(), F.pow(F.least(r - F.lit(daily_rf), F.lit(0.0)), 2))).alias("downside_sq"),
        F.count_if(pair).alias("n_pairs"),
        F.regr_slope(F.when(pair, r), F.when(pair, F.col("index_return"))).alias("slope"),
        F.regr_intercept(F.when(pair, r), F.when(pair, F.col("index_return"))).alias("intercept"),
        F.min(F.struct(F.col("drawdown").alias("drawdown"), F.col("date").alias("trough_date"),
                       F.col("peak_date").alias("peak_date"))).alias("dd"),
    ]
    for n in horizons:
        aggs.append(nearest_observation(years_back("_end_date", n)).alias(f"start_{n}y"))
    return rows.groupBy("amfi_code").agg(*aggs)


def _cagr(stats: DataFrame, n: int) -> Column:
    start = F.col(f"start_{n}y")
    years = F.datediff(F.col("end_date"), start["date"]) / F.lit(365.25)
    growth = F.try_divide(F.col("end_nav"), start["value"])
    return F.when(years > MIN_CAGR_YEARS, F.pow(growth, F.lit(1.0) / years) - F.lit(1.0))


def _attach(metrics: DataFrame, funds: DataFrame, attrs) -> DataFrame:
    return funds.select(*attrs).join(metrics, "amfi_code", "inner")


def cagr_summary(stats: DataFrame, funds: DataFrame, horizons=HORIZONS) -> DataFrame:
    """CAGR per horizon from each fund's own last NAV; funds with < 2 rows are omitted."""
    m = stats.where(F.col("rows") >= 2).select(
        "amfi_code", *[_cagr(stats, n).alias(f"cagr_{n}y") for n in horizons])
    return _attach(m, funds, FUND_ATTRIBUTES).select(*FUND_ATTRIBUTES, *[f"cagr_{n}y" for n in horizons])


def sharpe_ratio(stats: DataFrame, funds: DataFrame, rf: float = RISK_FREE_RATE,
                 periods: int = PERIODS, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Annualised return, volatility and Sharpe ratio; funds with < ``min_obs`` returns omitted."""
    sd = F.col("sd_ret")
    safe_sd = F.when(sd == 0, F.lit(TINY)).otherwise(sd)
    m = stats.where(F.col("n_ret") >= min_obs).select(
        "amfi_code",
        (F.col("mean_ret") * F.lit(float(periods))).alias("annualized_return"),
        (sd * F.lit(math.sqrt(periods))).alias("annualized_volatility"),
        (F.col("mean_excess") / safe_sd * F.lit(math.sqrt(periods))).alias("sharpe_ratio"))
    cols = ["amfi_code", "scheme_name", "fund_house", "sub_category"]
    return _attach(m, funds, cols).select(*cols, "annualized_return", "annualized_volatility", "sharpe_ratio")


def sortino_ratio(stats: DataFrame, funds: DataFrame, rf: float = RISK_FREE_RATE,
                  periods: int = PERIODS, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Downside deviation (all returns in the mean) and Sortino ratio; NULL when no shortfall."""
    downside = F.sqrt(F.col("downside_sq")) * F.lit(math.sqrt(periods))
    m = (stats.where(F.col("n_ret") >= min_obs)
         .select("amfi_code", downside.alias("downside_deviation"),
                 (F.col("mean_ret") * F.lit(float(periods)) - F.lit(rf)).alias("_excess")))
    m = m.select("amfi_code", "downside_deviation",
                 F.when(F.col("downside_deviation") != 0,
                        F.col("_excess") / F.col("downside_deviation")).alias("sortino_ratio"))
    cols = ["amfi_code", "scheme_name", "fund_house"]
    return _attach(m, funds, cols).select(*cols, "downside_deviation", "sortino_ratio")


def alpha_beta(stats: DataFrame, funds: DataFrame, periods: int = PERIODS,
               min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Regression of fund returns on index returns; alpha = intercept * periods.

    Every fund with NAV rows stays; fewer than ``min_obs`` pairs or a constant
    index return give NULL alpha and beta.
    """
    ok = (F.col("n_pairs") >= min_obs) & F.col("slope").isNotNull()
    m = stats.select("amfi_code",
                     F.when(ok, F.col("intercept") * F.lit(float(periods))).alias("alpha"),
                     F.when(ok, F.col("slope")).alias("beta"))
    cols = ["amfi_code", "scheme_name", "fund_house"]
    return _attach(m, funds, cols).select(*cols, "alpha", "beta")


def max_drawdown(stats: DataFrame, funds: DataFrame) -> DataFrame:
    """Worst fall from a running peak with the peak and (first) trough dates; >= 2 rows."""
    m = stats.where(F.col("rows") >= 2).select(
        "amfi_code", F.col("dd.drawdown").alias("max_drawdown"),
        F.col("dd.peak_date").alias("peak_date"), F.col("dd.trough_date").alias("trough_date"))
    cols = ["amfi_code", "scheme_name", "fund_house"]
    return _attach(m, funds, cols).select(*cols, "max_drawdown", "peak_date", "trough_date")


def fund_return_summary(returns: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min and max of each fund's non-NULL returns."""
    r = F.col("daily_return")
    return returns.groupBy("amfi_code").agg(
        F.count(r).alias("n"), F.avg(r).alias("mean_return"), F.stddev_samp(r).alias("std_return"),
        F.min(r).alias("min_return"), F.max(r).alias("max_return"))


def check_first_return_null(returns: DataFrame) -> DataFrame:
    """Per fund: its first date and whether the return on that date is NULL."""
    first = F.min_by(F.struct(F.col("date"), F.col("daily_return").isNull().alias("is_null")), F.col("date"))
    return (returns.groupBy("amfi_code").agg(first.alias("_f"))
            .select("amfi_code", F.col("_f.date").alias("first_date"),
                    F.col("_f.is_null").alias("first_return_null")))
