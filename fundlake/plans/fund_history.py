"""What a fund's history tells beside its yearly figures: falls and recoveries, how it follows the
market up and down, NAVs that look wrong, and what its managers bought and sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.relational import broadcast_if_small, spread
from fundlake.operators.timeseries import pct_change, running, series_window
from fundlake.plans.metrics import REFERENCE_INDEX
from fundlake.session import materialize

#: A fall counts as an episode from this depth on.
MIN_DEPTH = 0.05
#: A return is a jump if it is more than so many deviations from the fund's median return.
JUMP_DEVIATIONS = 10
#: Deviation assumed for funds that hardly move, and the share of a jump that the next return takes back if it was a slip.
LEAST_DEVIATION, TAKEN_BACK = 0.0005, 0.8
#: Median absolute deviation to standard deviation of a normal distribution.
_MAD_SCALE = 1.4826
#: Days without a NAV, and observations with the same NAV, from which on they are reported.
GAP_DAYS, STALE_ROWS = 10, 10
#: Changes of weight below this many decimals are rounding.
WEIGHT_DECIMALS = 6


def drawdown_episodes(nav: DataFrame, min_depth: float = MIN_DEPTH) -> DataFrame:
    """Every fall of a fund by ``min_depth`` or more, from its peak to the day the peak is reached again.

    ``peak_date`` is the last day at the peak. ``recovery_date`` and ``days_to_recover`` (counted from the trough) are
    NULL while the fund is still below it. Among equally low days the first is the trough.

    Every day at or above all earlier ones opens a stretch, which the next such day closes. Windows
    and sums all follow the fund, so its rows are shuffled once.
    """
    by_date = series_window("amfi_code")
    at_peak = (F.col("nav") >= F.max("nav").over(running(by_date))).cast("int")
    stretches = (nav.select("amfi_code", "date", "nav", at_peak.alias("at_peak"))
                 .withColumn("stretch", F.sum("at_peak").over(running(by_date)))
                 .groupBy("amfi_code", "stretch").agg(
                     F.min("date").alias("peak_date"), F.max("nav").alias("peak_nav"),
                     F.min(F.struct("nav", "date")).alias("trough"))
                 .withColumn("recovery_date", F.lead("peak_date").over(series_window("amfi_code", "stretch"))))
    depth = F.col("trough.nav") / F.col("peak_nav") - 1
    return stretches.where(depth <= -min_depth).select(
        "amfi_code", "peak_date", F.col("trough.date").alias("trough_date"), "recovery_date", depth.alias("depth"),
        F.datediff("trough.date", "peak_date").alias("days_to_trough"),
        F.datediff("recovery_date", "trough.date").alias("days_to_recover"))


def _monthly_returns(series: DataFrame, key: str, value: str) -> DataFrame:
    """(key, month, monthly_return) between the last values of neighbouring calendar months."""
    month = F.trunc("date", "month")
    ends = series.where(F.col(value) > 0).groupBy(key, month.alias("month")).agg(F.max_by(value, "date").alias("end"))
    by_month = series_window(key, "month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return (ends.withColumn("monthly_return", F.when(follows, F.col("end") / F.lag("end").over(by_month) - 1))
            .where("monthly_return is not null").select(key, "month", "monthly_return"))


def market_capture(nav: DataFrame, bench: DataFrame, funds: DataFrame, index_name: str = REFERENCE_INDEX) -> DataFrame:
    """How much of the index's gains and losses each fund took part in, by calendar months.

    ``up_capture_pct`` is the fund's mean monthly growth in months in which the index rose, as a percentage of the
    index's own in the same months; ``down_capture_pct`` is the same for months in which it fell. Means are
    geometric. A side without months is NULL. Months that follow a month without values are left out.
    """
    index = _monthly_returns(bench.where(F.col("index_name") == index_name), "index_name", "close_value")
    index = index.select("month", F.col("monthly_return").alias("index_return"))
    both = _monthly_returns(nav, "amfi_code", "nav").join(F.broadcast(index), "month")  # one row per month

    def growth(value: str, side: Column) -> Column:
        return F.exp(F.avg(F.when(side, F.log1p(value)))) - 1

    sides = {"up": F.col("index_return") > 0, "down": F.col("index_return") < 0}
    found = both.groupBy("amfi_code").agg(
        *[F.count_if(side).alias(f"{name}_months") for name, side in sides.items()],
        *[(growth("monthly_return", side) / growth("index_return", side) * 100).alias(f"{name}_capture_pct")
          for name, side in sides.items()])
    return funds.select("amfi_code", "scheme_name").join(found, "amfi_code")


def nav_anomalies(nav: DataFrame) -> DataFrame:
    """Places in the NAV history that someone should look at, before they distort returns and ratios.

    ``kind`` is one of

    * ``slip``: a jump that the next return takes back, as a mistyped NAV does; ``size`` is the return,
    * ``jump``: any other return far from the fund's usual ones,
    * ``gap``: more than ``GAP_DAYS`` days between two NAVs; ``size`` is the number of days,
    * ``stale``: ``STALE_ROWS`` or more successive NAVs that are equal; ``size`` is their number.

    The way back from a slip isn't reported again, and of slips on successive days only the first is. A place runs from ``from_date`` to ``to_date``.
    The rows of ``nav`` are counted, so it should be a stored table.
    """
    by_date, whole = series_window("amfi_code"), Window.partitionBy("amfi_code")
    moved = F.coalesce(F.col("nav") != F.lag("nav").over(by_date), F.lit(True)).cast("int")
    # A fund has one return per day of its history at most, so its exact medians are small work.
    rows = (pct_change(spread(nav.select("amfi_code", "date", "nav"), ["amfi_code"], nav.count()), "amfi_code", "date", "nav", "r")
            .withColumn("before", F.lag("date").over(by_date)).withColumn("level", F.sum(moved).over(running(by_date)))
            .withColumn("two_days", F.lead("nav").over(by_date) / F.lag("nav").over(by_date) - 1)
            .withColumn("median", F.median("r").over(whole))
            .withColumn("deviation", F.greatest(F.median(F.abs(F.col("r") - F.col("median"))).over(whole) * _MAD_SCALE, F.lit(LEAST_DEVIATION))))
    far = F.abs(F.col("r") - F.col("median")) > JUMP_DEVIATIONS * F.col("deviation")
    back = far & F.coalesce(F.abs("two_days") <= (1 - TAKEN_BACK) * F.abs("r"), F.lit(False))
    rows = rows.withColumn("slip", back).withColumn("after_slip", F.lag("slip", 1, False).over(by_date))
    days = F.datediff("date", "before")

    def place(kind: Column, size: Column) -> Column:
        return F.struct(kind.alias("kind"), F.col("before").alias("from_date"), F.col("date").alias("to_date"), size.cast("double").alias("size"))

    single = rows.select("amfi_code", F.inline(F.array_compact(F.array(
        F.when(far & ~F.col("after_slip"), place(F.when(F.col("slip"), "slip").otherwise("jump"), F.col("r"))),
        F.when(days > GAP_DAYS, place(F.lit("gap"), days))))))
    stale = (rows.groupBy("amfi_code", "level").agg(F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count("*").alias("n"))
             .where(F.col("n") >= STALE_ROWS)
             .select("amfi_code", F.lit("stale").alias("kind"), "from_date", "to_date", F.col("n").cast("double").alias("size")))
    return single.unionByName(stale)


def portfolio_changes(holdings: DataFrame) -> DataFrame:
    """What each fund bought and sold between neighbouring portfolio dates, by stock.

    ``change`` is ``new``, ``raised``, ``kept``, ``cut`` or ``sold``; weights are percentages of the fund, 0 where it
    doesn't hold the stock. Rows of one stock are added up, and rows without symbol or weight left out.

    A holding counts as held after its own date and as held before the fund's next one, so one sum
    by fund, date and stock puts both sides together without joining the table with itself.
    """
    held = holdings.where("stock_symbol is not null and weight_pct is not null")
    by_date = series_window("amfi_code", "portfolio_date")
    dates = materialize(held.select("amfi_code", "portfolio_date").distinct()
                        .withColumn("previous_date", F.lag("portfolio_date").over(by_date))
                        .withColumn("next_date", F.lead("portfolio_date").over(by_date)), "portfolio_dates")
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("portfolio_date").alias("at"), F.col("previous_date").alias("previous"), none.alias("before"), F.col("weight_pct").alias("after")),
        F.struct(F.col("next_date").alias("at"), F.col("portfolio_date").alias("previous"), F.col("weight_pct").alias("before"), none.alias("after")))
    both = (held.join(broadcast_if_small(dates, row_bytes=32), ["amfi_code", "portfolio_date"])
            .select("amfi_code", "stock_symbol", F.inline(sides)).where("at is not null and previous is not null")
            .groupBy("amfi_code", "previous", "at", "stock_symbol")
            .agg(F.sum("before").alias("weight_before"), F.sum("after").alias("weight_after")))
    moved = F.round(F.col("weight_after") - F.col("weight_before"), WEIGHT_DECIMALS)
    change = (F.when(moved == 0, "kept").when(F.col("weight_before") == 0, "new").when(F.col("weight_after") == 0, "sold")
              .when(moved > 0, "raised").otherwise("cut"))
    return both.select("amfi_code", F.col("previous").alias("previous_date"), F.col("at").alias("portfolio_date"), "stock_symbol",
                       change.alias("change"), "weight_before", "weight_after")
