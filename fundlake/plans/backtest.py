"""Whether the scorecard's grades foretell growth: funds graded on what was known, and what came of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.order_stats import exact_median
from fundlake.plans import metrics, scorecard
from fundlake.session import materialize


def _year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def scorecard_backtest(nav: DataFrame, bench: DataFrame, funds: DataFrame) -> DataFrame:
    """Per year end and grade: how many funds had it, and how they grew in the following year.

    A year end counts if the history has a NAV up to it and one a year later or after. Funds are graded anew from the
    rows dated up to it, among the funds that had any. Fund attributes are taken as they stand.

    All year ends are graded in one pass. Each NAV row goes to every year end that knows it, and the pair of year
    end and fund takes the place of the fund in the scorecard's plan.
    """
    year = F.year("date")
    last = F.max("date")
    tests = nav.agg((F.year(last) - F.when(last == _year_end(F.year(last)), 1).otherwise(2)).alias("to"))  # one row
    known = (nav.crossJoin(F.broadcast(tests)).where(year <= F.col("to"))
             .select("amfi_code", "date", "nav", F.explode(F.sequence(year, "to")).alias("year")))
    key = F.struct(_year_end(F.col("year")).alias("as_of"), "amfi_code")
    stats = materialize(metrics.fund_statistics(known.select(key.alias("amfi_code"), "date", "nav"), bench), "backtest_statistics")

    tested = stats.select(F.col("amfi_code").alias("key")).join(funds, F.col("key.amfi_code") == funds["amfi_code"]).drop("amfi_code")
    tested = tested.withColumnRenamed("key", "amfi_code")
    graded = scorecard.fund_scorecard(
        tested, metrics.cagr_summary(stats, tested), metrics.sharpe_ratio(stats, tested), metrics.alpha_beta(stats, tested),
        metrics.max_drawdown(stats, tested), cohort=F.col("amfi_code.as_of"))

    following = nav.groupBy("amfi_code", (year - 1).alias("year")).agg(F.max_by("nav", "date").alias("next_nav"))
    following = following.select(key.alias("amfi_code"), "next_nav")
    followed = materialize(
        graded.select("amfi_code", "grade").join(stats.select("amfi_code", "end_nav"), "amfi_code").join(following, "amfi_code", "left")
        .select("amfi_code.as_of", "grade", (F.col("next_nav") / F.col("end_nav") - 1).alias("next_return")), "backtest_funds")
    middle = exact_median(followed, "next_return", ["as_of", "grade"], out="median_return")
    return (followed.groupBy("as_of", "grade").agg(F.count("*").alias("funds"), F.count("next_return").alias("followed"),
                                                   F.avg("next_return").alias("mean_return"))
            .join(middle, ["as_of", "grade"], "left"))
