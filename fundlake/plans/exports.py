"""The end-to-end analytics run: checks, metric tables, scorecard and exports.

The per-fund statistics are computed once (one shuffle of the NAV history)
and checkpointed, and every metric table, the scorecard and the findings are
derived from that one-row-per-fund table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.plans import metrics, quality, scorecard
from fundlake.sources.landed import Landed
from fundlake.sources.sinks import round_doubles, write_csv, write_table

#: Decimals of the metric exports; daily returns keep more, the score fewer.
EXPORT_DIGITS = 4
RETURN_DIGITS = 6
SCORE_DIGITS = 2


def run_analytics(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Run every analytics step, write the exports under ``out`` and return the rounded scorecard."""
    from fundlake.jobs import FundData

    landed = Landed(spark, data_dir)
    profile = quality.data_profile({name: landed[name] for name in
                                    ("fund_master", "nav_history", "scheme_performance", "benchmark_indices")})
    write_table(profile, f"{out}/data_profile")
    fd = FundData(spark, data_dir, reuse=True)
    returns = fd.returns
    write_table(metrics.check_first_return_null(returns), f"{out}/check_first_return_null")
    write_csv(returns, f"{out}/daily_returns", RETURN_DIGITS)
    fd.materialize_statistics()
    for name, table in (("cagr_summary", fd.cagr), ("sharpe_ratio", fd.sharpe), ("sortino_ratio", fd.sortino),
                        ("alpha_beta", fd.alpha), ("max_drawdown", fd.drawdown)):
        write_csv(table, f"{out}/{name}", EXPORT_DIGITS, single_file=True)
    card = fd.scorecard
    export = round_doubles(card, EXPORT_DIGITS, {"composite_score": SCORE_DIGITS})
    write_csv(export, f"{out}/fund_scorecard", single_file=True)
    insights = scorecard.performance_insights(
        fd.cagr, fd.sharpe, fd.sortino, fd.drawdown, fd.alpha, card,
        scorecard.category_median_cagr(fd.cagr), scorecard.tracking_error(fd.panel, fd.funds, scorecard.top_funds(fd.scorecard)))
    write_table(insights, f"{out}/performance_insights")
    return spark.read.option("header", True).schema(export.schema).csv(f"{out}/fund_scorecard")
