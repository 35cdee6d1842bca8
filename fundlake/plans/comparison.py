"""Funds against each other, against their own past, and against the figures supplied for them."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import year_fraction, years_back
from fundlake.operators.timeseries import nearest_values
from fundlake.plans.metrics import MIN_CAGR_YEARS, MIN_OBSERVATIONS

#: Funds in a block at most, and the least number of blocks. Each pair of blocks is one task's work, and every series is sent once per block.
BLOCK_FUNDS, BLOCKS = 6000, 8
#: Funds of either block that are compared at a time.
TILE_FUNDS = 256


def rolling_returns(nav: DataFrame, funds: DataFrame, years: int = 3) -> DataFrame:
    """The spread of each fund's yearly growth over every span of ``years`` years that its history holds.

    A span starts at the NAV nearest the day ``years`` years before its end. Funds whose history is
    shorter have no row.
    """
    ends = (nav.join(nav.groupBy("amfi_code").agg(F.min("date").alias("first_date")), "amfi_code")
            .select("amfi_code", F.col("date").alias("end_date"), F.col("nav").alias("end_nav"), "first_date",
                    years_back("date", years).alias("date")).where("date >= first_date"))
    held = year_fraction("nearest_date", "end_date")
    spans = (ends.join(nearest_values(nav, ends, "amfi_code"), ["amfi_code", "date"]).where(held > MIN_CAGR_YEARS)
             .select("amfi_code", (F.pow(F.col("end_nav") / F.col("nearest_nav"), 1 / held) - 1).alias("growth")))
    # A fund has one span per day of its history at most, so its exact median is small work.
    spread = spans.groupBy("amfi_code").agg(
        F.count("*").alias("windows"), F.min("growth").alias("worst_return"), F.median("growth").alias("median_return"),
        F.avg("growth").alias("mean_return"), F.max("growth").alias("best_return"),
        F.avg((F.col("growth") < 0).cast("double")).alias("negative_share"))
    return funds.select("amfi_code", "scheme_name").join(spread, "amfi_code")


def _series_matrix(rows: list[dict], days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by fund and day, less the fund's mean (0 where there is none), and which days are there."""
    values, there = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for i, row in enumerate(rows):
        at = np.searchsorted(days, row["days"])
        values[i, at] = row["returns"] - np.mean(row["returns"])
        there[i, at] = 1
    return values, there


def correlate(a: list[dict], b: list[dict], min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days and Pearson correlation of every series of ``a`` with every one of ``b``.

    The correlation is NaN where a series is constant on the common days.
    """
    days = np.unique(np.concatenate([r["days"] for r in a + b]))
    (x, in_x), (y, in_y) = _series_matrix(a, days), _series_matrix(b, days)
    n = in_x @ in_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        square_x, square_y = x ** 2 @ in_y.T, in_x @ (y ** 2).T
        var_x, var_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = np.clip((x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y), -1, 1)
    # Sums can't tell a constant series from one that hardly moves, so such pairs are looked at day by day.
    doubtful = (n >= min_days) & ~((var_x > 1e-9 * square_x) & (var_y > 1e-9 * square_y))
    for i, j in zip(*np.nonzero(doubtful)):
        _, at_a, at_b = np.intersect1d(a[i]["days"], b[j]["days"], assume_unique=True, return_indices=True)
        p, q = a[i]["returns"][at_a], b[j]["returns"][at_b]
        found[i, j] = np.nan if np.ptp(p) == 0 or np.ptp(q) == 0 else np.corrcoef(p, q)[0, 1]
    return n, found


def _block_pair(batches: Iterator[pa.RecordBatch], min_days: int) -> Iterator[pa.RecordBatch]:
    """Correlations of the funds of block ``x`` with those of block ``y``, given their series."""
    sides: dict[int, list[dict]] = {}
    for batch in batches:
        x, y = batch.column("x")[0].as_py(), batch.column("y")[0].as_py()
        for code, block, days, returns in zip(*(batch.column(c) for c in ("amfi_code", "block", "days", "returns"))):
            sides.setdefault(block.as_py(), []).append(
                {"amfi_code": code.as_py(), "days": days.values.to_numpy(), "returns": returns.values.to_numpy()})
    a, b = ([side[i:i + TILE_FUNDS] for i in range(0, len(side), TILE_FUNDS)] for side in (sides.get(x, []), sides.get(y, [])))
    for p, one in enumerate(a):
        for q, two in enumerate(b):
            if x == y and q < p:
                continue
            code_a, code_b = (np.array([r["amfi_code"] for r in side], np.int64) for side in (one, two))
            n, found = correlate(one, two, min_days)
            i, j = np.nonzero(n >= min_days)
            if x == y and p == q:  # within one tile, every pair comes up twice
                once = code_a[i] < code_b[j]
                i, j = i[once], j[once]
            yield pa.RecordBatch.from_pydict({
                "amfi_code_a": np.minimum(code_a[i], code_b[j]), "amfi_code_b": np.maximum(code_a[i], code_b[j]),
                "common_days": n[i, j].astype(np.int64), "correlation": pa.array(found[i, j], pa.float64(), from_pandas=True)})


def return_correlations(returns: DataFrame, min_days: int = MIN_OBSERVATIONS, block_funds: int = BLOCK_FUNDS) -> DataFrame:
    """Correlation of daily returns for every pair of funds with at least ``min_days`` common dates.

    Each fund's series is packed into one row. Funds fall into blocks of at most about ``block_funds``, and
    each pair of blocks is solved by matrix products, instead of joining all funds on every date. Up to
    ``BLOCKS * block_funds`` funds, what is shuffled grows with the number of funds, not with that of their pairs.
    """
    series = (returns.where("daily_return is not null").groupBy("amfi_code")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return"))).alias("series"))
              .select("amfi_code", F.col("series.day").alias("days"), F.col("series.daily_return").alias("returns")))
    n_funds = returns.agg(F.count_distinct("amfi_code")).first()[0]
    blocks = max(BLOCKS, ceil(n_funds / block_funds))
    block = F.pmod(F.xxhash64("amfi_code"), F.lit(blocks)).cast("int")
    sent = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sent = sent.select("amfi_code", "block", "days", "returns", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _block_pair(batches, min_days)

    return sent.groupBy("x", "y").applyInArrow(
        solve, "amfi_code_a bigint, amfi_code_b bigint, common_days bigint, correlation double")


def performance_reconciliation(performance: DataFrame, cagr: DataFrame, sharpe: DataFrame, sortino: DataFrame,
                               drawdown: DataFrame, alpha: DataFrame) -> DataFrame:
    """Supplied performance figures beside those computed from the NAV history, one row per fund and metric.

    Alpha is left out: the supplied one is a return over the benchmark, the computed one an intercept.
    """
    computed = {
        "return_1yr_pct": F.col("cagr_1y") * 100, "return_3yr_pct": F.col("cagr_3y") * 100,
        "return_5yr_pct": F.col("cagr_5y") * 100, "std_dev_ann_pct": F.col("annualized_volatility") * 100,
        "sharpe_ratio": F.col("own_sharpe"), "sortino_ratio": F.col("own_sortino"),
        "max_drawdown_pct": F.col("max_drawdown") * 100, "beta": F.col("own_beta")}
    both = performance.select("amfi_code", *computed)
    for own in (cagr.select("amfi_code", "cagr_1y", "cagr_3y", "cagr_5y"),
                sharpe.select("amfi_code", "annualized_volatility", F.col("sharpe_ratio").alias("own_sharpe")),
                sortino.select("amfi_code", F.col("sortino_ratio").alias("own_sortino")),
                drawdown.select("amfi_code", "max_drawdown"), alpha.select("amfi_code", F.col("beta").alias("own_beta"))):
        both = both.join(own, "amfi_code", "left")
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("supplied"), own.alias("computed"))
                      for name, own in computed.items()])
    return (both.select("amfi_code", F.inline(pairs))
            .withColumn("difference", F.col("computed") - F.col("supplied")))
