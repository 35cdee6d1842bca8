"""Per-series window primitives (series = one fund or one index).

Every window is partitioned by the series key and ordered by date, so a
series' rows meet in one task but different series spread over the cluster.
A series is one fund's daily history (a few thousand rows for decades of
business days), which bounds the work any one task holds. Windows sharing the
same partitioning and order are evaluated after a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.relational import spread


def series_window(key: str | Sequence[str], date: str = "date"):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(date)


def running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def forward_fill(df: DataFrame, key, date: str, value: str, out: str | None = None) -> DataFrame:
    """Carry the last non-NULL value forward within each series; adds no rows."""
    w = running(series_window(key, date))
    return df.withColumn(out or value, F.last(F.col(value), ignorenulls=True).over(w))


def pct_change(df: DataFrame, key, date: str, value: str, out: str, pad: bool = True) -> DataFrame:
    """Simple return against the previous row of the series: v / previous v - 1.

    The previous row is the previous observation, not the previous calendar day.
    With ``pad`` (the default) NULL levels are first replaced by the last earlier
    level, so 1, NULL, 2 gives NULL, 0, 1. Division by zero yields NULL.
    """
    w = series_window(key, date)
    level = F.last(F.col(value), ignorenulls=True).over(running(w)) if pad else F.col(value)
    tmp = "_ts_level"
    df = df.withColumn(tmp, level)
    prev = F.lag(F.col(tmp)).over(w)
    return df.withColumn(out, F.try_divide(F.col(tmp), prev) - F.lit(1.0)).drop(tmp)


def drawdown_series(df: DataFrame, key, date: str = "date", value: str = "nav",
                    zero_peak: float = 1e-6) -> DataFrame:
    """Running peak, drawdown from it, and the earliest date the peak was reached.

    ``peak_date`` comes from a running max over (value, -day number): the largest
    value wins and, among equal values, the earliest date.
    """
    w = running(series_window(key, date))
    peak = F.max(F.struct(F.col(value).alias("v"), (-F.unix_date(F.col(date))).alias("d"))).over(w)
    df = df.withColumn("_ts_peak", peak)
    running_peak = F.col("_ts_peak.v")
    safe_peak = F.when(running_peak == 0, F.lit(zero_peak)).otherwise(running_peak)
    return (df.withColumn("running_peak", running_peak)
            .withColumn("drawdown", F.col(value) / safe_peak - F.lit(1.0))
            .withColumn("peak_date", F.date_from_unix_date(-F.col("_ts_peak.d")))
            .drop("_ts_peak"))


def rebase(df: DataFrame, key, date: str, value: str, out: str, base: float = 100.0) -> DataFrame:
    """Index each series to ``base`` at its first non-NULL value."""
    w = running(series_window(key, date))
    first = F.first(F.col(value), ignorenulls=True).over(w)
    return df.withColumn(out, F.col(value) / first * F.lit(base))


def nearest_observation(target: Column, date: str = "date", value: str = "nav") -> Column:
    """Aggregate: struct(date, value) of the row nearest ``target`` in either direction.

    Ties take the earlier date; there is no distance limit. Use inside
    ``groupBy(key).agg(...)``; the result is a struct with fields ``date`` and
    ``value``.
    """
    distance = F.abs(F.datediff(F.col(date), target))
    return F.min_by(F.struct(F.col(date).alias("date"), F.col(value).alias("value")),
                    F.struct(distance, F.col(date)))


def series_endpoints(df: DataFrame, key: str, date: str = "date", value: str = "nav") -> DataFrame:
    """First date, last date, last value and row count of each series."""
    return df.groupBy(key).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.max_by(F.col(value), F.col(date)).alias(f"last_{value}"),
        F.count(F.lit(1)).alias("rows"),
    )


def nearest_values(df: DataFrame, wanted: DataFrame, key: str, date: str = "date", value: str = "nav") -> DataFrame:
    """Each distinct (key, date) of ``wanted`` with the series' row nearest that date.

    Adds the columns ``nearest_<date>`` and ``nearest_<value>``. Ties take the earlier date and
    there is no distance limit. Keys without a series and NULL dates are absent. The rows of
    ``df`` are counted, so it should be a stored table.
    """
    seen = F.struct(F.col(date).alias("at"), F.col(value).alias("value"))
    both = df.select(key, date, seen.alias("_ts_seen"), F.lit(False).alias("_ts_asked")).unionByName(
        wanted.select(key, date).where(F.col(date).isNotNull()).distinct().withColumns(
            {"_ts_seen": F.lit(None).cast("struct<at:date,value:double>"), "_ts_asked": F.lit(True)}))
    both = spread(both, [key], 2 * df.count())
    # Range frames take in rows of the same date; each direction is a running window over its own sort.
    def last_seen(order: Column) -> Column:
        w = Window.partitionBy(key).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("_ts_seen", ignorenulls=True).over(w)

    before, after = F.col("_ts_before"), F.col("_ts_after")
    later = before.isNull() | (F.datediff(after["at"], F.col(date)) < F.datediff(F.col(date), before["at"]))
    found = both.withColumn("_ts_before", last_seen(F.col(date).asc())).withColumn("_ts_after", last_seen(F.col(date).desc()))
    return (found.where("_ts_asked").withColumn("_ts_near", F.when(later, after).otherwise(before))
            .where("_ts_near is not null")
            .select(key, date, F.col("_ts_near.at").alias(f"nearest_{date}"), F.col("_ts_near.value").alias(f"nearest_{value}")))
