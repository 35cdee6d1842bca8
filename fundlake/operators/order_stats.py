"""Distributed order statistics: global positions, ranks, quantiles, medians.

Spark's exact ``percentile``/``median`` aggregates and un-partitioned windows
hold a whole group in one task. These helpers instead range-partition the rows,
number them inside each partition and add per-partition offsets. Only the table of
offsets, with one row per partition, comes to one place.

A tie-break hash over all columns of a row spreads a heavily repeated value over
several partitions, so a value held by a third of all rows does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import materialize, shuffle_partitions

_PID, _MID, _OFF, _N = "_op_pid", "_op_mid", "_op_off", "_op_n"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spread_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Deterministic per-row hash used to split runs of equal sort keys."""
    cols = list(columns) if columns is not None else df.columns
    return F.xxhash64(*[F.col(c) for c in cols])


def global_positions(df: DataFrame, order_by: Sequence[Column | str], out: str = "pos") -> DataFrame:
    """Attach the 1-based position of every row in the order given by ``order_by``.

    Rows equal on all of ``order_by`` get consecutive positions in an unspecified
    order, and stay in one partition; append a tie-break column to spread them.

    Spark range-partitions and sorts the rows, each row keeps its partition and
    its number in it, and the result is stored once. Partition sizes, read from
    the stored rows, then give the offsets.
    """
    keys = [_as_col(c).asc_nulls_first() for c in order_by]
    ordered = df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys).sortWithinPartitions(*keys)
    stored = materialize(_numbered(ordered), "ordered_rows")
    return _with_offsets(stored, stored.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N)), out)


def _numbered(df: DataFrame) -> DataFrame:
    """Add each row's partition and its number in that partition, from 0."""
    index = F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33)
    return df.withColumns({_PID: F.spark_partition_id(), _MID: index})


def _with_offsets(numbered: DataFrame, sizes: DataFrame, out: str) -> DataFrame:
    """Turn numbers within partitions into positions 1, 2, ... over all of them."""
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = sizes.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    return (numbered.join(F.broadcast(offsets), _PID)
            .withColumn(out, F.col(_OFF) + F.col(_MID) + F.lit(1)).drop(_PID, _MID, _OFF))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_by: Sequence[str] = (), prefix: str = "q") -> DataFrame:
    """Exact linear-interpolation quantiles of non-NULL ``value`` per group.

    Quantile p sits at 0-based position p * (m - 1) among the m sorted values of
    its group, interpolating between the neighbouring order statistics. Output:
    the group columns, ``n`` (count of values) and one column per probability
    named ``f"{prefix}{i}"`` in the order of ``probs``. Groups without values are
    absent.
    """
    groups = list(group_by)
    present = df.where(F.col(value).isNotNull()).select(
        *groups, F.col(value).alias("_op_v"), spread_hash(df).alias("_op_tie"))
    ordered = global_positions(present, [*groups, "_op_v", "_op_tie"], out="_op_pos")
    spans = ordered.groupBy(*groups).agg(F.min("_op_pos").alias("_op_start"),
                                         F.count(F.lit(1)).alias("n"))
    local = (ordered.join(spans, groups, "inner") if groups else ordered.crossJoin(F.broadcast(spans)))
    local = local.withColumn("_op_idx", F.col("_op_pos") - F.col("_op_start"))
    needed = None
    for p in probs:
        k = F.lit(float(p)) * (F.col("n") - F.lit(1))
        cond = (F.col("_op_idx") == F.floor(k)) | (F.col("_op_idx") == F.ceil(k))
        needed = cond if needed is None else needed | cond
    picked = local.where(needed)
    exprs = []
    for i, p in enumerate(probs):
        k = F.lit(float(p)) * (F.col("n") - F.lit(1))
        exprs.append(F.max(F.when(F.col("_op_idx") == F.floor(k), F.col("_op_v"))).alias(f"_lo{i}"))
        exprs.append(F.max(F.when(F.col("_op_idx") == F.ceil(k), F.col("_op_v"))).alias(f"_hi{i}"))
    summary = picked.groupBy(*groups, "n").agg(*exprs)
    out_cols = [*groups, "n"]
    for i, p in enumerate(probs):
        k = F.lit(float(p)) * (F.col("n") - F.lit(1))
        frac = k - F.floor(k)
        lo_v, hi_v = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out_cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(f"{prefix}{i}"))
    return summary.select(*out_cols)


def exact_median(df: DataFrame, value: str, group_by: Sequence[str] = (), out: str = "median") -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per group."""
    q = exact_quantiles(df, value, [0.5], group_by)
    return q.select(*group_by, F.col("q0").alias(out))


def add_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Dense ids 1..n without a global sort.

    Rows are numbered inside each input partition and offset by the sizes of the
    partitions before it. The input must be deterministic under recomputation
    (for example a table read back from files), because ids follow the input
    partitioning.
    """
    sizes = df.groupBy(F.spark_partition_id().alias(_PID)).agg(F.count(F.lit(1)).alias(_N))
    return _with_offsets(_numbered(df), sizes, name)


def grouped_average_rank(long: DataFrame, group: str, value: str, out: str,
                         descending_groups: Sequence[str] = ()) -> DataFrame:
    """Average 1-based rank of ``value`` among ties within each ``group``.

    Groups listed in ``descending_groups`` rank the largest value first. All
    groups share one range-partitioned ordering, so ranking several metrics costs
    a single sort. NULL values get a NULL rank.
    """
    signed = (F.when(F.col(group).isin(*descending_groups), -F.col(value)).otherwise(F.col(value))
              if descending_groups else F.col(value))
    keyed = long.withColumn("_op_sv", signed)
    present = keyed.where(F.col("_op_sv").isNotNull())
    tie = spread_hash(present).alias("_op_tie")
    pos = global_positions(present.select(group, "_op_sv", tie), [group, "_op_sv", "_op_tie"], out="_op_pos")
    starts = pos.groupBy(group).agg(F.min("_op_pos").alias("_op_start"))
    runs = (pos.groupBy(group, "_op_sv").agg(F.min("_op_pos").alias("_op_lo"), F.max("_op_pos").alias("_op_hi"))
            .join(starts, group)
            .select(group, "_op_sv",
                    ((F.col("_op_lo") + F.col("_op_hi")) / F.lit(2.0) - F.col("_op_start") + F.lit(1.0)).alias(out)))
    return keyed.join(runs, [group, "_op_sv"], "left").drop("_op_sv")
