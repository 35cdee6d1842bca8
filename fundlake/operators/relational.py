"""Keyed relational primitives: dedup, referential checks, top-k, reshaping."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Largest table that is sent whole to every executor.
BROADCAST_BYTES = 128 << 20
#: Rows that one task sorts or groups at a time where their number is known.
ROWS_PER_TASK = 250_000


def broadcast_if_small(stored: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``stored`` marked for a broadcast join if its counted rows fit into ``limit``; else the join shuffles."""
    return F.broadcast(stored) if stored.count() * row_bytes <= limit else stored


def spread(df: DataFrame, keys: Sequence[str], rows: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt by ``keys`` to so many tasks that each gets about ``per_task`` of its ``rows``.

    Spark's own number of tasks is fixed or follows the compressed size, so that the memory of a task grows with the table.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, ceil(rows / per_task)), *keys)


def first_rows_by_key(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """The ``order`` values of the first row of each key (lowest ``order`` wins).

    Runs as a hash aggregate with a map-side partial step, so a key that repeats
    millions of times collapses before the shuffle instead of landing whole in
    one task. ``order`` must be unique per row (a landing sequence number).
    """
    return df.groupBy(*keys).agg(F.min(order).alias(order)).select(order)


def mark_first_by_key(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq",
                      candidates: Column | None = None, flag: str = "_is_first") -> DataFrame:
    """Add boolean ``flag``: True on the first row (lowest ``order``) of each key.

    Only rows where ``candidates`` holds compete (all rows by default); other rows
    get NULL. The first rows are found by a partial aggregate and joined back on
    the unique ``order`` column, which is evenly distributed however skewed the
    keys are.
    """
    pool = df if candidates is None else df.filter(candidates)
    firsts = first_rows_by_key(pool, keys, order).withColumn(flag, F.lit(True))
    marked = df.join(firsts, order, "left")
    competing = F.lit(True) if candidates is None else candidates
    return marked.withColumn(flag, F.when(competing, F.coalesce(F.col(flag), F.lit(False))))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """Keep the first row per key in landing order (not ``dropDuplicates``,
    which keeps an arbitrary row)."""
    firsts = first_rows_by_key(df, keys, order)
    return df.join(firsts, order, "left_semi")


def valid_keys(dim: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Distinct non-NULL key values of a dimension."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def keep_referenced(df: DataFrame, dim: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Rows whose key exists in ``dim``; NULL keys are invalid (semi join)."""
    return df.join(valid_keys(dim, key), key, "left_semi")


def orphans(df: DataFrame, dim: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Rows whose key is NULL or absent from ``dim`` (anti join on non-NULL keys)."""
    return df.join(valid_keys(dim, key), key, "left_anti")


def mark_referenced(df: DataFrame, dim: DataFrame, key: str = "amfi_code",
                    flag: str = "_referenced") -> DataFrame:
    """Add boolean ``flag``: whether the row's key exists in ``dim`` (NULL key -> False)."""
    ids = valid_keys(dim, key).withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def top_k(df: DataFrame, metric: str, k: int, ascending: bool = False,
          tie_break: str = "amfi_code", drop_nulls: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``metric``.

    NULL metrics rank last and ties go to the smaller ``tie_break``. Planned as
    TakeOrderedAndProject: every partition keeps its own best ``k`` and only
    ``k`` rows per partition reach the final merge.
    """
    if drop_nulls:
        df = df.where(F.col(metric).isNotNull())
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return df.orderBy(order, F.col(tie_break).asc()).limit(k)


def top_k_ranked(df: DataFrame, metric: str, k: int, ascending: bool = False,
                 tie_break: str = "amfi_code", rank_col: str = "rank_no",
                 drop_nulls: bool = False) -> DataFrame:
    """``top_k`` plus a 1-based ``rank_col`` (computed on at most ``k`` rows)."""
    best = top_k(df, metric, k, ascending, tie_break, drop_nulls)
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(order, F.col(tie_break))))


def arg_extreme(df: DataFrame, metric: str, columns: Sequence[str], largest: bool = True,
                tie_break: str = "amfi_code") -> DataFrame:
    """One row: ``columns`` of the row holding the max (or min) non-NULL ``metric``.

    A single global ``min_by`` over the struct (signed metric, tie-break),
    computed partially per partition, so no sort of the whole table is needed. Returns no row when
    every metric is NULL.
    """
    pick = F.struct(*[F.col(c) for c in columns])
    valid = df.where(F.col(metric).isNotNull())
    ordering = -F.col(metric) if largest else F.col(metric)
    best = F.min_by(pick, F.struct(ordering, F.col(tie_break)))
    return valid.agg(best.alias("_best"), F.count(F.lit(1)).alias("_n")).where("_n > 0").select("_best.*")


def pivot_series(df: DataFrame, row_key: str, series: str, value: str,
                 names: Sequence[str]) -> DataFrame:
    """Long -> wide: one column per listed series name (others ignored)."""
    return df.groupBy(row_key).pivot(series, list(names)).agg(F.first(value, ignorenulls=True))


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], labels: dict[str, str],
         variable: str, value: str) -> DataFrame:
    """Wide -> long, relabelling each melted column through ``labels``."""
    long = df.unpivot(list(ids), list(columns), variable, value)
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return long.withColumn(variable, F.element_at(mapping, F.col(variable)))
