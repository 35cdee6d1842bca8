"""Contiguous shards of nearly equal size, cut from a global prefix sum of row sizes.

Rows are put in order of their key, spread over range partitions. A running sum inside each
partition plus the totals of the partitions before it is the size of everything ahead of a
row, and that alone says which shard the row belongs to. Everything runs as built-in Spark
functions; only the table of totals, one row per partition, comes to one place.

Just the sizes are put in order. Texts move once, when shards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import materialize, shuffle_partitions

_ROW, _PART, _SUM = "_fdl_row", "_fdl_part", "_fdl_sum"
#: Partition numbers lie above this many bits of a row's generated number.
_PARTITION_BITS = 33


def text_size(text: str, overhead: int = 8) -> Column:
    """UTF-8 bytes of a text plus a fixed overhead per row; null has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("bigint")


def assign_shards(sized: DataFrame, n_shards: int, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``sized`` plus ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... within each shard).

    Rows are taken in order of ``key``, nulls first and rows of equal key as they were read. A
    row belongs to the shard in whose equal part of the total size its middle lies, so each
    border is at most half a row away from its target. Shards are empty where single rows are
    larger than a part. ``size`` must be positive; columns named ``shard`` and ``slot`` are replaced.

    All columns of ``sized`` are shuffled, so pass narrow rows; ``write_shards`` shows how texts follow.
    """
    sized = sized.drop("shard", "slot")
    # Stored first, so that row numbers hold and texts are not read again for sampling the ranges.
    rows = materialize(sized.withColumn(_ROW, F.monotonically_increasing_id()), "shard_sizes")
    order = [F.col(key).asc_nulls_first(), F.col(_ROW).asc()]
    ranged = materialize(
        rows.repartitionByRange(shuffle_partitions(sized.sparkSession), *order).sortWithinPartitions(*order)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(_ROW, _PARTITION_BITS)), "shard_order")

    ahead = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = ranged.groupBy(_PART).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).select(
        _PART, F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
        F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows_ahead"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy(_PART).orderBy(_ROW)
    summed = ranged.withColumn(_SUM, F.sum(size).over(within)).join(F.broadcast(totals), _PART)
    # Twice the sizes, so that the middle of a row is a whole number.
    middle = (2 * (F.col("bytes_ahead") + F.col(_SUM)) - F.col(size)).cast("decimal(38,0)")
    placed = materialize(summed.select(
        *[F.col(f"`{c}`") for c in sized.columns],
        F.call_function("div", middle * n_shards, (2 * F.col("all_bytes")).cast("decimal(38,0)")).cast("int").alias("shard"),
        (F.col("rows_ahead") + F.col(_ROW).bitwiseAND((1 << _PARTITION_BITS) - 1)).alias("slot")), "shard_rows")
    first = placed.groupBy("shard").agg(F.min("slot").alias("_fdl_first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("slot") - F.col("_fdl_first")).select(
        *[F.col(f"`{c}`") for c in sized.columns], "shard", "slot")


def write_shards(documents: DataFrame, n_shards: int, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``documents`` under ``path``, one folder ``shard=k`` per shard, and return the stored rows.

    The stored rows have all columns and ``slot``, and the files of a folder follow the slots.
    """
    numbered = materialize(documents.drop("shard", "slot").withColumn("_fdl_doc", F.monotonically_increasing_id()), "numbered_documents")
    places = assign_shards(numbered.select(F.col(key), "_fdl_doc", text_size(text).alias("size")), n_shards, key)
    placed = numbered.join(places.select("_fdl_doc", "shard", "slot"), "_fdl_doc").drop("_fdl_doc")
    parts = max(n_shards, shuffle_partitions(documents.sparkSession))
    (placed.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
    return documents.sparkSession.read.parquet(path)
