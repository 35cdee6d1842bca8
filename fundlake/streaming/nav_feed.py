"""Streaming upsert of the NAV feed into a per-fund series store.

The landed feed is read as an append-only file stream. Each micro-batch is
classified exactly like the batch job: rejected fetches go to a quarantine
folder with their reason, the accepted fetches that beat the fund's current
series are appended to the series log, and a new snapshot of every fund's
winning (fetched_at, fetch_id) is written. The maintained result is, per fund,
the logged entries of the fetch named by the latest snapshot.

Every write goes to a new folder named by batch id and attempt, and readers
deduplicate by fetch, so a batch replayed after a crash (Spark re-runs the
last uncommitted batch on restart) adds nothing new. The outcome is therefore
independent of batch boundaries, redeliveries and late arrivals: a late fetch
with an older ``fetched_at`` never wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.session import materialize
from fundlake.sources.feed import classify_fetches, feed_entries, latest_series
from fundlake.sources.landed import conform, struct_type


class NavFeedStore:
    """Folder layout of the streaming job's outputs.

    * ``series_log/batch=<id>/attempt=<a>``: entries of fetches that beat the
      fund's series when their batch ran (append-only).
    * ``heads/batch=<id>/attempt=<a>``: after each batch, the winning
      (fetched_at, fetch_id) of every fund: one row per fund, so a batch reads
      only the previous snapshot instead of the whole log.
    * ``rejects/batch=<id>/attempt=<a>``: quarantined fetches with their reason.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def log(self) -> str:
        return f"{self.root}/series_log"

    @property
    def heads(self) -> str:
        return f"{self.root}/heads"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def attempt_folder(self, base: str, batch_id: int) -> str:
        return f"{base}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_heads(spark: SparkSession, store: NavFeedStore, before_batch: int | None = None) -> DataFrame | None:
    """The newest complete heads snapshot (optionally of a batch before ``before_batch``).

    It is found by folder names, so older snapshots aren't read. An attempt that was cut
    short has no ``_SUCCESS`` file. Attempts of one batch hold the same rows.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.heads}/batch=*/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    snapshots = {}
    for status in found or ():
        folder = status.getPath().getParent()
        snapshots[int(folder.getParent().getName().removeprefix("batch="))] = folder.toString()
    batches = [b for b in snapshots if before_batch is None or b < before_batch]
    if not batches:
        return None
    return spark.read.parquet(snapshots[max(batches)]).select("amfi_code", "fetched_at", "fetch_id")


def read_series(spark: SparkSession, store: NavFeedStore) -> DataFrame:
    """The maintained per-fund series: amfi_code, nav_date, nav, fetch_id, fetched_at."""
    log = _read_or_none(spark, store.log)
    heads = latest_heads(spark, store)
    if log is None or heads is None:
        return spark.createDataFrame([], "amfi_code bigint, nav_date date, nav double, fetch_id bigint, "
                                         "fetched_at timestamp")
    entries = (log.select("fetch_id", "amfi_code", "fetched_at", "entry_no", "nav_date", "nav")
               .join(heads.select("amfi_code", "fetch_id"), ["amfi_code", "fetch_id"], "left_semi")
               .dropDuplicates(["fetch_id", "entry_no"]))
    return latest_series(entries)


def read_rejects(spark: SparkSession, store: NavFeedStore) -> DataFrame | None:
    """Quarantined fetches with their reasons (one row per fetch_id)."""
    rejects = _read_or_none(spark, store.rejects)
    return None if rejects is None else rejects.drop("batch", "attempt").dropDuplicates(["fetch_id"])


def upsert_batch(batch: DataFrame, batch_id: int, store: NavFeedStore) -> None:
    """Process one micro-batch: quarantine rejects, log fetches that beat the current series,
    and write the new per-fund heads snapshot."""
    spark = batch.sparkSession
    classified = materialize(classify_fetches(batch), "nav_stream_batch")
    rejected = (classified.where(F.col("reason").isNotNull())
                .select("fetch_id", "amfi_code", "fetched_at", "http_status", "attempts", "reason"))
    if not rejected.isEmpty():
        rejected.write.mode("errorifexists").parquet(store.attempt_folder(store.rejects, batch_id))
    entries = feed_entries(classified)
    previous = latest_heads(spark, store, before_batch=batch_id)
    if previous is not None:
        best = previous.select("amfi_code", F.struct("fetched_at", "fetch_id").alias("_best"))
        entries = (entries.join(best, "amfi_code", "left")
                   .where(F.col("_best").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_best")))
                   .drop("_best"))
    entries = materialize(entries, "nav_stream_candidates")
    if not entries.isEmpty():
        entries.write.mode("errorifexists").parquet(store.attempt_folder(store.log, batch_id))
    candidates = entries.select("amfi_code", "fetched_at", "fetch_id").distinct()
    if previous is not None:
        candidates = candidates.unionByName(previous)
    if candidates.isEmpty():
        return
    heads = (candidates.groupBy("amfi_code").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w"))
             .select("amfi_code", "_w.fetched_at", "_w.fetch_id"))
    heads.write.mode("errorifexists").parquet(store.attempt_folder(store.heads, batch_id))


def start_nav_feed_stream(spark: SparkSession, source: str, store_root: str,
                          files_per_batch: int | None = None, available_now: bool = True,
                          file_pattern: str = "*.parquet"):
    """Start the streaming upsert over the feed files landing in folder ``source``.

    Only files whose names match ``file_pattern`` are read. With
    ``available_now`` the query consumes everything present and stops;
    otherwise it keeps polling for new files.
    """
    store = NavFeedStore(store_root)
    reader = spark.readStream.schema(struct_type("nav_feed")).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = conform(reader.parquet(source), "nav_feed")
    writer = (stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(df, bid, store))
              .option("checkpointLocation", store.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_nav_feed_stream(spark: SparkSession, source: str, store_root: str,
                        files_per_batch: int | None = None, file_pattern: str = "*.parquet") -> DataFrame:
    """Consume every available feed file, then return the maintained series."""
    query = start_nav_feed_stream(spark, source, store_root, files_per_batch, available_now=True,
                                  file_pattern=file_pattern)
    query.awaitTermination()
    return read_series(spark, NavFeedStore(store_root))
