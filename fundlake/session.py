"""Session construction and shared output folders.

Jobs that write tables place them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a real
cluster). Only a local session may leave that setting out; it then gets a
private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

#: Settings every fundlake session should carry. Adaptive execution re-plans
#: joins from runtime sizes (broadcasting only sides that really are small),
#: coalesces tiny shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fundlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; a local session without one gets a private folder."""
    root = checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^,\]]*(,\s*\d+)?\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="fundlake-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the checkpoint root.

    Each run gets its own folder, so a job only ever replaces files it wrote
    itself in the same run.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root}/fundlake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured shuffle partition count (used to size range buckets)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet under a fresh folder in the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan only once
    (an un-cached RDD checkpoint evaluates it twice), and the result reads back
    in parallel with column statistics. The folder lives on the shared
    checkpoint file system, so it survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
