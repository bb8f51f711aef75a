"""Session settings and the shared scratch location used by iterative jobs.

Iterative jobs (tree walks, batch loads) write each round's result as a table
(:func:`stored`).  The scratch folder must be one every executor can reach, so it
is taken from the session (``spark.checkpoint.dir`` or the SparkContext's
checkpoint dir).  Only a local-mode session without one gets a
fresh temporary folder; a cluster session without one is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; tests and the benchmark use them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Loads look for up to so many arriving ids in the Bloom filters of the stored files.
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    # Broadcast only sides measured under 1 MB (the status and station dimensions,
    # small request tables); everything larger is shuffled.  Small broadcasts stay
    # cheap however many executors receive them.
    "spark.sql.autoBroadcastJoinThreshold": "1048576",
}


# Target size of one shuffle partition.  Adaptive execution coalesces small
# partitions up to this size and splits skewed ones above a multiple of it.
PARTITION_BYTES = 256 * 1024 * 1024


def partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partition count so each partition holds about ``partition_bytes``.

    Size it for the largest shuffle of a job: for example rentals keyed by payment
    at 100 TB of rental data shuffle roughly 30 TB of the few columns the report
    keeps, which gives about 120,000 partitions; adaptive execution then merges the
    partitions of smaller shuffles.
    """
    return max(1, -(-int(shuffle_bytes) // int(partition_bytes)))


def cluster_conf(largest_shuffle_bytes: int) -> dict[str, str]:
    """Settings for a large cluster run, on top of :data:`RECOMMENDED_CONF`."""
    n = partitions_for(largest_shuffle_bytes)
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spokewise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, making sure the context uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="spokewise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder name below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the scratch folder, and read back.

    Later steps and lost executors don't repeat its work, and Spark knows its real
    size, so its own threshold decides whether a join broadcasts it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
