"""Session settings the operators rely on, and the shared folder for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Calendar months, dates and day arithmetic are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and partition counts from runtime statistics, and split the
    # partitions of hot customer ids in sort-merge joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot customer's partition even when the join output feeds an aggregation
    # on the same key (the split then costs one extra, pre-aggregated shuffle).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming deduplication and alert state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Save what a micro-batch changed in the state, not all of the state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def size_shuffles(spark: SparkSession, shuffle_bytes: int, partition_bytes: int = 128 * 1024 * 1024,
                  minimum: int = 200) -> int:
    """Size shuffles for a job whose largest shuffle carries about ``shuffle_bytes``.

    A shuffle carries the projected columns after map-side aggregation, usually far less
    than the bytes read, so estimate it from the columns a job keys and aggregates. The
    shuffle starts with one partition per ``partition_bytes`` (at least ``minimum``),
    so no reducer is handed more than its share even before adaptive execution measures
    the data; adaptive execution then merges partitions smaller than
    ``partition_bytes`` and splits skewed ones. Scans read splits of the same size.
    Returns the partition count that was set.
    """
    partitions = max(minimum, -(-shuffle_bytes // partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    return partitions


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh folder of its own; a cluster session must name one.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        location = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set("spark.checkpoint.dir", location)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(location)
    return location


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "ledgerline", f"{name}-{uuid.uuid4().hex[:12]}")
