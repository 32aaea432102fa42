"""Session settings and the shared working folder.

Jobs read the cluster's shared checkpoint folder (``spark.checkpoint.dir``) for any
intermediate or replica table they write. Only a local session (a laptop or a test) may go
without the setting and gets a folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (current order state, seen visit ids) grows with the keys; RocksDB keeps
    # it off the JVM heap, and changelog checkpointing uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# Shuffle partitions per core when the caller names no count: enough for the largest
# shuffle to fit executor memory; adaptive execution merges the partitions a small
# shuffle leaves nearly empty.
PARTITIONS_PER_CORE = 3


def build_session(master: str = "local[*]", app: str = "salesmart", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the settings every job expects.

    Without ``shuffle_partitions`` the count follows the cluster: a few per core.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = {**SETTINGS, **(extra or {})}
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if shuffle_partitions is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, PARTITIONS_PER_CORE * cores)))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without one gets a private temporary folder. On a cluster that would
    scatter files over the machines' own disks, so there the setting is required.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all machines of {context.master} share")
        folder = tempfile.mkdtemp(prefix="salesmart-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


def run_database(spark: SparkSession, label: str) -> str:
    """Create a catalog database located in a fresh run folder and return its name.

    Replica and warehouse tables of a run live here, so a run never collides with files a
    previous run left behind.
    """
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = run_folder(spark, label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
