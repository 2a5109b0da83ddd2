"""Spark session defaults and the shared work folder.

All time logic of the shop is in UTC. Jobs that write tables, topics or streaming
checkpoints put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local path; only when that setting is
absent (a laptop or a test) is a private temporary folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopstream",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the shop's defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 100-200 MB at the target scale; AQE coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables, topics and checkpoints written by jobs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a fresh
    temporary folder is created and registered as the checkpoint folder; on a cluster,
    whose machines wouldn't share it, that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="shopstream-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "shopstream", job, uuid.uuid4().hex)


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table ``name`` inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")
