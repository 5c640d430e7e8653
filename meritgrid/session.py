"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: adaptive execution (runtime join selection,
# partition coalescing, skew splitting) and zone-less timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "meritgrid", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. When the session has none, a
    new folder below the warehouse is registered as the checkpoint directory.
    A warehouse on local disk serves local sessions only: the executors of a
    cluster would each write to their own.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not runs_locally(spark.sparkContext.master) and warehouse.startswith("file:"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    log.warning("spark.checkpoint.dir is unset; using a folder below %s", warehouse)
    spark.sparkContext.setCheckpointDir(f"{warehouse}/meritgrid-work")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def runs_locally(master: str) -> bool:
    """Whether a master address means threads of this process."""
    return master == "local" or master.startswith("local[")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder, unique to this run, under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
