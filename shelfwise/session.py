"""Spark session settings and the shared storage folder used by the warehouse jobs.

Every job writes its tables (staging batches, dimension snapshots, facts, rejects,
audit rows) under one warehouse root. On a cluster that root must live on shared
storage, so it is taken from the session: ``spark.shelfwise.warehouse.dir`` when
set, otherwise the folder named by ``spark.checkpoint.dir``. Only a local-mode
session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.shelfwise.warehouse.dir"
#: Root of a loaded warehouse that sales reports read instead of loading the landed tables themselves.
LOADED_CONF = "spark.shelfwise.reports.warehouse"

# Settings every job relies on: runtime re-planning with skew splitting, exact
# UTC rendering of zone-free timestamps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults."""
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


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    It is read from the session. Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-checkpoint-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables, on the storage the session shares."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/shelfwise-warehouse"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the warehouse root."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
