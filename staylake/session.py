"""Session settings and the shared workspace folder.

Jobs that write tables need a folder every executor can reach.  The cluster
names one in ``spark.checkpoint.dir``; ``workspace`` makes a fresh sub-folder
there for one run.  Only when no checkpoint folder is configured and Spark runs
in local mode does it fall back to a new temporary folder, so a cluster job
never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for analytic batch work: adaptive execution (partition coalescing and
# skew-join splitting) and a time zone pinned for timestamp parsing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Sizing for large clusters (hundreds of executors, tens of terabytes per job):
# many initial shuffle partitions that AQE coalesces to ~256 MB each, 256 MB
# file splits, skewed partitions split when 4x the median and above 512 MB, and
# broadcast joins only below a checked 64 MB size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "staylake",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """A SparkSession with the recommended settings (existing session reused).

    ``cluster`` adds ``CLUSTER_CONF``; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {})}
    for k, v in {**base, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="staylake-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The folder of the lasting layer tables: ``spark.staylake.warehouse.dir`` if set,
    else a fixed one under the configured checkpoint folder."""
    root = spark.conf.get("spark.staylake.warehouse.dir", None)
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return (root or f"{shared.rstrip('/')}/staylake/warehouse").rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/staylake/{name}-{uuid.uuid4().hex[:12]}"
