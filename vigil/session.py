"""Session settings and the shared work folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job relies on: UTC time, adaptive execution with skew handling,
# RocksDB for streaming state; the web UI stays off unless a caller turns it on.
DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    STATE_STORE: ROCKSDB,
}


# Sizing for a large cluster reading on the order of 100 TB: ~256 MB input splits, many
# initial shuffle partitions that adaptive execution coalesces to ~256 MB each, skewed
# partitions split above 512 MB, broadcasts only below 64 MB (the /16 block table of the
# range lookup fits), RocksDB state with changelog checkpoints for long-running streams.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "vigil", master: str | None = None, conf: dict | None = None,
                  profile: str = "default") -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``.

    ``profile="cluster"`` adds :data:`CLUSTER_CONF` (partition sizing for very
    large inputs); ``conf`` always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = CLUSTER_CONF if profile == "cluster" else {}
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Checkpoints, streaming state and intermediate tables go below it so that
    they survive the loss of any executor. A session running in local mode
    without the setting gets a private scratch folder; on a cluster the
    setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="vigil-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/vigil-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(table: DataFrame) -> DataFrame:
    """Compute ``table`` once, keep it in the shared folder and go on from there."""
    spark = table.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/vigil-checkpoints")
    return table.checkpoint(eager=True)
