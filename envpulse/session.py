"""Session settings the jobs rely on, and where jobs put their scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Readings carry UTC instants; date parts, text rendering of timestamps and
    collected values must not depend on the host's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_decoding(spark: SparkSession) -> None:
    """Settings for jobs that decode payloads: UTC, and JSON objects that repeat a key stay readable."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Streaming state (open windows, per-sensor current rows) kept in RocksDB on
# local disk rather than on the JVM heap, so state can outgrow executor memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "envpulse", master: str | None = None) -> SparkSession:
    """A session configured for the telemetry jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew handling splits the partitions of hot keys (sensor id 1 is shared
    by many unconfigured devices). Streaming state lives in RocksDB, and
    checkpointed intermediate tables are removed once nothing refers to them.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, which
    is then registered as its checkpoint folder; a cluster session must name a
    shared folder because executors cannot see a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="envpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
