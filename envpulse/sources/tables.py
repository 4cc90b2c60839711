"""Batch access to the stored tables in a data folder; readings and windows may also lie in a database.

Tables are read with their fixed schema, so no schema inference job runs and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from envpulse.schemas import HISTORY_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA, WINDOW_SCHEMA
from envpulse.sources import jdbc

MESSAGES = "sensor_messages"
READINGS = "sensor_readings"
WINDOWS = "window_stats"
HISTORY = "reading_history"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records (Kafka layout: key, value, topic, partition, offset, timestamp, timestampType)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, MESSAGES))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reading table of a data folder, or of a database given by its JDBC URL."""
    if jdbc.is_database(data_dir):
        return jdbc.read_stored(spark, data_dir, jdbc.READING_TABLE, READING_SCHEMA)
    return spark.read.schema(READING_SCHEMA).parquet(table_path(data_dir, READINGS))


def read_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-sensor window table of a data folder, or of a database given by its JDBC URL."""
    if jdbc.is_database(data_dir):
        return jdbc.read_stored(spark, data_dir, jdbc.WINDOW_TABLE, WINDOW_SCHEMA)
    return spark.read.schema(WINDOW_SCHEMA).parquet(table_path(data_dir, WINDOWS))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thinned readings of past months."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path(data_dir, HISTORY))


def local_file(path: str) -> str | None:
    """The local filesystem path when ``path`` names a single local file (plain or ``file:`` form), else None."""
    local = path
    if local.startswith("file://"):
        local = local[len("file://"):]
    elif local.startswith("file:"):
        local = local[len("file:"):]
    return local if os.path.isfile(local) else None
