"""Date-partitioned Parquet archive of the reading table.

Partitioning by the UTC event date lets time filters prune whole folders;
readings without a time land in the NULL-date partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpulse.functions.timeutil import utc_date
from envpulse.schemas import READING_SCHEMA

ARCHIVE_SCHEMA = T.StructType(READING_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of the reading's time (NULL when the time is NULL)."""
    return readings.withColumn("event_date", utc_date(F.col("timestamp")))


def write_archive(readings: DataFrame, path: str, mode: str = "errorifexists",
                  max_records_per_file: int = 5_000_000) -> None:
    """Write readings into ``path`` partitioned by event date.

    Rows are brought together by date first, so unordered input doesn't leave one
    small file per task and date. Adaptive execution splits busy days over several
    tasks and lets quiet ones share a task.
    """
    (with_event_date(readings).hint("rebalance", "event_date").write.mode(mode)
     .option("maxRecordsPerFile", str(int(max_records_per_file)))
     .partitionBy("event_date").parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back with its fixed schema (``event_date`` as DATE)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
