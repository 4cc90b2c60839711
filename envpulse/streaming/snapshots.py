"""Current-state tables written whole after every micro-batch.

Each micro-batch writes the table into a folder of its own and then records that
folder in ``<root>/_versions``. Readers take the newest recorded one, so they
never see a half-written table, and a table once opened stays readable while the
stream goes on. Folders are never reused or removed here; delete those older than
your longest-running reader with the storage's own retention rule.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "batch_id long, folder string"


def write_snapshot(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch's full current table, then record its version."""
    folder = f"batch-{int(batch_id):09d}-{uuid.uuid4().hex[:8]}"
    batch.write.parquet(f"{root}/{folder}")
    version = batch.sparkSession.range(1).select(F.lit(int(batch_id)).alias("batch_id"), F.lit(folder).alias("folder"))
    version.write.mode("append").parquet(f"{root}/_versions")


def snapshot_writer(root: str):
    """A ``foreachBatch`` function that writes each micro-batch as a snapshot under ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, batch_id, root)
    return write


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed snapshot; an empty table when none was ever committed, an error when one cannot be read."""
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = versions.agg(F.max(F.struct("batch_id", "folder")).alias("newest")).first().newest
    return spark.read.schema(schema).parquet(f"{root}/{newest.folder}") if newest else spark.createDataFrame([], schema)
