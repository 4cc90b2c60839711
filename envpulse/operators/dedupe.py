"""Removal of rows written twice by retried micro-batches or retried writes.

Both are group-bys over every column, partially aggregated on the map side,
so even one group of copies holding a third of the table reaches the shuffle
as one row per map task. Grouping treats NULL as equal to NULL and NaN as
equal to NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.schemas import READING_COLUMNS, WIRE_FIELDS


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per group of readings equal in every column but ``id``: the one with the smallest id.

    Undecodable rows (all NULL but status) are copies of one another and
    collapse to one. Idempotent.
    """
    return readings.groupBy(*WIRE_FIELDS).agg(F.min("id").alias("id")).select(*READING_COLUMNS)


def dedupe_windows(windows: DataFrame) -> DataFrame:
    """Each distinct window row once; rows differing in any column (re-emitted versions) all stay."""
    return windows.distinct()
