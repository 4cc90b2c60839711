"""Time slices and sensor filters behind the dashboard views.

The cutoff is a literal, so the filter reaches the Parquet scan as a pushed
predicate and, on a date-partitioned archive, prunes whole folders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.functions.timeutil import as_utc, ts_literal


def recent_readings(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Readings stamped at or after ``cutoff``, with no upper bound; NULL times are left out.

    On a date-partitioned archive (an ``event_date`` column) the matching
    date condition prunes the folders of earlier days.
    """
    kept = readings.where(F.col("timestamp") >= ts_literal(cutoff))
    if "event_date" in readings.columns:
        kept = kept.where(F.col("event_date") >= F.lit(as_utc(cutoff).date()))
    return kept


def recent_windows(windows: DataFrame, cutoff: datetime) -> DataFrame:
    """Window rows whose end is at or after ``cutoff``, so windows straddling it stay whole."""
    return windows.where(F.col("window_end") >= ts_literal(cutoff))


def select_sensor(df: DataFrame, sensor_id: int | None) -> DataFrame:
    """Rows of one sensor; ``None`` means all sensors. A NULL sensor id never matches."""
    if sensor_id is None:
        return df
    return df.where(F.col("sensor_id") == F.lit(int(sensor_id)))
