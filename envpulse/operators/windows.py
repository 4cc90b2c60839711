"""Per-sensor event-time window statistics.

The same expressions serve the batch recompute and the streaming aggregate:
``window()`` buckets event time into tumbling windows aligned to the epoch
(whole UTC minutes or hours), rows with a NULL time fall in no window, and a
NULL sensor id forms its own group. Aggregation is partial on the map side,
so a hot sensor id costs one buffer per map task, not one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.schemas import WINDOW_COLUMNS, WINDOW_MEASURES


def window_aggregates() -> list[Column]:
    """Means of the four window measures (NULLs skipped, NaN propagates) and the status counts."""
    means = [F.avg(src).alias(dst) for dst, src in WINDOW_MEASURES.items()]
    counts = [
        F.count_if(F.col("status") == "warning").alias("warning_count"),
        F.count_if(F.col("status") == "malfunction").alias("malfunction_count"),
    ]
    return means + counts


def flatten_window(aggregated: DataFrame) -> DataFrame:
    """Turn the ``window`` struct into ``window_start`` and ``window_end`` columns (window table layout)."""
    return aggregated.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *WINDOW_COLUMNS[2:],
    )


def window_stats(readings: DataFrame, size: str = "1 minute", time_col: str = "timestamp") -> DataFrame:
    """One row per (tumbling window, sensor_id) holding at least one reading.

    Columns: window_start, window_end, sensor_id, avg_temp, avg_humidity,
    avg_co2, avg_battery, warning_count, malfunction_count.
    """
    grouped = readings.groupBy(F.window(time_col, size).alias("window"), "sensor_id")
    return flatten_window(grouped.agg(*window_aggregates()))


def window_stats_by_location(readings: DataFrame, size: str = "1 minute") -> DataFrame:
    """One row per (tumbling window, sensor_id, reported position) holding at least one reading.

    Devices that share a sensor id stay apart. Positions are compared exactly;
    readings without an id or a position keep rows of their own.
    """
    keys = ["sensor_id", "location_x", "location_y"]
    grouped = readings.groupBy(F.window("timestamp", size).alias("window"), *keys).agg(*window_aggregates())
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          *keys, *WINDOW_COLUMNS[3:])


def window_reading_counts(readings: DataFrame, size: str = "1 minute") -> DataFrame:
    """Number of readings per (tumbling window, sensor_id), the count the window table lacks."""
    grouped = readings.groupBy(F.window("timestamp", size).alias("window"), "sensor_id")
    return grouped.agg(F.count(F.lit(1)).alias("readings")).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "sensor_id",
        "readings",
    )


def active_sensors_per_minute(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per one-minute bucket (HyperLogLog++ sketch per bucket).

    The sketch is merged across map tasks, so memory per bucket is fixed
    however many readings or sensors it holds.
    """
    usable = readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull())
    grouped = usable.groupBy(F.window("timestamp", "1 minute").alias("window"))
    return grouped.agg(F.approx_count_distinct("sensor_id", relative_sd).alias("active_sensors")).select(
        F.col("window.start").alias("minute_start"), "active_sensors"
    )
