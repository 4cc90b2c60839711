"""Newest readings and the alerts raised from them.

"Newest" orders by event time, then by the greater id. The fleet-wide newest
row is a top-1 (each task keeps one candidate). The per-sensor newest row is a
``max_by`` aggregate, partially aggregated before the shuffle, so a sensor id
shared by many devices does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alert labels shown for the two alerting statuses.
ALERT_LABELS = {"warning": "WARNING", "malfunction": "PANNE"}


def newest_order() -> Column:
    """Ordering key: event time, then id; NULL when the time is unknown."""
    return F.when(F.col("timestamp").isNotNull(), F.struct("timestamp", "id"))


def newest_reading(readings: DataFrame) -> DataFrame:
    """The single newest reading (zero rows when there is none with a time)."""
    return (readings.where(F.col("timestamp").isNotNull())
            .orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(1))


def newest_per_sensor(readings: DataFrame, columns: list[str], order: Column | None = None,
                      keep_null_sensor: bool = False) -> DataFrame:
    """Per sensor, the named columns of its newest row (by ``order``, default time then id).

    Rows whose ordering key is NULL are never chosen.
    """
    order = newest_order() if order is None else order
    rows = readings if keep_null_sensor else readings.where(F.col("sensor_id").isNotNull())
    picked = rows.groupBy("sensor_id").agg(F.max_by(F.struct(*columns), order).alias("_newest"))
    return picked.where(F.col("_newest").isNotNull()).select(
        "sensor_id", *[F.col("_newest").getField(c).alias(c) for c in columns]
    )


def alert_label(status: Column) -> Column:
    """WARNING or PANNE for the alerting statuses (compared exactly), else NULL."""
    expr = None
    for value, label in ALERT_LABELS.items():
        expr = (F.when(status == value, F.lit(label)) if expr is None
                else expr.when(status == value, F.lit(label)))
    return expr


def latest_alert(readings: DataFrame) -> DataFrame:
    """One alert row if the newest reading is a warning or a malfunction, else zero rows."""
    newest = newest_reading(readings)
    return (newest.select("sensor_id", "status", alert_label(F.col("status")).alias("label"))
            .where(F.col("label").isNotNull()))


def latest_alert_per_sensor(readings: DataFrame) -> DataFrame:
    """For each sensor whose own newest reading is a warning or a malfunction, one alert row."""
    newest = newest_per_sensor(readings, ["timestamp", "id", "status"])
    return (newest.select("sensor_id", "timestamp", "status", alert_label(F.col("status")).alias("label"))
            .where(F.col("label").isNotNull()))
