"""Matching each reading with what was known just before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.functions.numeric import nan_to_null

MINUTE = 60_000_000


def with_last_window(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Readings beside the last window of their sensor that had ended, however long ago.

    Of a window stored several times, the greatest value of each column counts.
    Readings before the first window have NULL there; those without a time or a
    sensor are left out.

    Only minutes are put in order per sensor, not readings: each minute with a
    reading or a window end gets the last window before it and the ends inside it.
    A reading then looks at its own minute's row.
    """
    minute = lambda time: F.floor(F.unix_micros(time) / F.lit(MINUTE)).alias("_minute")
    ends = windows.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id", F.col("window_end").alias("end")).agg(
        F.max(nan_to_null(F.col("avg_temp"))).alias("temp"), F.max(nan_to_null(F.col("avg_co2"))).alias("co2"))
    timed = readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull())
    known = ends.select("sensor_id", minute("end"), F.struct("end", "temp", "co2").alias("_window"))
    asked = timed.select("sensor_id", minute("timestamp")).distinct()
    minutes = known.unionByName(asked, allowMissingColumns=True).groupBy("sensor_id", "_minute").agg(
        F.sort_array(F.collect_list("_window")).alias("_inside"))
    earlier = Window.partitionBy("sensor_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.try_element_at("_inside", F.lit(-1))
    minutes = minutes.withColumn("_before", F.last(newest, ignorenulls=True).over(earlier))
    ended = F.filter("_inside", lambda window: window["end"] <= F.col("timestamp"))
    matched = timed.withColumn("_minute", minute("timestamp")).join(minutes, ["sensor_id", "_minute"])
    return matched.withColumn("_last", F.coalesce(F.try_element_at(ended, F.lit(-1)), "_before")).select(
        "id", "sensor_id", "timestamp", "temperature", "co2_level", F.col("_last.end").alias("last_window_end"),
        F.col("_last.temp").alias("last_avg_temp"), F.col("_last.co2").alias("last_avg_co2"))
