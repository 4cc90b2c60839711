"""Battery replacements, read from jumps of a device's battery level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite
from envpulse.functions.timeutil import utc_date
from envpulse.operators.devices import DEVICE

NEIGHBOURS = 3


def battery_changes(readings: DataFrame, rise: float = 10.0) -> DataFrame:
    """When each device's battery level jumped up by ``rise`` or more, and stayed there.

    A reading marks a change when it is that far above each of the three readings
    before it and so are at least two of the three after it. Of readings at one
    time the highest level counts.

    Each day of a device is looked at on its own, with the three readings before
    and after it, so a device that reports all the time is no single task's work.
    """
    usable = readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
                            & is_finite(F.col("battery_level")) & is_finite(F.col("location_x")) & is_finite(F.col("location_y")))
    levels = usable.groupBy(*DEVICE, "timestamp").agg(F.max("battery_level").alias("level"))
    days = levels.groupBy(*DEVICE, utc_date(F.col("timestamp")).alias("_day")).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "level"))).alias("_own"))

    last = lambda rows: F.slice(rows, F.greatest(F.size(rows) - NEIGHBOURS + 1, F.lit(1)), NEIGHBOURS)
    first = lambda rows: F.slice(rows, 1, NEIGHBOURS)
    in_order = Window.partitionBy(*DEVICE).orderBy("_day")
    near = lambda column, rows: F.flatten(F.collect_list(column).over(in_order.rowsBetween(*rows)))
    edges = days.select(*DEVICE, "_day", first(F.col("_own")).alias("_first"), last(F.col("_own")).alias("_last"))
    edges = edges.select(*DEVICE, "_day", last(near("_last", (-NEIGHBOURS, -1))).alias("_before"),
                         first(near("_first", (1, NEIGHBOURS))).alias("_after"))

    rows = days.join(edges, [*DEVICE, "_day"]).select(
        *DEVICE, F.size("_before").alias("_skip"), F.size("_own").alias("_count"), F.concat("_before", "_own", "_after").alias("_rows"))
    placed = F.transform(F.slice("_rows", F.col("_skip") + 1, F.greatest("_count", F.lit(1))), lambda row, at: F.struct(
        row["timestamp"].alias("changed_at"), row["level"].alias("level_after"),
        F.slice("_rows", F.greatest(F.col("_skip") + at + 1 - NEIGHBOURS, F.lit(1)), F.least(F.col("_skip") + at, F.lit(NEIGHBOURS))).alias("before"),
        F.slice("_rows", F.col("_skip") + at + 2, NEIGHBOURS).alias("after")))
    candidates = rows.select(*DEVICE, F.inline(placed)).where(F.size("before") == NEIGHBOURS)
    before = candidates.withColumn("level_before", F.array_max(F.col("before.level")))
    high = lambda level: level - F.col("level_before") >= F.lit(float(rise))
    return before.where(high(F.col("level_after")) & (F.size(F.filter("after.level", high)) >= 2)).select(
        *DEVICE, "changed_at", "level_before", "level_after")
