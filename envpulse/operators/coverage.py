"""The nearest reporting device for each silent one."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite
from envpulse.functions.timeutil import ts_literal
from envpulse.operators.devices import DEVICE
from envpulse.session import checkpoint_root

#: Each cell of the map is cut into FAN x FAN cells of the next level; the finest hold about LEAF positions.
FAN, LEAF = 4, 16


def _distance(x: Column, y: Column) -> Column:
    return F.sqrt(x * x + y * y)


def silent_device_cover(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Devices without a reading since ``cutoff``, each with the nearest device that has one.

    Equally near ones go by sensor, then position. The last four columns are NULL
    when no device reports.

    The search goes down a grid of reporting devices level by level. A silent
    device keeps only the cells that may hold its nearest one: no cell whose nearest
    edge is farther away than the farthest corner of another. How far apart or how
    crowded devices are makes no difference to the number of cells it looks at.
    """
    checkpoint_root(readings.sparkSession)
    located = readings.where(F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
                             & is_finite(F.col("location_x")) & is_finite(F.col("location_y")))
    devices = located.groupBy(*DEVICE).agg(F.max("timestamp").alias("last_seen")).checkpoint()
    reporting = F.col("last_seen") >= ts_literal(cutoff)
    spots = devices.where(reporting).groupBy(F.col("location_x").alias("nearest_x"), F.col("location_y").alias("nearest_y")).agg(
        F.min("sensor_id").alias("nearest_sensor_id"))
    nearest = nearest_spots(devices.where(~reporting), spots)
    return devices.where(~reporting).join(nearest, DEVICE, "left").select(
        *DEVICE, "last_seen", "nearest_sensor_id", "nearest_x", "nearest_y", "distance")


def nearest_spots(devices: DataFrame, spots: DataFrame) -> DataFrame:
    """For each of ``devices`` its nearest spot (``nearest_sensor_id, nearest_x, nearest_y``) and the ``distance``."""
    x, y = F.col("nearest_x"), F.col("nearest_y")
    extent = spots.agg(F.count("*").alias("count"), F.min(x).alias("x"), F.min(y).alias("y"),
                       F.greatest(F.max(x) - F.min(x), F.max(y) - F.min(y)).alias("side")).first()
    depth = max(0, math.ceil(math.log(max(extent["count"], 1) / LEAF, FAN * FAN)))
    cells = FAN**depth
    place = lambda value, start: F.least(
        F.floor((value - F.lit(start)) / F.lit((extent["side"] or 1.0) / cells)), F.lit(cells - 1)).cast("long")
    leaves = spots.withColumns({"cell_x": place(x, extent["x"]), "cell_y": place(y, extent["y"])})

    levels = [leaves.groupBy("cell_x", "cell_y").agg(
        F.min(x).alias("left"), F.max(x).alias("right"), F.min(y).alias("low"), F.max(y).alias("high"))]
    for _ in range(depth - 1):
        above = [F.floor(F.col(name) / FAN).alias(name) for name in ("cell_x", "cell_y")]
        levels.append(levels[-1].groupBy(*above).agg(F.min("left").alias("left"), F.max("right").alias("right"),
                                                     F.min("low").alias("low"), F.max("high").alias("high")))

    own_x, own_y, zero = F.col("location_x"), F.col("location_y"), F.lit(0.0)
    # All start in cell (0, 0). As a constant, it would turn the first join by key into one without.
    found = devices.select(*DEVICE, F.floor(own_x * zero).alias("cell_x"), F.floor(own_y * zero).alias("cell_y"))
    for level in reversed(levels[:depth]):
        parents = {name: F.floor(F.col(name) / FAN).alias(name) for name in ("cell_x", "cell_y")}
        children = level.select(*parents.values(), F.struct("cell_x", "cell_y").alias("child"), "left", "right", "low", "high")
        near = _distance(F.greatest(F.col("left") - own_x, zero, own_x - F.col("right")),
                         F.greatest(F.col("low") - own_y, zero, own_y - F.col("high")))
        far = _distance(F.greatest(F.abs(own_x - F.col("left")), F.abs(own_x - F.col("right"))),
                        F.greatest(F.abs(own_y - F.col("low")), F.abs(own_y - F.col("high"))))
        reach = F.min("far").over(Window.partitionBy(*DEVICE))
        seen = found.join(children, ["cell_x", "cell_y"]).select(*DEVICE, "child", near.alias("near"), far.alias("far"))
        found = seen.withColumn("reach", reach).where("near <= reach").select(*DEVICE, "child.*")
    distance = _distance(own_x - x, own_y - y)
    best = F.min(F.struct(distance.alias("distance"), "nearest_sensor_id", "nearest_x", "nearest_y")).alias("best")
    return found.join(leaves, ["cell_x", "cell_y"]).groupBy(*DEVICE).agg(best).select(*DEVICE, "best.*")
