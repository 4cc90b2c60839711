"""Fleet statistics over readings and windows: the data behind each dashboard view.

NaN measures are skipped like missing ones (``nan_to_null``) in these views,
while the window table's own averages let NaN propagate. Every aggregation is
partial on the map side; fleet-wide totals are scalar subqueries, so no view
funnels rows through a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite, nan_to_null
from envpulse.functions.text import fixed_point
from envpulse.functions.timeutil import as_utc, utc_date
from envpulse.operators.latest import newest_order
from envpulse.operators.ordered import max_before

# Numeric severity of each status on the status timeline.
STATUS_SEVERITY = {"normal": 0, "warning": 1, "malfunction": 2}


# Columns of the views that show every reading of the slice.
TIMELINE = ["id", "timestamp", "sensor_id", "status", "status_numeric"]
MAP_POINT = ["id", "sensor_id", "location_x", "location_y", "co2_level", "temperature", "humidity", "battery_level"]
SERIES = ["timestamp", "id", "sensor_id", "temperature", "humidity", "co2_level", "pressure"]


def with_severity(readings: DataFrame) -> DataFrame:
    """The readings with ``status_numeric``, the severity of their status (0, 1, 2); any other status gives NULL."""
    severity = None
    for status, level in STATUS_SEVERITY.items():
        cond = F.col("status") == status
        severity = F.when(cond, F.lit(level)) if severity is None else severity.when(cond, F.lit(level))
    return readings.withColumn("status_numeric", severity.cast("int"))


def status_timeline(readings: DataFrame) -> DataFrame:
    """Each reading's status with its severity (0, 1, 2); any other status gives NULL."""
    return with_severity(readings).select(*TIMELINE)


def sensor_map_points(readings: DataFrame) -> DataFrame:
    """One map point per reading (not per sensor): position, sized by CO2, with the other measures."""
    return readings.select(*MAP_POINT)


def reading_series(readings: DataFrame) -> DataFrame:
    """Per-sensor series of temperature, humidity, CO2 and pressure in time order, then id order."""
    return readings.select(*SERIES).orderBy("timestamp", "id")


def window_series(windows: DataFrame) -> DataFrame:
    """Per-sensor trends of the window means, ordered by window end, then sensor id (NULL last)."""
    return (windows.select("window_end", "sensor_id", "avg_temp", "avg_humidity", "avg_co2")
            .orderBy(F.col("window_end").asc(), F.col("sensor_id").asc_nulls_last()))


def distinct_sensors(readings: DataFrame) -> DataFrame:
    """Every sensor id once, ascending, NULL last."""
    return readings.select("sensor_id").distinct().orderBy(F.col("sensor_id").asc_nulls_last())


def battery_summary(readings: DataFrame) -> DataFrame:
    """Mean, minimum and maximum battery over every reading; zero rows for an empty input."""
    b = nan_to_null(F.col("battery_level"))
    return (readings.agg(F.count(F.lit(1)).alias("_rows"), F.avg(b).alias("battery_mean"),
                         F.min(b).alias("battery_min"), F.max(b).alias("battery_max"))
            .where(F.col("_rows") > 0).drop("_rows"))


def battery_kpis(readings: DataFrame) -> DataFrame:
    """The battery summary as one-decimal text tiles."""
    s = battery_summary(readings)
    return s.select(*[fixed_point(F.col(c), 1).alias(f"{c}_text")
                      for c in ("battery_mean", "battery_min", "battery_max")])


def battery_by_sensor(readings: DataFrame) -> DataFrame:
    """Height of each sensor's battery bar: the sum of its battery readings (a sum, not a level)."""
    return readings.groupBy("sensor_id").agg(F.sum(nan_to_null(F.col("battery_level"))).alias("battery_sum"))


def co2_heatmap(readings: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Summed CO2 per (time bucket, sensor): the cells of the CO2 heatmap."""
    grouped = readings.groupBy(F.window("timestamp", bucket).alias("b"), "sensor_id")
    return grouped.agg(F.sum(nan_to_null(F.col("co2_level"))).alias("co2_sum")).select(
        F.col("b.start").alias("bucket_start"), "sensor_id", "co2_sum")


# Decimal places of each KPI tile.
KPI_PLACES = {"temperature": 1, "humidity": 1, "pressure": 2, "co2_level": 0, "battery_level": 1}
KPI_NAMES = {"temperature": "temperature_text", "humidity": "humidity_text", "pressure": "pressure_text",
             "co2_level": "co2_text", "battery_level": "battery_text"}


def kpi_tiles() -> list[str | Column]:
    """The columns of a reading's tiles."""
    return ["id", "sensor_id", *[fixed_point(F.col(c), p).alias(KPI_NAMES[c]) for c, p in KPI_PLACES.items()]]


def reading_kpis(newest: DataFrame) -> DataFrame:
    """Fixed-point text tiles of a reading: temperature, humidity, battery to 1 place, pressure 2, CO2 0."""
    return newest.select(*kpi_tiles())


def status_share(windows: DataFrame, count_col: str) -> DataFrame:
    """Per sensor, the summed ``count_col`` and its share of the fleet total (NULL when the total is 0).

    Rows with a NULL sensor id are left out. The fleet total is a scalar
    subquery over the per-sensor sums.
    """
    per_sensor = (windows.where(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id").agg(F.sum(count_col).alias(count_col)))
    total = per_sensor.select(F.sum(count_col).cast("double")).scalar()
    return per_sensor.select("sensor_id", count_col, F.try_divide(F.col(count_col), total).alias("share"))


def sensor_window_means(windows: DataFrame) -> DataFrame:
    """Per sensor, the unweighted mean of each window average: every window weighs the same."""
    cols = ["avg_temp", "avg_humidity", "avg_co2", "avg_battery"]
    return (windows.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
            .agg(*[F.avg(nan_to_null(F.col(c))).alias(c) for c in cols]))


def correlation_matrix(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``metrics``, as (metric_x, metric_y, corr) rows.

    Each pair uses the rows where both values are non-NULL and not NaN. corr is
    NULL with fewer than two such rows or zero variance on either side; the
    matrix is symmetric with 1 on the defined diagonal. One global aggregate
    computes every pair's co-moments in a single pass; zero rows for an empty
    input.
    """
    clean = df.select(*[nan_to_null(F.col(m)).alias(m) for m in metrics])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    pairs = []
    for i, x in enumerate(metrics):
        for y in metrics[i:]:
            k = f"{i}_{metrics.index(y)}"
            aggs += [F.regr_count(y, x).alias(f"n_{k}"), F.regr_sxy(y, x).alias(f"sxy_{k}"),
                     F.regr_sxx(y, x).alias(f"sxx_{k}"), F.regr_syy(y, x).alias(f"syy_{k}")]
            pairs.append((x, y, k))
    moments = clean.agg(*aggs).where(F.col("_rows") > 0)

    def corr(x: str, y: str, k: str) -> Column:
        n, sxy, sxx, syy = (F.col(f"{p}_{k}") for p in ("n", "sxy", "sxx", "syy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        # An infinite value leaves no finite moments, and no correlation.
        defined = defined & is_finite(sxx) & is_finite(syy) & is_finite(sxy)
        value = F.lit(1.0) if x == y else F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))
        return F.when(defined, value)

    cells = []
    for x, y, k in pairs:
        cells.append(F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), corr(x, y, k).alias("corr")))
        if x != y:
            cells.append(F.struct(F.lit(y).alias("metric_x"), F.lit(x).alias("metric_y"), corr(x, y, k).alias("corr")))
    return moments.select(F.inline(F.array(*cells)))


def top_sensors(windows: DataFrame, count_col: str = "warning_count", k: int = 10) -> DataFrame:
    """The ``k`` sensors with the largest summed ``count_col``, ties to the smaller id, ranked 1..k."""
    per_sensor = (windows.where(F.col("sensor_id").isNotNull())
                  .groupBy("sensor_id").agg(F.sum(count_col).alias(count_col)))
    top = per_sensor.orderBy(F.col(count_col).desc(), F.col("sensor_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(count_col).desc(), F.col("sensor_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "sensor_id", count_col)


def sensor_reading_means(readings: DataFrame) -> DataFrame:
    """Per sensor, reading count and the means of the raw measures, weighted by reading."""
    measures = {"avg_temperature": "temperature", "avg_humidity": "humidity",
                "avg_co2": "co2_level", "avg_battery": "battery_level"}
    return (readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[F.avg(nan_to_null(F.col(src))).alias(dst) for dst, src in measures.items()]))


def sensor_status_totals(readings: DataFrame) -> DataFrame:
    """Per sensor (NULL its own row), readings and counts of each valid status."""
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_count") for s in ("normal", "warning", "malfunction")],
    )


def sensor_health(readings: DataFrame) -> DataFrame:
    """One health line per sensor: counts, last seen, and status and battery of its newest reading."""
    newest = F.max_by(F.struct("status", "battery_level"), newest_order())
    return (readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("status") == "warning").alias("warnings"),
                 F.count_if(F.col("status") == "malfunction").alias("malfunctions"),
                 F.max("timestamp").alias("last_seen"),
                 newest.alias("_n"))
            .select("sensor_id", "readings", "warnings", "malfunctions", "last_seen",
                    F.col("_n.status").alias("last_status"), F.col("_n.battery_level").alias("last_battery")))


def stale_sensors(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Known sensors with no reading at or after ``cutoff``, with their last time over all history."""
    recent = F.col("timestamp") >= F.lit(as_utc(cutoff))
    return (readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
            .agg(F.max("timestamp").alias("last_seen"), F.count_if(recent).alias("_recent"))
            .where(F.col("_recent") == 0).drop("_recent"))


def low_battery_now(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Sensors whose newest reading shows a battery strictly below ``threshold`` (NULL, NaN never)."""
    newest = F.max_by(F.struct("id", "timestamp", "battery_level", "status"), newest_order())
    picked = (readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("sensor_id").agg(newest.alias("_n")))
    return (picked.select("sensor_id", "_n.id", "_n.timestamp", "_n.battery_level", "_n.status")
            .where((F.col("battery_level") < F.lit(float(threshold))) & ~F.isnan("battery_level")))


def sensor_positions(readings: DataFrame) -> DataFrame:
    """Per sensor, how many distinct positions it reported from and its newest position.

    Exposes ids shared by several devices at different places.
    """
    located = F.col("location_x").isNotNull() & F.col("location_y").isNotNull()
    pos = F.when(located, F.struct("location_x", "location_y"))
    last_order = F.when(located & F.col("timestamp").isNotNull(), F.struct("timestamp", "id"))
    return (readings.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id")
            .agg(F.count_distinct(pos).alias("positions"), F.max_by(pos, last_order).alias("_p"))
            .select("sensor_id", "positions", F.col("_p.location_x").alias("last_x"),
                    F.col("_p.location_y").alias("last_y")))


def depletion_forecast(readings: DataFrame, origin: datetime, low_level: float = 5.0) -> DataFrame:
    """Per sensor, the least-squares line of battery level against hours since ``origin``.

    Gives the drain rate, the intercept and, for a falling line, the hour at
    which it reaches ``low_level``. Sensors need two points at distinct times.
    """
    hours = (F.unix_micros("timestamp") - F.lit(int(as_utc(origin).timestamp() * 1_000_000))) / F.lit(3.6e9)
    pts = (readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
                          & is_finite(F.col("battery_level")))
           .select("sensor_id", "timestamp", hours.alias("x"), F.col("battery_level").alias("y")))
    fit = (pts.groupBy("sensor_id")
           .agg(F.count(F.lit(1)).alias("points"), F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"),
                F.regr_slope("y", "x").alias("slope_per_hour"), F.regr_intercept("y", "x").alias("intercept"))
           .where(F.col("_t0") < F.col("_t1")))
    low_at = F.when(F.col("slope_per_hour") < 0,
                    (F.lit(float(low_level)) - F.col("intercept")) / F.col("slope_per_hour"))
    return fit.select("sensor_id", "points", "slope_per_hour", "intercept", low_at.alias("low_at_hours"))


def silence_gaps(readings: DataFrame, threshold_minutes: int = 5) -> DataFrame:
    """Per sensor, every stretch between two consecutive readings longer than the threshold.

    Event time is cut into buckets as wide as the threshold. A silence longer
    than the threshold cannot fit inside one bucket, so it always runs from
    the last reading of a non-empty bucket to the first reading of the next
    non-empty bucket of the same sensor. Only the first and last time per
    (sensor, bucket) are needed, which aggregate partially before the
    shuffle; the per-sensor ordering then runs over at most one row per
    bucket, however many readings a sensor id carries.
    """
    width = int(threshold_minutes) * 60_000_000
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(width))
    spans = (readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("sensor_id", bucket.alias("_bucket"))
             .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")))
    previous = F.lag("_last").over(Window.partitionBy("sensor_id").orderBy("_bucket"))
    gaps = spans.select("sensor_id", previous.alias("silent_from"), F.col("_first").alias("silent_until"))
    minutes = (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / F.lit(60_000_000.0)
    return (gaps.where(F.col("silent_from").isNotNull())
            .select("sensor_id", "silent_from", "silent_until", minutes.alias("silent_minutes"))
            .where(F.col("silent_minutes") > F.lit(float(threshold_minutes))))


def status_transitions(readings: DataFrame, id_block: int = 65_536) -> DataFrame:
    """Per sensor, how often its status changed from one value to another, in event-time order.

    Readings are ordered by time, then id. The previous reading of each
    reading is the maximum of (time, id, status) over the sensor's earlier
    readings, computed level by level (``ordered.max_before``) over day, second,
    microsecond and id block, so neither a busy sensor id nor a large group of
    stored copies of one reading (same time) ends up in one task.
    """
    micros = F.unix_micros("timestamp")
    rows = (readings.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("sensor_id", "id", "status",
                    F.struct("timestamp", "id", "status").alias("_row"),
                    utc_date(F.col("timestamp")).alias("_day"), F.floor(micros / F.lit(1_000_000)).alias("_second"), micros.alias("_micros"),
                    F.floor(F.col("id") / F.lit(int(id_block))).alias("_id_block")))
    seen = max_before(rows, "_row", ["_day", "_second", "_micros", "_id_block"], ["id"], name="_previous",
                      partition_by=["sensor_id"])
    changes = seen.select("sensor_id", F.col("_previous.status").alias("from_status"),
                          F.col("status").alias("to_status")).where(
        F.col("_previous").isNotNull() & ~F.col("_previous.status").eqNullSafe(F.col("status")))
    return changes.groupBy("sensor_id", "from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def recent_state(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """One row per sensor in either slice: its readings, last time and battery sum, and its windows' counts and means.

    A sensor missing from one slice has zero rows there and NULL for the slice's other columns.
    """
    known = F.col("sensor_id").isNotNull()
    raw = readings.where(known).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_seen"),
        F.sum(nan_to_null(F.col("battery_level"))).alias("battery_sum"))
    means = ["avg_temp", "avg_humidity", "avg_co2", "avg_battery"]
    agg = windows.where(known).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("warning_count").alias("warning_count"),
        F.sum("malfunction_count").alias("malfunction_count"),
        *[F.avg(nan_to_null(F.col(m))).alias(m) for m in means])
    return raw.join(agg, "sensor_id", "full_outer").select(
        "sensor_id", F.coalesce("readings", F.lit(0)).alias("readings"), "last_seen", "battery_sum",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("windows", "warning_count", "malfunction_count")], *means)
