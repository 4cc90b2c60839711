"""Dashboard jobs over a snapshot: the live tab (raw slice) and the aggregate tab (window slice).

Every view is a lazy plan: scan with the pushed time filter, then project or
aggregate. Only results leave the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.operators import fleet, latest, slices
from envpulse.plans.params import FLEET_REPORT, REPORT, Snapshot
from envpulse.session import use_utc
from envpulse.sources.tables import read_readings, read_windows

WINDOW_METRICS = ["avg_temp", "avg_humidity", "avg_co2", "avg_battery"]


def _raw_slice(spark: SparkSession, data_dir: str, snap: Snapshot, sensor_id: int | None = None) -> DataFrame:
    use_utc(spark)
    return slices.select_sensor(slices.recent_readings(read_readings(spark, data_dir), snap.cutoff), sensor_id)


def _agg_slice(spark: SparkSession, data_dir: str, snap: Snapshot, sensor_id: int | None = None) -> DataFrame:
    use_utc(spark)
    return slices.select_sensor(slices.recent_windows(read_windows(spark, data_dir), snap.cutoff), sensor_id)


# Live tab: the raw slice.

def recent_readings(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Every stored reading from the lookback cutoff on, all columns."""
    return _raw_slice(spark, data_dir, snap)


def sensor_recent_readings(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """The raw slice narrowed to the snapshot's sensor."""
    return _raw_slice(spark, data_dir, snap, snap.sensor_id)


def reading_series(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Per-sensor series of temperature, humidity, CO2 and pressure, ordered by time then id."""
    return fleet.reading_series(_raw_slice(spark, data_dir, snap))


def latest_reading(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """The single newest reading of the raw slice."""
    return latest.newest_reading(_raw_slice(spark, data_dir, snap))


def latest_reading_per_sensor(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Each sensor's newest reading in the raw slice."""
    cols = ["id", "timestamp", "device_type", "temperature", "humidity", "pressure", "co2_level",
            "battery_level", "status", "location_x", "location_y"]
    return latest.newest_per_sensor(_raw_slice(spark, data_dir, snap), cols)


def latest_alert(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """One alert when the newest reading of the raw slice is a warning or a malfunction."""
    return latest.latest_alert(_raw_slice(spark, data_dir, snap))


def latest_alert_per_sensor(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """An alert for every sensor whose own newest reading is a warning or a malfunction."""
    return latest.latest_alert_per_sensor(_raw_slice(spark, data_dir, snap))


def latest_reading_kpis(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """The chosen sensor's newest reading as fixed-point KPI text."""
    return fleet.reading_kpis(latest.newest_reading(_raw_slice(spark, data_dir, snap, snap.sensor_id)))


def battery_summary(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Fleet battery mean, minimum and maximum over every reading of the raw slice."""
    return fleet.battery_summary(_raw_slice(spark, data_dir, snap))


def battery_kpis(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """The fleet battery summary as one-decimal text tiles."""
    return fleet.battery_kpis(_raw_slice(spark, data_dir, snap))


def battery_by_sensor(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Each sensor's battery bar height: the sum of its battery readings in the raw slice."""
    return fleet.battery_by_sensor(_raw_slice(spark, data_dir, snap))


def co2_heatmap(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Summed CO2 per one-minute bucket and sensor over the raw slice."""
    return fleet.co2_heatmap(_raw_slice(spark, data_dir, snap))


def sensor_map_points(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """One map point per reading of the raw slice."""
    return fleet.sensor_map_points(_raw_slice(spark, data_dir, snap))


def status_timeline(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Status and severity number of every reading in the raw slice."""
    return fleet.status_timeline(_raw_slice(spark, data_dir, snap))


# Aggregate tab: the window slice.

def recent_windows(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Stored window rows ending at or after the cutoff."""
    return _agg_slice(spark, data_dir, snap)


def sensor_recent_windows(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """The window slice narrowed to the snapshot's sensor."""
    return _agg_slice(spark, data_dir, snap, snap.sensor_id)


def window_series(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Per-sensor trends of the one-minute means, ordered by window end then sensor id."""
    return fleet.window_series(_agg_slice(spark, data_dir, snap))


def warning_share(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Warnings per sensor over the window slice and each sensor's share of all warnings."""
    return fleet.status_share(_agg_slice(spark, data_dir, snap), "warning_count")


def malfunction_share(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Malfunctions per sensor over the window slice and each sensor's share of all malfunctions."""
    return fleet.status_share(_agg_slice(spark, data_dir, snap), "malfunction_count")


def sensor_window_means(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Per sensor, the unweighted mean of its window averages over the window slice."""
    return fleet.sensor_window_means(_agg_slice(spark, data_dir, snap))


def metric_correlation(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """4 x 4 Pearson matrix of the window averages over the window slice, sensors pooled."""
    return fleet.correlation_matrix(_agg_slice(spark, data_dir, snap), WINDOW_METRICS)


# Whole tabs in one job.

def _item(*columns: str | Column) -> Column:
    return F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def _as_items(view: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(view).alias("view"), _item(*df.columns).alias("item"))


def _each_row(df: DataFrame, items: dict[str, Column]) -> DataFrame:
    """Several views' items from each row of one scan; NULL items are left out."""
    rows = F.array(*[F.struct(F.lit(view).alias("view"), item.alias("item")) for view, item in items.items()])
    return df.select(F.inline(rows)).where("item IS NOT NULL")


def _tab(parts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for view, df in parts.items():
        items = _as_items(view, df)
        out = items if out is None else out.unionByName(items)
    return out


def live_feed_view(spark: SparkSession, data_dir: str, snap: Snapshot = FLEET_REPORT) -> DataFrame:
    """The live tab in one job: each view's rows as JSON items tagged with the view name.

    With a sensor selected, the tab shows that sensor's KPI tiles; with all
    sensors, the fleet battery tiles and bars. One scan of the slice serves all
    views that show its readings one by one, and one those of the newest reading.
    """
    raw = _raw_slice(spark, data_dir, snap, snap.sensor_id)
    label = latest.alert_label(F.col("status"))
    newest = {"latest_reading": _item(*raw.columns),
              "latest_alert": F.when(label.isNotNull(), _item("sensor_id", "status", label.alias("label")))}
    if snap.sensor_id is not None:
        newest["reading_kpis"] = _item(*fleet.kpi_tiles())
    tab = _each_row(latest.newest_reading(raw), newest).unionByName(_each_row(fleet.with_severity(raw), {
        "reading_series": _item(*fleet.SERIES),
        "sensor_map": _item(*fleet.MAP_POINT),
        "status_timeline": _item(*fleet.TIMELINE),
    }))
    totals = {"co2_heatmap": fleet.co2_heatmap(raw)}
    if snap.sensor_id is None:
        totals |= {"battery_kpis": fleet.battery_kpis(raw), "battery_by_sensor": fleet.battery_by_sensor(raw)}
    return tab.unionByName(_tab(totals))


def trend_view(spark: SparkSession, data_dir: str, snap: Snapshot = FLEET_REPORT) -> DataFrame:
    """The aggregate tab in one job: window trends, warnings pie, per-sensor statistics, correlations."""
    agg = _agg_slice(spark, data_dir, snap, snap.sensor_id)
    return _tab({
        "window_series": fleet.window_series(agg),
        "warning_share": fleet.status_share(agg, "warning_count"),
        "sensor_window_means": fleet.sensor_window_means(agg),
        "metric_correlation": fleet.correlation_matrix(agg, WINDOW_METRICS),
    })

