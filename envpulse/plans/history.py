"""Jobs over the whole stored history of readings and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envpulse.operators import asof, battery, classify, coverage, daily, dedupe, devices, fleet, ingest, merge, sketches, windows
from envpulse.plans.params import FIRST_SUMMARY, LOW_BATTERY, MORNING, REPORT, WINDOW_SIZE, Snapshot
from envpulse.session import run_folder, use_utc
from envpulse.sources.tables import read_history, read_readings, read_windows

READING_METRICS = ["temperature", "humidity", "co2_level", "battery_level"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, data_dir)


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_windows(spark, data_dir)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_history(spark, data_dir)


def window_stats_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor one-minute window statistics recomputed from the stored readings."""
    return windows.window_stats(_readings(spark, data_dir), WINDOW_SIZE)


def window_stats_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute window statistics per sensor and reported position, for ids that several devices share."""
    return windows.window_stats_by_location(_readings(spark, data_dir), WINDOW_SIZE)


def hourly_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor hourly window statistics from the stored readings."""
    return windows.window_stats(_readings(spark, data_dir), "1 hour")


def window_stats_low_battery_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute window statistics after the low-battery malfunction rule."""
    return windows.window_stats(ingest.flag_low_battery(_readings(spark, data_dir), LOW_BATTERY), WINDOW_SIZE)


def window_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings per sensor and one-minute window."""
    return windows.window_reading_counts(_readings(spark, data_dir), WINDOW_SIZE)


def approx_active_sensors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct sensors reporting in each minute."""
    return windows.active_sensors_per_minute(_readings(spark, data_dir))


def flag_low_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings with the low-battery malfunction rule applied."""
    return ingest.flag_low_battery(_readings(spark, data_dir), LOW_BATTERY)


def check_reading_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings that break the reading table's column rules, with the rule names."""
    return ingest.constraint_violations(_readings(spark, data_dir))


def enforce_reading_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict mode: the stored readings, but the job fails when any reading breaks a column rule."""
    return ingest.enforce_constraints(_readings(spark, data_dir))


def distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored sensor id, ascending, NULL last: the dashboard's sensor filter."""
    return fleet.distinct_sensors(_readings(spark, data_dir))


def sensor_reading_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor means of the raw measures over all history, weighted by reading."""
    return fleet.sensor_reading_means(_readings(spark, data_dir))


def reading_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """4 x 4 Pearson matrix of the raw measures over all history."""
    return fleet.correlation_matrix(_readings(spark, data_dir), READING_METRICS)


def sensor_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor counts of normal, warning and malfunction readings over all history."""
    return fleet.sensor_status_totals(_readings(spark, data_dir))


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per sensor over all history."""
    return fleet.sensor_health(_readings(spark, data_dir))


def stale_sensors(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Known sensors that sent nothing since the snapshot's cutoff."""
    return fleet.stale_sensors(_readings(spark, data_dir), snap.cutoff)


def low_battery_sensors_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose newest stored reading shows a battery below 5 percent."""
    return fleet.low_battery_now(_readings(spark, data_dir), LOW_BATTERY)


def sensor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positions and newest position of each sensor."""
    return fleet.sensor_positions(_readings(spark, data_dir))


def battery_depletion_forecast(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Per-sensor straight-line battery drain, hours counted from the snapshot day's midnight UTC."""
    return fleet.depletion_forecast(_readings(spark, data_dir), snap.day_start, LOW_BATTERY)


def top_warning_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors with the most warnings over the whole window history."""
    return fleet.top_sensors(_windows(spark, data_dir), "warning_count", 10)


def _rewritten(table: DataFrame, name: str) -> DataFrame:
    """Write a table's new version into a folder of its own, since a job may not overwrite what it reads."""
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reading table without the copies stored by retried micro-batches; returns the new table."""
    return _rewritten(dedupe.dedupe_readings(_readings(spark, data_dir)), "deduplicated-readings")


def dedupe_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window table without rows written twice."""
    return dedupe.dedupe_windows(_windows(spark, data_dir))


def upsert_windows_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the windows recomputed from the readings into the window table; returns the new table as written."""
    recomputed = windows.window_stats(_readings(spark, data_dir), WINDOW_SIZE)
    return _rewritten(merge.upsert_windows(_windows(spark, data_dir), recomputed), "merged-windows")


def reconcile_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against recomputed windows, one classified row per (window_start, sensor_id)."""
    recomputed = windows.window_stats(_readings(spark, data_dir), WINDOW_SIZE)
    return merge.reconcile_windows(_windows(spark, data_dir), recomputed)


def warning_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn warning and malfunction status from the stored readings' measures and score every reading.

    A reading predicted as an alert that did not report one is an anomaly a
    device failed to flag itself. Each half of the readings is scored by a
    model fitted on the other half.
    """
    return classify.score_held_out(classify.prepare(_readings(spark, data_dir)))


def sensor_silence_gaps(spark: SparkSession, data_dir: str, threshold_minutes: int = 5) -> DataFrame:
    """Per sensor, the periods of more than five minutes between consecutive stored readings.

    Tells outages and silent spells from normal reporting; a sensor that fell
    silent for good shows in ``stale_sensors`` instead.
    """
    return fleet.silence_gaps(_readings(spark, data_dir), threshold_minutes)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the number of changes between each pair of statuses in event-time order (flapping sensors)."""
    return fleet.status_transitions(_readings(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Each device's warnings and malfunctions joined into incidents, with start, end and peak values."""
    return devices.alert_incidents(_readings(spark, data_dir), gap_minutes)


def neighbour_calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's measures against those of the other devices in its area at the same minutes."""
    return devices.compare_with_neighbours(_readings(spark, data_dir))


def readings_with_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored reading beside its sensor's last finished window, so that a sudden rise shows."""
    return asof.with_last_window(_readings(spark, data_dir), _windows(spark, data_dir))


def device_battery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device got a new battery over the past months, from upward jumps of its level."""
    return battery.battery_changes(_history(spark, data_dir))


def silent_device_cover(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Every device that fell silent, with the nearest one still reporting."""
    return coverage.silent_device_cover(_readings(spark, data_dir), snap.cutoff)


def today_against_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's temperature and CO2 this morning against the same hours of the past months."""
    return devices.compare_with_usual(_readings(spark, data_dir), _history(spark, data_dir), MORNING)


def lookback_quantiles(spark: SparkSession, data_dir: str, snap: Snapshot = REPORT) -> DataFrame:
    """Quantiles of each measure for every lookback of the dashboard's slider, from stored per-minute summaries."""
    stored = run_folder(spark, "minute-sketches")
    summaries = sketches.minute_sketches(_readings(spark, data_dir))
    summaries.write.parquet(stored)
    return sketches.lookback_quantiles(spark.read.schema(summaries.schema).parquet(stored), snap.as_of)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary per device after two runs, the second of which rewrites only the dates with new rows."""
    stored = run_folder(spark, "daily-summary")
    daily.refresh_summary(_history(spark, data_dir), stored, FIRST_SUMMARY)
    daily.refresh_summary(_history(spark, data_dir), stored)
    return daily.read_summary(spark, stored)
