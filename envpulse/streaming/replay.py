"""Streaming jobs run over a stored broker extract until every record is processed.

Each job streams the ``sensor_messages`` records of a data folder with the
``availableNow`` trigger (all available records, then stop), writes into a new
folder under the session's checkpoint root, and returns the written table.
The same ``start_*`` functions run unbounded against Kafka in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpulse.operators import fleet, slices
from envpulse.plans.feed import read_accepted
from envpulse.plans.params import FLEET_REPORT, WATERMARK_DELAY, WINDOW_SIZE, Snapshot
from envpulse.schemas import MESSAGE_SCHEMA, READING_SCHEMA, WINDOW_SCHEMA
from envpulse.session import prepare_decoding, run_folder
from envpulse.sources.broker import read_record_stream
from envpulse.sources.tables import MESSAGES, read_readings, read_windows, table_path
from envpulse.streaming import jobs
from envpulse.streaming.snapshots import read_current

ONCE = {"availableNow": True}

ALERT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("sensor_id", T.IntegerType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("co2_level", T.DoubleType()), T.StructField("battery_level", T.DoubleType()),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()), T.StructField("co2_level", T.DoubleType()),
    T.StructField("battery_level", T.DoubleType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("records", T.LongType()),
    T.StructField("warnings", T.LongType()), T.StructField("malfunctions", T.LongType()),
])

INCIDENT_SCHEMA = T.StructType([
    *[READING_SCHEMA[c] for c in ("sensor_id", "location_x", "location_y")],
    T.StructField("started", T.TimestampType()), T.StructField("ended", T.TimestampType()),
    T.StructField("warnings", T.LongType()), T.StructField("malfunctions", T.LongType()),
    T.StructField("max_temperature", T.DoubleType()), T.StructField("max_co2", T.DoubleType()),
])
SESSION_SCHEMA = "sensor_id int, started timestamp, ended timestamp, readings long"
CONFIRMED_SCHEMA = T.StructType([
    *[MESSAGE_SCHEMA[c] for c in ("partition", "offset")],
    *[READING_SCHEMA[c] for c in ("sensor_id", "timestamp", "location_x", "location_y", "temperature", "co2_level")],
])


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_decoding(spark)
    return read_record_stream(spark, table_path(data_dir, MESSAGES))


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every record into a reading table and return the table."""
    run = run_folder(spark, "ingest-readings")
    _finish(jobs.start_ingest(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return spark.read.schema(READING_SCHEMA).parquet(f"{run}/table")


def window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records through the watermarked window aggregate and return the window table."""
    run = run_folder(spark, "window-stats")
    _finish(jobs.start_window_stats(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint",
                                    size=WINDOW_SIZE, delay=WATERMARK_DELAY, trigger=ONCE, name=None))
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{run}/table")


def alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the alert feed and return it."""
    run = run_folder(spark, "alerts")
    _finish(jobs.start_alerts(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{run}/table")


def latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the per-sensor current-state table and return its final state."""
    run = run_folder(spark, "latest-reading")
    _finish(jobs.start_latest_state(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return read_current(spark, f"{run}/table", LATEST_SCHEMA)


def warning_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into running per-sensor totals and return the final totals."""
    run = run_folder(spark, "warning-totals")
    _finish(jobs.start_warning_totals(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return read_current(spark, f"{run}/table", TOTALS_SCHEMA)


def clean_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dirty feed into a reading table without re-sent readings, and a table of quarantined records; returns the readings."""
    run = run_folder(spark, "clean-ingest")
    _finish(jobs.start_clean_ingest(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", trigger=ONCE, name=None))
    return read_accepted(spark, f"{run}/table")


def live_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the table of every device's incidents and return its final state."""
    run = run_folder(spark, "live-incidents")
    _finish(jobs.start_incidents(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return read_current(spark, f"{run}/table", INCIDENT_SCHEMA)


def sensor_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the table of every sensor's stretches of steady reporting and return its final state."""
    run = run_folder(spark, "uptime-sessions")
    _finish(jobs.start_uptime_sessions(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return read_current(spark, f"{run}/table", SESSION_SCHEMA)


def confirmed_warning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records into the feed of warnings that a second device nearby confirms, and return it."""
    run = run_folder(spark, "confirmed-warnings")
    _finish(jobs.start_confirmed_warnings(_records(spark, data_dir), f"{run}/table", f"{run}/checkpoint", ONCE, None))
    return spark.read.schema(CONFIRMED_SCHEMA).parquet(f"{run}/table")


def _run_pipeline(spark: SparkSession, data_dir: str) -> str:
    """Stream every record into new reading and window tables; returns the data folder that holds them."""
    run = run_folder(spark, "pipeline")
    jobs.await_all(jobs.run_pipeline(_records(spark, data_dir), _records(spark, data_dir), run, ONCE))
    return run


def dashboard_from_messages(spark: SparkSession, data_dir: str, snap: Snapshot = FLEET_REPORT) -> DataFrame:
    """Stream the records into the reading and window tables, then show each sensor's recent state from those tables."""
    run = _run_pipeline(spark, data_dir)
    return fleet.recent_state(slices.recent_readings(read_readings(spark, run), snap.cutoff),
                              slices.recent_windows(read_windows(spark, run), snap.cutoff))


def run_ingest_and_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw ingest and the window aggregate side by side on one feed, each with its own checkpoint.

    Returns one row per output table with its row count once both queries
    have processed every available record.
    """
    run = _run_pipeline(spark, data_dir)
    raw, agg = read_readings(spark, run), read_windows(spark, run)
    return (raw.select(F.lit("sensor_readings").alias("table")).unionByName(
        agg.select(F.lit("window_stats").alias("table")))
        .groupBy("table").agg(F.count(F.lit(1)).alias("rows")))
