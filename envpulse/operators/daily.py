"""A daily summary per device, kept current by recomputing only the dates that new readings touch."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite
from envpulse.functions.timeutil import ts_literal, utc_date
from envpulse.operators.devices import DEVICE

SUMMARY_SCHEMA = ("sensor_id long, location_x double, location_y double, readings long, warnings long, malfunctions long, "
                  "avg_temperature double, avg_co2 double, min_battery double, run int, event_date date")
RUNS_SCHEMA = "run int, stored_before timestamp"


def summarize_days(readings: DataFrame) -> DataFrame:
    """Counts, means and lowest battery per UTC date and device; only finite values count in the last three."""
    finite = lambda name: F.when(is_finite(F.col(name)), F.col(name))
    return readings.where(F.col("timestamp").isNotNull()).groupBy(utc_date(F.col("timestamp")).alias("event_date"), *DEVICE).agg(
        F.count("*").alias("readings"), F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("status") == "malfunction").alias("malfunctions"),
        F.avg(finite("temperature")).alias("avg_temperature"), F.avg(finite("co2_level")).alias("avg_co2"),
        F.min(finite("battery_level")).alias("min_battery"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs so far, each with the time before which it knew all stored rows."""
    try:
        return spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS_SCHEMA)


def refresh_summary(history: DataFrame, root: str, stored_before: datetime | None = None) -> int:
    """Bring the summary under ``root`` up to date with ``history``; returns the number of dates written.

    Only dates that have a row stored since the last run are computed again, from
    all their rows, and replace what is stored for them; other dates' files stay as
    they are. ``stored_before`` leaves out rows stored later. A run that stops half
    way has not been recorded, so the next one does its dates again.
    """
    spark = history.sparkSession
    last = _runs(spark, root).agg(F.max(F.struct("run", F.unix_micros("stored_before").alias("until"))).alias("last")).first().last
    run, since = (last.run + 1, last.until) if last else (1, None)
    if stored_before is not None:
        history = history.where(F.col("stored_at") < ts_literal(stored_before))
    new = history if since is None else history.where(F.col("stored_at") >= F.timestamp_micros(F.lit(since)))
    until = new.agg(F.max(F.unix_micros("stored_at"))).first()[0]
    if until is None:
        return 0
    event_date = utc_date(F.col("timestamp"))
    # One value per calendar day, so this list stays short.
    dates = [row.date for row in new.where(F.col("timestamp").isNotNull()).select(event_date.alias("date")).distinct().collect()]
    if dates:
        touched = history.where((event_date >= F.lit(min(dates))) & event_date.isin(dates))
        summary = summarize_days(touched).withColumn("run", F.lit(run)).hint("rebalance", "event_date")
        (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(f"{root}/summary"))
    known = F.timestamp_micros(F.lit(until + 1)) if stored_before is None else ts_literal(stored_before)
    spark.range(1).select(F.lit(run).alias("run"), known.alias("stored_before")).write.mode("append").parquet(f"{root}/runs")
    return len(dates)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary; ``run`` is the one that last wrote the date."""
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root}/summary")
    return summary.select("event_date", *[name for name in summary.columns if name != "event_date"])
