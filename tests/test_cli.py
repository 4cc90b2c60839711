"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from envpulse import cli
from envpulse.plans import dashboard
from envpulse.sources import jdbc, tables
from envpulse.streaming import jobs, replay
from tests.compare import sorted_rows
from tests.conftest import sf_dir


def test_lists_batch_and_streaming_jobs():
    names = set(cli.jobs())
    assert {"window_stats_from_readings", "latest_alert", "ingest_readings_stream", "sensor_silence_gaps"} <= names
    assert "ingest_with_quarantine" not in names  # needs an output folder


def test_runs_a_dashboard_job_into_a_folder(spark, tmp_path):
    out = str(tmp_path / "kpis")
    assert cli.main(["run", "latest_reading_kpis", "--data", sf_dir("sf0.001"), "--out", out,
                     "--as-of", "2026-03-02T08:00:00Z", "--sensor", "1000"]) == 0
    assert spark.read.parquet(out).columns[:2] == ["id", "sensor_id"]


@pytest.fixture
def database(monkeypatch):
    """Stands in for a database: reads give the stored tables with its narrower column types, appended rows are kept."""
    appended = {}

    def read_table(spark, url, table, connection):
        assert url == "jdbc:postgresql://db/telemetry" and connection == {"user": "reader"}
        name = {"sensor_data": "sensor_readings", "sensor_data_agg": "window_stats"}[table]
        stored = spark.read.parquet(tables.table_path(sf_dir("sf0.001"), name))
        narrow = [name for name, kind in stored.dtypes if kind == "bigint"]
        return stored.select(*[F.col(c).cast("int").alias(c) if c in narrow else F.col(c) for c in reversed(stored.columns)])

    def append_table(df, url, table, connection, batch_size):
        appended.setdefault(table, []).extend(json.loads(row) for row in df.toJSON().collect())

    monkeypatch.setattr(jdbc, "read_table", read_table)
    monkeypatch.setattr(jdbc, "append_table", append_table)
    return appended


def test_dashboard_jobs_read_a_database_like_a_folder(spark, database):
    spark.conf.set("spark.envpulse.jdbc.user", "reader")
    for job in (dashboard.latest_reading, dashboard.recent_readings, dashboard.recent_windows, dashboard.trend_view):
        stored, folder = job(spark, "jdbc:postgresql://db/telemetry"), job(spark, sf_dir("sf0.001"))
        assert stored.dtypes == folder.dtypes and sorted_rows(stored.collect()) == sorted_rows(folder.collect())


def test_the_live_pipeline_appends_to_a_database(spark, database, tmp_path):
    records = lambda: replay._records(spark, sf_dir("sf0.001"))
    jobs.await_all(jobs.run_pipeline(records(), records(), str(tmp_path), replay.ONCE, "jdbc:postgresql://db/telemetry"))
    assert len(database["sensor_data"]) == replay.ingest_readings_stream(spark, sf_dir("sf0.001")).count()
    assert len(database["sensor_data_agg"]) == replay.window_stats_stream(spark, sf_dir("sf0.001")).count()
    assert not any("id" in row for row in database["sensor_data"])
