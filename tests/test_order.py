"""Jobs whose row order is part of the result return rows in that order."""

from __future__ import annotations

import pathlib

import pytest

from envpulse.plans import dashboard, history
from tests.compare import norm_rows, run_sql
from tests.conftest import sf_dir

SQL_DIR = pathlib.Path(dashboard.__file__).parent


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reading_series_in_time_then_id_order(spark, scale):
    data = sf_dir(scale)
    got = norm_rows(dashboard.reading_series(spark, data).collect())
    _, want = run_sql(data, (SQL_DIR / "reading_series.sql").read_text())
    assert got == norm_rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_sensors_ascending_null_last(spark, scale):
    data = sf_dir(scale)
    got = [r.sensor_id for r in history.distinct_sensors(spark, data).collect()]
    _, want = run_sql(data, (SQL_DIR / "distinct_sensors.sql").read_text())
    assert got == [r[0] for r in want]
    assert got[-1] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_series_by_end_then_sensor_null_last(spark, scale):
    data = sf_dir(scale)
    keys = [(r.window_end, r.sensor_id) for r in dashboard.window_series(spark, data).collect()]
    _, want = run_sql(data, (SQL_DIR / "window_series.sql").read_text())
    assert norm_rows(keys) == norm_rows([(r[0], r[1]) for r in want])


def test_top_warning_sensors_rank_order(spark):
    rows = history.top_warning_sensors(spark, sf_dir("sf0.01")).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.rank)
    assert all((a.warning_count, -a.sensor_id) >= (b.warning_count, -b.sensor_id) for a, b in zip(ordered, ordered[1:]))
