"""Physical plans keep the work in the JVM, avoid all-pairs joins and push time filters into the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from envpulse.operators.ingest import ingest_readings
from envpulse.plans import dashboard, feed, history
from envpulse.sources.tables import read_messages
from tests.conftest import sf_dir

# Jobs that write output while they run are exercised elsewhere.
WRITING = {"archive_readings_by_date"}


def batch_jobs():
    for module in (dashboard, history, feed):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name not in WRITING
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                yield name, fn


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = dict(batch_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_evaluation_or_all_pairs_join(spark, name):
    plan = plan_text(JOBS[name](spark, sf_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, (name, operator)


@pytest.mark.parametrize("name", ["recent_readings", "reading_series", "latest_reading", "battery_summary",
                                  "co2_heatmap", "status_timeline", "latest_reading_per_sensor"])
def test_raw_slice_filter_reaches_the_scan(spark, name):
    plan = plan_text(getattr(dashboard, name)(spark, sf_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("GreaterThanOrEqual(timestamp," in line for line in pushed), name


@pytest.mark.parametrize("name", ["recent_windows", "window_series", "warning_share", "metric_correlation"])
def test_window_slice_filter_reaches_the_scan(spark, name):
    plan = plan_text(getattr(dashboard, name)(spark, sf_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("GreaterThanOrEqual(window_end," in line for line in pushed), name


def test_scans_read_only_the_needed_columns(spark):
    plan = plan_text(dashboard.battery_by_sensor(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp,sensor_id:int,battery_level:double>" in plan


@pytest.mark.parametrize("name", ["window_stats_from_messages", "fast_clock_sensors", "arrival_delay_quantiles"])
def test_each_payload_is_parsed_once(spark, name):
    assert_parsed_once(getattr(feed, name)(spark, sf_dir("sf0.001")))


def test_the_backfill_parses_each_payload_once(spark):
    assert_parsed_once(ingest_readings(read_messages(spark, sf_dir("sf0.001"))))


def assert_parsed_once(df) -> None:
    plan = plan_text(df)
    physical = plan.split("\n\n(")[0]
    assert plan[len(physical):].count("from_json(") == 1


def test_the_live_tab_scans_the_slice_once_for_all_views_of_single_readings(spark):
    plan = plan_text(dashboard.live_feed_view(spark, sf_dir("sf0.001")))
    assert plan.count("\nBatched: ") <= 5
