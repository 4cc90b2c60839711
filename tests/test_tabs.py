"""The whole-tab jobs carry exactly the rows of the standalone views."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from envpulse.operators import fleet, latest, slices
from envpulse.plans import dashboard
from envpulse.plans.params import FLEET_REPORT, REPORT
from envpulse.sources.tables import read_readings
from tests.conftest import sf_dir


def items(df, view):
    return sorted(json.dumps(json.loads(r.item), sort_keys=True)
                  for r in df.where(F.col("view") == view).select("item").collect())


def as_items(df):
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return sorted(json.dumps(json.loads(r[0]), sort_keys=True)
                  for r in df.select(F.to_json(F.struct(*df.columns), opts)).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_tab_for_all_sensors(spark, scale):
    data = sf_dir(scale)
    tab = dashboard.live_feed_view(spark, data)
    raw = slices.recent_readings(read_readings(spark, data), FLEET_REPORT.cutoff)
    expected = {
        "latest_reading": latest.newest_reading(raw), "latest_alert": latest.latest_alert(raw),
        "battery_kpis": fleet.battery_kpis(raw), "battery_by_sensor": fleet.battery_by_sensor(raw),
        "reading_series": fleet.reading_series(raw), "sensor_map": fleet.sensor_map_points(raw),
        "co2_heatmap": fleet.co2_heatmap(raw), "status_timeline": fleet.status_timeline(raw),
    }
    assert {r.view for r in tab.select("view").distinct().collect()} <= set(expected)
    for view, df in expected.items():
        assert items(tab, view) == as_items(df), view


def test_live_tab_for_one_sensor_shows_its_kpis(spark):
    data = sf_dir("sf0.01")
    tab = dashboard.live_feed_view(spark, data, REPORT)
    assert items(tab, "reading_kpis") == as_items(dashboard.latest_reading_kpis(spark, data, REPORT))
    assert items(tab, "battery_kpis") == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trend_tab_for_all_sensors(spark, scale):
    data = sf_dir(scale)
    tab = dashboard.trend_view(spark, data)
    expected = {
        "window_series": dashboard.window_series(spark, data, FLEET_REPORT),
        "warning_share": dashboard.warning_share(spark, data, FLEET_REPORT),
        "sensor_window_means": dashboard.sensor_window_means(spark, data, FLEET_REPORT),
        "metric_correlation": dashboard.metric_correlation(spark, data, FLEET_REPORT),
    }
    for view, df in expected.items():
        assert items(tab, view) == as_items(df), view
