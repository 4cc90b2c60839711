"""Window statistics and dashboard views on small hand-built frames."""

from __future__ import annotations

import math

import pytest

from envpulse.functions.text import fixed_point
from envpulse.operators import fleet, ingest, latest, slices, windows
from tests.compare import norm, norm_rows
from tests.frames import reading, readings, t, window
from tests.frames import windows as window_frame


def test_window_boundaries_and_groups(spark):
    df = readings(spark, [
        reading(1, t(6, 0, 59, 999999), sensor=1, temp=10.0),
        reading(2, t(6, 1, 0), sensor=1, temp=20.0),          # exactly 06:01:00 opens the next window
        reading(3, t(6, 1, 30), sensor=None, temp=30.0),      # NULL sensor is its own group
        reading(4, None, sensor=1, temp=99.0),                # NULL time is in no window
        reading(5, t(6, 1, 10), sensor=1, temp=None, status="warning"),
    ])
    rows = {(norm(r.window_start)[1], r.sensor_id): r for r in windows.window_stats(df).collect()}
    m0, m1 = norm(t(6, 0))[1], norm(t(6, 1))[1]
    assert set(rows) == {(m0, 1), (m1, 1), (m1, None)}
    assert rows[(m1, 1)].avg_temp == 20.0 and rows[(m1, 1)].warning_count == 1
    assert rows[(m1, 1)].malfunction_count == 0
    assert norm(rows[(m0, 1)].window_end)[1] - m0 == 60_000_000


def test_window_means_propagate_nan_and_skip_null(spark):
    df = readings(spark, [reading(1, t(6, 0, 1), temp=float("nan"), hum=None),
                          reading(2, t(6, 0, 2), temp=1.0, hum=None)])
    (r,) = windows.window_stats(df).collect()
    assert math.isnan(r.avg_temp) and r.avg_humidity is None


def test_hourly_windows(spark):
    df = readings(spark, [reading(1, t(6, 59, 59)), reading(2, t(7, 0, 0)), reading(3, t(7, 30))])
    got = sorted((norm(r.window_start)[1], r.warning_count) for r in windows.window_stats(df, "1 hour").collect())
    assert [g[0] for g in got] == [norm(t(6, 0))[1], norm(t(7, 0))[1]]


def test_low_battery_rule(spark):
    df = readings(spark, [reading(1, t(6, 0), batt=5.0, status="warning"), reading(2, t(6, 0), batt=4.99),
                          reading(3, t(6, 0), batt=float("nan"), status="warning"), reading(4, t(6, 0), batt=None)])
    once = ingest.flag_low_battery(df)
    assert [r.status for r in once.orderBy("id").collect()] == ["warning", "malfunction", "warning", "normal"]
    twice = ingest.flag_low_battery(once)
    assert norm_rows(once.orderBy("id").collect()) == norm_rows(twice.orderBy("id").collect())


def test_constraints(spark):
    df = readings(spark, [reading(1, t(6, 0), device="x" * 50), reading(2, t(6, 0), device="x" * 51),
                          reading(3, t(6, 0), device="é" * 50), reading(4, t(6, 0), status="Warning"),
                          reading(5, t(6, 0), device=None, status="s" * 21)])
    got = {r.id: r.violations for r in ingest.constraint_violations(df).collect()}
    assert got == {2: ["device_type_length"], 4: ["status_domain"], 5: ["status_domain", "status_length"]}
    with pytest.raises(Exception):
        ingest.enforce_constraints(df).collect()
    assert ingest.enforce_constraints(df.where("id in (1, 3)")).count() == 2


def test_slices_keep_cutoff_and_future(spark):
    df = readings(spark, [reading(1, t(7, 49, 59, 999999)), reading(2, t(7, 50)), reading(3, t(8, 30)),
                          reading(4, None), reading(5, t(7, 55), sensor=None)])
    got = sorted(r.id for r in slices.recent_readings(df, t(7, 50)).collect())
    assert got == [2, 3, 5]
    assert sorted(r.id for r in slices.select_sensor(slices.recent_readings(df, t(7, 50)), 1).collect()) == [2, 3]
    w = window_frame(spark, [window(t(7, 48)), window(t(7, 49)), window(t(7, 50))])
    assert slices.recent_windows(w, t(7, 50)).count() == 2


def test_newest_ties_go_to_greater_id(spark):
    df = readings(spark, [reading(7, t(7, 59), sensor=1), reading(9, t(7, 59), sensor=2, status="malfunction"),
                          reading(8, t(7, 59), sensor=1), reading(10, None, sensor=3)])
    (r,) = latest.newest_reading(df).collect()
    assert r.id == 9
    (a,) = latest.latest_alert(df).collect()
    assert (a.sensor_id, a.status, a.label) == (2, "malfunction", "PANNE")
    per = {r.sensor_id: r.id for r in latest.newest_per_sensor(df, ["id"]).collect()}
    assert per == {1: 8, 2: 9}


def test_latest_alert_none_for_normal_and_empty(spark):
    df = readings(spark, [reading(1, t(7, 0), status="warning"), reading(2, t(7, 1), status="normal")])
    assert latest.latest_alert(df).count() == 0
    assert latest.latest_alert(df.limit(0)).count() == 0
    per = latest.latest_alert_per_sensor(readings(spark, [reading(1, t(7, 0), sensor=4, status="warning")]))
    assert [(r.sensor_id, r.label) for r in per.collect()] == [(4, "WARNING")]


def test_unweighted_window_means(spark):
    w = window_frame(spark, [window(t(7, 50), sensor=5, temp=10.0), window(t(7, 51), sensor=5, temp=20.0),
                             window(t(7, 52), sensor=None, temp=99.0), window(t(7, 53), sensor=5, temp=float("nan"))])
    (r,) = fleet.sensor_window_means(w).collect()
    assert r.sensor_id == 5 and r.avg_temp == 15.0


def test_shares(spark):
    w = window_frame(spark, [window(t(7, 50), sensor=1, warn=3), window(t(7, 50), sensor=2, warn=1),
                             window(t(7, 51), sensor=1, warn=0), window(t(7, 51), sensor=None, warn=5)])
    got = {r.sensor_id: (r.warning_count, r.share) for r in fleet.status_share(w, "warning_count").collect()}
    assert got == {1: (3, 0.75), 2: (1, 0.25)}
    zero = {r.sensor_id: r.share for r in fleet.status_share(w, "malfunction_count").collect()}
    assert zero == {1: None, 2: None}
    assert fleet.status_share(w.limit(0), "warning_count").count() == 0


def test_correlation_matrix(spark):
    w = window_frame(spark, [window(t(7, 50), temp=1.0, hum=2.0, co2=5.0, batt=float("nan")),
                             window(t(7, 51), temp=2.0, hum=4.0, co2=5.0, batt=1.0),
                             window(t(7, 52), temp=3.0, hum=5.0, co2=5.0, batt=None)])
    cells = {(r.metric_x, r.metric_y): r.corr
             for r in fleet.correlation_matrix(w, ["avg_temp", "avg_humidity", "avg_co2", "avg_battery"]).collect()}
    assert len(cells) == 16
    assert cells[("avg_temp", "avg_temp")] == 1.0
    assert cells[("avg_co2", "avg_co2")] is None                 # constant column
    assert cells[("avg_temp", "avg_co2")] is None
    assert cells[("avg_battery", "avg_temp")] is None            # one usable pair
    assert abs(cells[("avg_temp", "avg_humidity")] - 0.9819805060619657) < 1e-12
    assert cells[("avg_temp", "avg_humidity")] == cells[("avg_humidity", "avg_temp")]
    assert fleet.correlation_matrix(w.limit(0), ["avg_temp", "avg_co2"]).count() == 0


def test_battery_summary_and_kpis(spark):
    df = readings(spark, [reading(1, t(7, 50), batt=0.25), reading(2, t(7, 51), batt=450.5),
                          reading(3, t(7, 52), batt=float("nan")), reading(4, t(7, 53), batt=None)])
    (s,) = fleet.battery_summary(df).collect()
    assert (s.battery_min, s.battery_max) == (0.25, 450.5)
    assert fleet.battery_summary(df.limit(0)).count() == 0
    (nulls,) = fleet.battery_summary(df.where("id > 2")).collect()
    assert nulls.battery_mean is None
    (k,) = fleet.battery_kpis(df).collect()
    assert (k.battery_min_text, k.battery_max_text) == ("0.2", "450.5")


def test_fixed_point_rounds_binary_value_half_even(spark):
    from pyspark.sql import functions as F
    values = [0.25, 450.5, 2.675, -0.04, -1.25, 1e20, 0.0, float("nan"), None, 12345.678]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (0, 1, 2):
        got = [r[0] for r in df.select(fixed_point(F.col("x"), places)).collect()]
        want = [None if v is None or (isinstance(v, float) and math.isnan(v)) else f"{v:.{places}f}" for v in values]
        assert got == want


def test_status_timeline_and_heatmap(spark):
    df = readings(spark, [reading(1, t(7, 50, 1), status="normal", co2=1.0),
                          reading(2, t(7, 50, 2), status="warning", co2=float("nan")),
                          reading(3, t(7, 51), status="Warning", co2=2.0, sensor=None)])
    sev = {r.id: r.status_numeric for r in fleet.status_timeline(df).collect()}
    assert sev == {1: 0, 2: 1, 3: None}
    heat = {(norm(r.bucket_start)[1], r.sensor_id): r.co2_sum for r in fleet.co2_heatmap(df).collect()}
    assert heat == {(norm(t(7, 50))[1], 1): 1.0, (norm(t(7, 51))[1], None): 2.0}


def test_top_sensors_ties_to_smaller_id(spark):
    w = window_frame(spark, [window(t(7, 0), sensor=s, warn=n) for s, n in
                             [(5, 2), (3, 2), (9, 7), (1, 0), (None, 50)]])
    got = [(r.rank, r.sensor_id, r.warning_count) for r in fleet.top_sensors(w, k=3).orderBy("rank").collect()]
    assert got == [(1, 9, 7), (2, 3, 2), (3, 5, 2)]


def test_health_stale_positions_and_forecast(spark):
    df = readings(spark, [
        reading(1, t(6, 0), sensor=1, batt=100.0, x=1.0, y=1.0),
        reading(2, t(7, 0), sensor=1, batt=90.0, status="warning", x=2.0, y=2.0),
        reading(3, t(7, 0), sensor=1, batt=None, x=None, y=2.0),
        reading(4, None, sensor=2, batt=3.0),
        reading(5, t(7, 55), sensor=3, batt=4.0, status="malfunction"),
    ])
    health = {r.sensor_id: r for r in fleet.sensor_health(df).collect()}
    assert health[1].readings == 3 and health[1].warnings == 1 and health[1].last_battery is None
    assert health[2].last_seen is None and health[2].last_status is None
    stale = {r.sensor_id for r in fleet.stale_sensors(df, t(7, 50)).collect()}
    assert stale == {1, 2}
    low = [(r.sensor_id, r.id) for r in fleet.low_battery_now(df).collect()]
    assert low == [(3, 5)]
    pos = {r.sensor_id: (r.positions, r.last_x, r.last_y) for r in fleet.sensor_positions(df).collect()}
    assert pos[1] == (2, 2.0, 2.0) and pos[2] == (1, None, None) and pos[3] == (1, 1.0, 2.0)
    fc = {r.sensor_id: r for r in fleet.depletion_forecast(df, t(0, 0)).collect()}
    assert set(fc) == {1}
    assert abs(fc[1].slope_per_hour + 10.0) < 1e-9 and abs(fc[1].intercept - 160.0) < 1e-9
    assert abs(fc[1].low_at_hours - 15.5) < 1e-9


def test_silence_gaps_cross_buckets_only_when_longer_than_threshold(spark):
    df = readings(spark, [
        reading(1, t(6, 0, 0), sensor=1), reading(2, t(6, 4, 59), sensor=1),   # 4:59 apart, same bucket
        reading(3, t(6, 10, 0), sensor=1),                                      # 5:01 later, next bucket
        reading(4, t(6, 15, 0), sensor=1),                                      # exactly 5:00, not longer
        reading(5, t(6, 15, 0), sensor=1),                                      # repeated reading
        reading(6, t(6, 40, 0), sensor=1),                                      # 25 minutes, empty buckets between
        reading(7, t(6, 0), sensor=None), reading(8, t(7, 0), sensor=None),     # NULL sensor ignored
        reading(9, None, sensor=2), reading(10, t(6, 1), sensor=2),
    ])
    got = sorted((r.sensor_id, norm(r.silent_from)[1], norm(r.silent_until)[1], round(r.silent_minutes, 4))
                 for r in fleet.silence_gaps(df, 5).collect())
    assert got == [(1, norm(t(6, 4, 59))[1], norm(t(6, 10))[1], round(5 + 1 / 60, 4)),
                   (1, norm(t(6, 15))[1], norm(t(6, 40))[1], 25.0)]


def test_status_transitions_inside_and_across_buckets(spark):
    df = readings(spark, [
        reading(1, t(6, 0, 0, 100), sensor=1, status="normal"),
        reading(3, t(6, 0, 0, 100), sensor=1, status="warning"),      # same time, greater id comes after
        reading(2, t(6, 0, 0, 900), sensor=1, status="warning"),
        reading(4, t(6, 0, 5), sensor=1, status="normal"),            # change across a bucket boundary
        reading(5, t(6, 0, 9), sensor=1, status="normal"),            # no change
        reading(6, t(6, 1, 0), sensor=1, status="malfunction"),
        reading(7, None, sensor=1, status="warning"),                 # no time: not in the sequence
        reading(8, t(6, 0), sensor=None, status="warning"),
    ])
    got = {(r.sensor_id, r.from_status, r.to_status): r.transitions for r in fleet.status_transitions(df).collect()}
    assert got == {(1, "normal", "warning"): 1, (1, "warning", "normal"): 1, (1, "normal", "malfunction"): 1}
