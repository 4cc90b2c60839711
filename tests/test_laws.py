"""Laws the jobs promise, checked on whole extracts."""

from __future__ import annotations

import pytest

from envpulse.operators import dedupe, ingest, merge, windows
from envpulse.plans import dashboard, history
from envpulse.sources.tables import read_readings, read_windows
from tests.compare import sorted_rows
from tests.conftest import sf_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_dedupe_is_idempotent(spark, scale):
    data = sf_dir(scale)
    once = dedupe.dedupe_readings(read_readings(spark, data))
    assert sorted_rows(dedupe.dedupe_readings(once).collect()) == sorted_rows(once.collect())
    w_once = dedupe.dedupe_windows(read_windows(spark, data))
    assert sorted_rows(dedupe.dedupe_windows(w_once).collect()) == sorted_rows(w_once.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_twice_changes_nothing(spark, scale):
    data = sf_dir(scale)
    incoming = windows.window_stats(read_readings(spark, data))
    once = merge.upsert_windows(read_windows(spark, data), incoming)
    twice = merge.upsert_windows(once, incoming)
    assert sorted_rows(twice.collect()) == sorted_rows(once.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_low_battery_rule_is_idempotent(spark, scale):
    once = ingest.flag_low_battery(read_readings(spark, sf_dir(scale)))
    assert sorted_rows(ingest.flag_low_battery(once).collect()) == sorted_rows(once.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_shares_sum_to_one(spark, scale):
    for job in (dashboard.warning_share, dashboard.malfunction_share):
        shares = [r.share for r in job(spark, sf_dir(scale)).collect() if r.share is not None]
        assert not shares or abs(sum(shares) - 1.0) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_status_counts_add_up_when_statuses_are_valid(spark, scale):
    for r in history.sensor_status_totals(spark, sf_dir(scale)).collect():
        assert r.normal_count + r.warning_count + r.malfunction_count <= r.readings
    valid = read_readings(spark, sf_dir(scale)).where("status in ('normal', 'warning', 'malfunction')")
    from envpulse.operators import fleet
    for r in fleet.sensor_status_totals(valid).collect():
        assert r.normal_count + r.warning_count + r.malfunction_count == r.readings


@pytest.mark.parametrize("scale", SCALES)
def test_correlation_matrices_are_symmetric_with_unit_diagonal(spark, scale):
    for job in (dashboard.metric_correlation, history.reading_correlation):
        cells = {(r.metric_x, r.metric_y): r.corr for r in job(spark, sf_dir(scale)).collect()}
        assert len(cells) == 16
        for (x, y), c in cells.items():
            assert c == cells[(y, x)]
            if x == y:
                assert c in (1.0, None)
            elif c is not None:
                assert -1.0 <= c <= 1.0
