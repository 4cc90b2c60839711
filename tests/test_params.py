"""Lookback cutoffs and snapshots."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from envpulse.functions.timeutil import lookback_cutoff
from envpulse.plans.params import REPORT, Snapshot


def test_cutoff_is_cut_to_the_whole_second_in_utc():
    as_of = datetime(2026, 3, 2, 10, 0, 30, 999999, tzinfo=timezone(timedelta(hours=2)))
    assert lookback_cutoff(as_of, 10) == datetime(2026, 3, 2, 7, 50, 30, tzinfo=timezone.utc)
    assert lookback_cutoff("2026-03-02T08:00:00Z", 1) == datetime(2026, 3, 2, 7, 59, tzinfo=timezone.utc)
    assert lookback_cutoff("2026-03-02 08:00:00", 60) == datetime(2026, 3, 2, 7, 0, tzinfo=timezone.utc)


@pytest.mark.parametrize("minutes", [0, 61, -5])
def test_lookback_outside_one_to_sixty_minutes_is_refused(minutes):
    with pytest.raises(ValueError):
        lookback_cutoff("2026-03-02T08:00:00Z", minutes)


def test_report_snapshot():
    assert REPORT.cutoff == datetime(2026, 3, 2, 7, 50, tzinfo=timezone.utc)
    assert REPORT.day_start == datetime(2026, 3, 2, tzinfo=timezone.utc)
    assert REPORT.for_sensor(None).sensor_id is None
    live = Snapshot.now(5)
    assert abs((datetime.now(timezone.utc) - live.as_of).total_seconds()) < 60 and live.lookback_minutes == 5
