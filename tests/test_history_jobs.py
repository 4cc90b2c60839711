"""Jobs over stored readings against plain versions. All readings are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from datetime import timedelta

import pytest

from envpulse.operators import asof, battery, coverage, daily, sketches
from envpulse.plans import history
from envpulse.plans.params import REPORT
from envpulse.schemas import HISTORY_SCHEMA, MEASURES
from envpulse.sources.tables import read_readings
from tests.compare import norm_rows, sorted_rows
from tests.frames import reading, readings, t, windows


def past(id, at, sensor=7, temp=20.0, co2=400.0, level=80.0, status="normal", x=1.0, y=2.0, stored=None):
    return (id, stored or at, at, sensor, temp, co2, level, status, x, y)


def test_readings_find_the_last_window_across_gaps_and_ends_within_a_minute(spark):
    rng = random.Random(2)
    nan = float("nan")
    ends = [(t(6, 0), s, rng.choice([None, nan, 1.0, 2.0, 5.0]), 3.0) for s in (1, 2, None)]
    ends += [(t(6, 0) + timedelta(seconds=rng.randrange(0, 5400, 15)), rng.randrange(3), rng.choice([None, nan, 4.0, 6.0]), rng.random())
             for _ in range(80)]
    stored = [(end - timedelta(minutes=1), end, sensor, temp, None, co2, None, 0, 0) for end, sensor, temp, co2 in ends]
    rows = [reading(n, t(5, 50) + timedelta(seconds=rng.randrange(0, 9000, 15)), rng.randrange(4)) for n in range(300)]
    rows += [reading(900, None), reading(901, t(7, 0), None)]
    expected = []
    for row in rows[:300]:
        known = [end for end in ends if end[1] == row[2] and end[0] <= row[1]]
        last = max((end[0] for end in known), default=None)
        best = lambda at: max((end[at] for end in known if end[0] == last and end[at] is not None and not math.isnan(end[at])), default=None)
        expected.append((row[0], row[2], row[1], row[4], row[7], last, best(2), best(3)))
    found = asof.with_last_window(readings(spark, rows), spark.createDataFrame(stored, windows(spark, []).schema))
    assert sorted_rows(found.collect()) == sorted_rows(expected)


def expected_changes(levels):
    found = []
    for at in range(3, len(levels)):
        before = max(level for _, level in levels[at - 3:at])
        high = [level - before >= 10 for _, level in levels[at:at + 4]]
        if high[0] and sum(high[1:]) >= 2:
            found.append((7, 1.0, 2.0, levels[at][0], before, levels[at][1]))
    return found


def test_battery_changes_equal_scanning_each_device_whatever_the_days(spark):
    rng = random.Random(6)
    for most in (3, 30, 2000):
        at, level, levels = t(0, 0), 90.0, []
        for _ in range(250):
            at += timedelta(minutes=rng.randrange(1, most))
            level = level - rng.randrange(0, 4) if rng.random() > 0.06 else 95.0
            levels.append((at, rng.choice([level, level, level, level + 12, 0.0])))
        rows = [past(n, at, level=level) for n, (at, level) in enumerate(levels)]
        rows += [past(900 + n, row[2], level=row[6] - n) for n, row in enumerate(rows[:50])]
        rows += [past(1000, None), past(1001, t(1, 0), None), past(1002, t(1, 0), level=float("nan")), past(1003, t(1, 0), x=None)]
        rng.shuffle(rows)
        expected = expected_changes(levels)
        assert sorted_rows(battery.battery_changes(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()) == sorted_rows(expected)
        assert expected


@pytest.mark.parametrize("leaf", [1, 4, 1000])
def test_the_nearest_reporting_device_equals_comparing_all(spark, monkeypatch, leaf):
    monkeypatch.setattr(coverage, "LEAF", leaf)
    rng = random.Random(leaf)
    # A crowded corner, a far one, and positions in rows that give equal distances.
    spot = lambda: rng.choice([(rng.random(), rng.random()), (90 + rng.random(), 95.0), (float(rng.randrange(8)), float(rng.randrange(8)))])
    rows = [reading(n, rng.choice([t(6, 0), t(7, 55)]), rng.randrange(50), x=x, y=y) for n in range(300) for x, y in [spot()]]
    last = {}
    for row in rows:
        device = (row[2], row[10], row[11])
        last[device] = max(row[1], last.get(device, row[1]))
    live = [device for device, at in last.items() if at >= t(7, 50)]
    expected = []
    for device, at in last.items():
        if at < t(7, 50):
            distance = lambda other: math.sqrt((device[1] - other[1]) ** 2 + (device[2] - other[2]) ** 2)
            near = min(live, key=lambda other: (distance(other), other))
            expected.append((*device, at, *near, distance(near)))
    found = coverage.silent_device_cover(readings(spark, rows), t(7, 50))
    assert sorted_rows(found.collect()) == sorted_rows(expected)


def test_no_device_reporting_leaves_the_nearest_one_open(spark):
    rows = [reading(1, t(6, 0)), reading(2, t(6, 5)), reading(3, None), reading(4, t(7, 59), x=float("inf"))]
    assert norm_rows(coverage.silent_device_cover(readings(spark, rows), t(7, 50)).collect()) == norm_rows(
        [(1, 1.0, 2.0, t(6, 5), None, None, None, None)])
    assert coverage.silent_device_cover(readings(spark, rows[:1]), t(5, 0)).count() == 0
    assert coverage.silent_device_cover(readings(spark, []), t(5, 0)).count() == 0


def test_quantiles_of_every_lookback_keep_their_rank(spark, sf001):
    stored = [row for row in read_readings(spark, sf001).collect() if row.timestamp is not None]
    found = {(row.lookback_minutes, row.metric): row for row in history.lookback_quantiles(spark, sf001).collect()}
    assert len(found) == 60 * len(MEASURES)
    for minutes in (1, 2, 17, 60):
        cutoff = (REPORT.as_of - timedelta(minutes=minutes)).timestamp()
        recent = [row for row in stored if row.timestamp.timestamp() >= cutoff]
        for metric in MEASURES:
            values = sorted(row[metric] for row in recent if row[metric] is not None and math.isfinite(row[metric]))
            row = found[minutes, metric]
            assert row.readings == len(values)
            for name, share in sketches.QUANTILES.items():
                wanted, allowed = math.ceil(share * len(values)), max(0.01 * len(values), 1)
                first, last = (sum(value < row[name] for value in values) + 1, sum(value <= row[name] for value in values))
                assert first - allowed <= wanted <= last + allowed, (minutes, metric, name)


def test_summaries_do_not_grow_with_their_readings(spark):
    from pyspark.sql import functions as F
    size = lambda rows: sketches.minute_sketches(
        spark.range(rows).select(F.lit(t(7, 0)).alias("timestamp"), *[F.rand(1).alias(m) for m in MEASURES])
    ).agg(F.max(F.length("sketch"))).first()[0]
    assert size(400_000) < 1.3 * size(40_000) < 40_000
    with pytest.raises(ValueError):
        sketches.lookback_quantiles(spark.range(0), t(7, 0, 30))


def files_by_date(root):
    return {date: sorted(os.listdir(root / "summary" / date)) for date in os.listdir(root / "summary") if "=" in date}


def test_only_dates_with_new_rows_are_written_again(spark, tmp_path):
    day = lambda number: t(12, 0) + timedelta(days=number)
    first = [past(n, day(n % 4), stored=day(5), temp=float(n)) for n in range(12)] + [past(20, None, stored=day(5))]
    late = [past(30, day(1), stored=day(6), status="warning"), past(31, day(5), stored=day(6)), past(32, None, stored=day(6))]
    table = spark.createDataFrame(first + late, HISTORY_SCHEMA)
    assert daily.refresh_summary(table, str(tmp_path), day(6)) == 4
    before = files_by_date(tmp_path)
    assert daily.refresh_summary(table, str(tmp_path)) == 2
    after = files_by_date(tmp_path)
    assert {date for date in after if after[date] != before.get(date)} == {"event_date=2026-03-03", "event_date=2026-03-07"}
    assert daily.refresh_summary(table, str(tmp_path)) == 0 and files_by_date(tmp_path) == after
    found = daily.read_summary(spark, str(tmp_path))
    assert sorted(row.run for row in found.collect()) == [1, 1, 1, 2, 2]
    assert sorted_rows(found.drop("run").collect()) == sorted_rows(daily.summarize_days(table).collect())
