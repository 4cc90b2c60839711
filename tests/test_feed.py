"""Feed jobs against the brute-force Python decoder, over whole broker extracts."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from envpulse.plans import feed
from envpulse.streaming import replay
from tests import python_decoder as ref
from tests.compare import norm, sorted_rows
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros(dt: datetime) -> int:
    d = dt - EPOCH
    return d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds


def folder(scale: str) -> str:
    path = os.path.join(data_root(), scale)
    if not os.path.exists(os.path.join(path, "sensor_messages.parquet")):
        pytest.skip(f"no broker extract in {path}")
    return path


_CACHE: dict = {}


def records(scale: str) -> list[dict]:
    """The broker records of an extract, read with pyarrow, with their Python decoding."""
    if scale not in _CACHE:
        table = pq.read_table(os.path.join(folder(scale), "sensor_messages.parquet"))
        rows = table.to_pylist()
        for r in rows:
            r["decoded"] = ref.decode(r["value"])
        _CACHE[scale] = rows
    return _CACHE[scale]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_batch_matches_python_decoder(spark, scale):
    out = feed.ingest_readings_batch(spark, folder(scale))
    got = sorted_rows(out.drop("id").collect())
    want = sorted_rows([tuple(r["decoded"][f] for f in ref.FIELDS) for r in records(scale)])
    assert got == want
    ids = out.select("id").distinct().count()
    assert ids == len(records(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_window_stats_from_messages_matches_python(spark, scale):
    out = feed.window_stats_from_messages(spark, folder(scale)).collect()
    got = {(norm(r.window_start)[1], r.sensor_id): tuple(norm(v) for v in r[3:]) for r in out}
    want = {k: tuple(norm(v) for v in vals) for k, vals in ref.window_rows([r["decoded"] for r in records(scale)]).items()}
    assert got == want
    assert all(norm(r.window_end)[1] - norm(r.window_start)[1] == 60_000_000 for r in out)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_python(spark, scale):
    got = sorted_rows(feed.quarantine_bad_messages(spark, folder(scale)).collect())
    want = []
    for r in records(scale):
        reason = ref.quarantine_reason(r["value"])
        if reason:
            text = r["value"].decode("utf-8") if r["value"] is not None else None
            want.append((r["partition"], r["offset"], reason, text))
    assert got == sorted_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_quality_report_matches_python(spark, scale):
    got = {r.issue: r.records for r in feed.decode_quality_report(spark, folder(scale)).collect()}
    want = defaultdict(int)
    for r in records(scale):
        for issue in ref.issues(r["value"]):
            want[issue] += 1
    assert len(got) == 10
    assert got == {k: want.get(k, 0) for k in got}


@pytest.mark.parametrize("scale", SCALES)
def test_late_message_audit_matches_python(spark, scale):
    got = sorted_rows(feed.late_message_audit(spark, folder(scale)).collect())
    rows = sorted(records(scale), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    newest = None
    want = []
    for r in rows:
        et = r["decoded"]["timestamp"]
        if newest is not None and et is not None:
            wm = micros(newest) - 120_000_000
            if micros(et) <= wm:
                wm_dt = datetime.fromtimestamp(wm // 1_000_000, timezone.utc).replace(microsecond=wm % 1_000_000)
                want.append((r["partition"], r["offset"], r["decoded"]["sensor_id"], et, r["timestamp"], wm_dt,
                             (wm - micros(et)) / 1e6))
        if et is not None and (newest is None or et > newest):
            newest = et
    assert got == sorted_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_fast_clock_sensors_matches_python(spark, scale):
    got = sorted_rows(feed.fast_clock_sensors(spark, folder(scale)).collect())
    per = defaultdict(list)
    for r in records(scale):
        d = r["decoded"]
        if d["sensor_id"] is not None and d["timestamp"] is not None:
            lead = (micros(d["timestamp"]) - micros(r["timestamp"])) / 1e6
            if lead > 60:
                per[d["sensor_id"]].append(lead)
    assert got == sorted_rows([(s, len(v), max(v)) for s, v in per.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_rate_matches_python(spark, scale):
    got = sorted_rows(feed.arrival_rate_per_minute(spark, folder(scale)).collect())
    per = defaultdict(lambda: [0, 0, 0])
    for r in records(scale):
        m = micros(r["timestamp"]) // 60_000_000 * 60
        per[m][0] += 1
        per[m][1] += len(r["value"]) if r["value"] is not None else 0
        per[m][2] += ref.as_object(r["value"]) is None
    want = [(datetime.fromtimestamp(m, timezone.utc), *v) for m, v in per.items()]
    assert got == sorted_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_delay_quantiles_within_rank_error(spark, scale):
    out = {r.sensor_id: r for r in feed.arrival_delay_quantiles(spark, folder(scale)).collect()}
    per = defaultdict(list)
    for r in records(scale):
        d = r["decoded"]
        if d["sensor_id"] is not None and d["timestamp"] is not None:
            per[d["sensor_id"]].append((micros(r["timestamp"]) - micros(d["timestamp"])) / 1e6)
    assert set(out) == set(per)
    for sid, delays in per.items():
        delays.sort()
        n = len(delays)
        row = out[sid]
        assert row.records == n
        for q, v in ((0.5, row.p50_delay_s), (0.95, row.p95_delay_s), (0.99, row.p99_delay_s)):
            exact = max(1, math.ceil(q * n))
            lo = delays[max(0, math.floor(exact - 0.01 * n) - 1)]
            hi = delays[min(n - 1, math.ceil(exact + 0.01 * n) - 1)]
            assert lo - 1e-9 <= v <= hi + 1e-9, (sid, q, v, lo, hi)


@pytest.mark.parametrize("scale", SCALES)
def test_alert_stream_matches_python(spark, scale):
    got = sorted_rows(replay.alert_stream(spark, folder(scale)).collect())
    want = [(r["partition"], r["offset"], d["sensor_id"], d["timestamp"], d["status"], d["temperature"],
             d["co2_level"], d["battery_level"])
            for r in records(scale) for d in [r["decoded"]] if d["status"] in ("warning", "malfunction")]
    assert got == sorted_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_reading_stream_matches_python(spark, scale):
    got = sorted_rows(replay.latest_reading_stream(spark, folder(scale)).collect())
    best = {}
    for r in records(scale):
        d = r["decoded"]
        if d["sensor_id"] is None or d["timestamp"] is None:
            continue
        key = (d["timestamp"], r["timestamp"], r["partition"], r["offset"])
        if d["sensor_id"] not in best or key > best[d["sensor_id"]][0]:
            best[d["sensor_id"]] = (key, d)
    want = [(s, d["timestamp"], d["status"], d["temperature"], d["humidity"], d["co2_level"], d["battery_level"])
            for s, (_, d) in best.items()]
    assert got == sorted_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_warning_totals_stream_matches_python(spark, scale):
    got = sorted_rows(replay.warning_totals_stream(spark, folder(scale)).collect())
    per = defaultdict(lambda: [0, 0, 0])
    for r in records(scale):
        d = r["decoded"]
        per[d["sensor_id"]][0] += 1
        per[d["sensor_id"]][1] += d["status"] == "warning"
        per[d["sensor_id"]][2] += d["status"] == "malfunction"
    assert got == sorted_rows([(s, *v) for s, v in per.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_stream_equals_batch(spark, scale):
    stream = replay.ingest_readings_stream(spark, folder(scale))
    batch = feed.ingest_readings_batch(spark, folder(scale))
    assert sorted_rows(stream.collect()) == sorted_rows(batch.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_window_stream_emits_closed_windows_once(spark, scale):
    got = replay.window_stats_stream(spark, folder(scale)).collect()
    decoded = [r["decoded"] for r in records(scale)]
    newest = max(micros(d["timestamp"]) for d in decoded if d["timestamp"] is not None)
    want = {k: tuple(norm(v) for v in vals) for k, vals in ref.window_rows(decoded).items()
            if k[0] + 60_000_000 <= newest - 120_000_000}
    keys = [(norm(r.window_start)[1], r.sensor_id) for r in got]
    assert len(keys) == len(set(keys))
    assert {(norm(r.window_start)[1], r.sensor_id): tuple(norm(v) for v in r[3:]) for r in got} == want


def test_jobs_accept_file_uri_folders(spark):
    data = "file:" + folder("sf0.01")
    assert feed.ingest_readings_batch(spark, data).count() == len(records("sf0.01"))
    assert replay.alert_stream(spark, data).count() == sum(
        r["decoded"]["status"] in ("warning", "malfunction") for r in records("sf0.01"))
