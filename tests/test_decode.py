"""Payload decoding edge cases. All payloads here are made up for the tests."""

from __future__ import annotations

import math

from envpulse.operators import audit, ingest
from tests.compare import norm
from tests.frames import messages, t

GOOD = ('{"timestamp": "2026-03-02T06:00:01.123456", "sensor_id": 3, "device_type": "environment_sensor", '
        '"temperature": 20.5, "humidity": 54.25, "pressure": 1013.125, "co2_level": 452.0, '
        '"battery_level": 99.5, "status": "warning", "location_x": 11.0, "location_y": 83.0}')


def decode(spark, payloads):
    return ingest.decode_records(messages(spark, payloads)).collect()


def test_good_payload(spark):
    (r,) = decode(spark, [GOOD])
    assert norm(r.timestamp) == norm(t(6, 0, 1, 123456))
    assert (r.sensor_id, r.device_type, r.temperature, r.status) == (3, "environment_sensor", 20.5, "warning")
    assert (r.location_x, r.location_y) == (11.0, 83.0)


def test_event_time_forms(spark):
    forms = {
        "2026-03-02T06:00:01.123456": True, "2026-03-02T06:00:01.5": True, "2026-03-02T06:00:01": True,
        "2026-03-02T06:00:01.123": True, "2026-03-02T06:00:01Z": False, "2026-03-02T06:00:01+00:00": False,
        "2026-03-02 06:00:01": False, "2026-03-02T06:00:01.1234567": False, "2026-02-30T06:00:01": False,
        "2026-03-02T24:00:00": False, "junk": False, "": False, "02/03/2026 06:00:01": False,
    }
    payloads = ['{"timestamp": "%s", "sensor_id": 1}' % f for f in forms]
    rows = decode(spark, payloads)
    for (form, ok), r in zip(forms.items(), rows):
        assert (r.timestamp is not None) == ok, form


def test_fraction_is_exact(spark):
    from envpulse.functions.decode import parse_event_time
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2026-03-02T06:00:01.5",), ("2026-03-02T06:00:01.000007",)], "s string")
    micros = [r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("s")))).collect()]
    base = 1772431201000000
    assert micros == [base + 500000, base + 7]


def test_not_an_object_gives_all_null_and_normal(spark):
    bad = ['{"timestamp": "2026-03-02T06:00:01", "sensor_id": 5, "dev', "plain text", "[]",
           '[{"sensor_id": 7}]', "42", "null", "", "{'sensor_id': 8}", None, '{"sensor_id": 5} junk',
           '{"sensor_id": 5},']
    for r in decode(spark, bad):
        d = r.asDict()
        assert d.pop("status") == "normal"
        assert all(v is None for v in d.values())


def test_wrong_types(spark):
    (a, b, c, d, e) = decode(spark, [
        '{"sensor_id": "1", "temperature": 100}',
        '{"sensor_id": 1.5, "humidity": "12.5"}',
        '{"sensor_id": 12.0, "pressure": "NaN", "co2_level": NaN, "battery_level": -Infinity}',
        '{"sensor_id": 7, "temperature": "+INF", "humidity": "Infinity", "device_type": 123}',
        '{"sensor_id": 99999999999, "device_type": "123", "status": true}',
    ])
    assert a.sensor_id is None and a.temperature == 100.0
    assert b.sensor_id is None and b.humidity is None
    assert c.sensor_id is None and math.isnan(c.pressure) and math.isnan(c.co2_level)
    assert c.battery_level == -math.inf
    assert d.sensor_id == 7 and d.temperature is None and d.humidity == math.inf and d.device_type is None
    assert e.sensor_id is None and e.device_type == "123" and e.status == "normal"


def test_keys_are_case_sensitive_and_unknown_keys_ignored(spark):
    (r,) = decode(spark, ['{"Temperature": 3.0, "sensor_id": 7, "extra": {"a": [1, 2]}}'])
    assert r.temperature is None and r.sensor_id == 7


def test_status_normalisation(spark):
    statuses = ["normal", "warning", "malfunction", "Warning", " warning", "malfunction\n", "unknown", ""]
    payloads = ['{"status": "%s"}' % s.replace("\n", "\\n") for s in statuses] + ['{"status": null}', "{}"]
    got = [r.status for r in decode(spark, payloads)]
    assert got == ["normal", "warning", "malfunction"] + ["normal"] * 7


def test_record_ids_are_unique_and_stable(spark):
    msgs = messages(spark, [GOOD] * 5, start_offset=10)
    first = [r.id for r in ingest.ingest_readings(msgs).collect()]
    again = [r.id for r in ingest.ingest_readings(msgs).collect()]
    assert len(set(first)) == 5 and sorted(first) == sorted(again)


def test_quarantine_reasons(spark):
    payloads = [GOOD, "garbage", '{"sensor_id": 1}', '{"timestamp": null, "sensor_id": 1}',
                '{"timestamp": "2026-03-02T06:00:01Z", "sensor_id": 1}',
                '{"timestamp": "2026-03-02T06:00:01", "sensor_id": "1"}',
                '{"timestamp": "2026-03-02T06:00:01", "temperature": NaN}']
    bad, clean = audit.split_quarantine(messages(spark, payloads))
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {1: "not_json_object", 2: "missing_timestamp", 3: "missing_timestamp",
                       4: "bad_timestamp", 5: "missing_sensor_id", 6: "missing_sensor_id"}
    assert [r.offset for r in clean.collect()] == [0]


def test_quality_report_has_ten_rows_even_when_empty(spark):
    empty = messages(spark, [GOOD]).limit(0)
    rows = audit.decode_quality_report(empty).collect()
    assert len(rows) == 10 and all(r.records == 0 for r in rows)


def test_ingest_with_quarantine_single_pass(spark, tmp_path):
    from envpulse.plans import feed
    from tests.conftest import sf_dir

    out = str(tmp_path / "ingest")
    data = sf_dir("sf0.01")
    feed.ingest_with_quarantine(spark, data, out)
    bad = feed.quarantine_bad_messages(spark, data)
    assert sorted(feed.read_quarantined(spark, out).collect()) == sorted(bad.collect())
    accepted = feed.read_accepted(spark, out)
    assert accepted.count() + bad.count() == 8000
    assert accepted.where("timestamp is null or sensor_id is null").count() == 0


def test_jdbc_appender_is_a_batch_function():
    from envpulse.sources.jdbc import batch_appender

    write = batch_appender("jdbc:postgresql://db/telemetry", "sensor_data", {"user": "u"})
    assert callable(write)


def test_kafka_options():
    from envpulse.sources.broker import kafka_options

    opts = kafka_options("broker:9092", "readings", "earliest", max_offsets_per_trigger=50000,
                         **{"kafka.security.protocol": "SSL"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "readings", "startingOffsets": "earliest",
                    "failOnDataLoss": "true", "maxOffsetsPerTrigger": "50000", "kafka.security.protocol": "SSL"}


def test_quality_report_counts_the_stored_decoding(spark):
    # Made-up payloads: a quoted "+INF" is not a wire-format number, and a numeric device type is no text.
    long_number = "1" * 60
    payloads = [
        '{"timestamp": "2026-03-02T06:00:01", "sensor_id": 1, "temperature": "+INF", "humidity": 1, '
        '"pressure": 1, "co2_level": 1, "battery_level": 1, "status": "normal", "device_type": %s}' % long_number,
        '{"timestamp": "2026-03-02T06:00:01", "sensor_id": 1, "temperature": -Infinity, "humidity": 1, '
        '"pressure": 1, "co2_level": 1, "battery_level": 1, "status": "normal", "device_type": "%s"}' % ("x" * 51),
    ]
    got = {r.issue: r.records for r in audit.decode_quality_report(messages(spark, payloads)).collect()}
    assert got["measure_missing"] == 1 and got["measure_not_finite"] == 1 and got["device_type_too_long"] == 1
    assert got["not_json_object"] == 0 and got["unknown_keys"] == 0
