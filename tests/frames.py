"""Small hand-built frames for edge-case tests. All rows and payloads are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from envpulse.schemas import MESSAGE_SCHEMA, READING_SCHEMA, WINDOW_SCHEMA


def t(hh: int, mm: int, ss: int = 0, us: int = 0) -> datetime:
    """An instant on 2026-03-02, UTC."""
    return datetime(2026, 3, 2, hh, mm, ss, us, tzinfo=timezone.utc)


def reading(id, ts, sensor=1, temp=20.0, hum=50.0, pres=1013.0, co2=450.0, batt=80.0, status="normal",
            device="environment_sensor", x=1.0, y=2.0):
    return (id, ts, sensor, device, temp, hum, pres, co2, batt, status, x, y)


def readings(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def window(start, sensor=1, temp=20.0, hum=50.0, co2=450.0, batt=80.0, warn=0, mal=0):
    from datetime import timedelta
    return (start, start + timedelta(minutes=1), sensor, temp, hum, co2, batt, warn, mal)


def windows(spark, rows):
    return spark.createDataFrame(rows, WINDOW_SCHEMA)


def messages(spark, payloads, start_offset=0, arrival=None):
    """Broker records carrying the given payload texts (None for a NULL payload)."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else bytearray(p.encode("utf-8"))
        rows.append((None, value, "readings", 0, start_offset + i, arrival or t(7, 0), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
