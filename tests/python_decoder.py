"""A plain-Python decoder of broker payloads, written from the wire-format rules.

It serves as a brute-force second implementation for the Spark decoding:
one record at a time, with Python's ``json`` module.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

FIELDS = ["timestamp", "sensor_id", "device_type", "temperature", "humidity", "pressure", "co2_level",
          "battery_level", "status", "location_x", "location_y"]
MEASURES = ["temperature", "humidity", "pressure", "co2_level", "battery_level"]
NUMBERS = MEASURES + ["location_x", "location_y"]
TS_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def as_object(payload: bytes | None):
    """The payload as a dict when it is exactly one JSON object, else None."""
    if payload is None:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def parse_time(v):
    if not isinstance(v, str):
        return None
    m = TS_RE.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                        int((frac or "0").ljust(6, "0")), tzinfo=timezone.utc)
    except ValueError:
        return None


def as_int(v):
    if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
        return v
    return None


def as_double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in SPECIAL:
        return SPECIAL[v]
    return None


def as_text(v):
    return v if isinstance(v, str) else None


def normalize_status(v):
    return v if v in ("normal", "warning", "malfunction") else "normal"


def decode(payload: bytes | None) -> dict:
    """The eleven reading fields of one payload, status normalised."""
    obj = as_object(payload) or {}
    out = {
        "timestamp": parse_time(obj.get("timestamp")),
        "sensor_id": as_int(obj.get("sensor_id")),
        "device_type": as_text(obj.get("device_type")),
        "status": normalize_status(as_text(obj.get("status"))),
    }
    for f in NUMBERS:
        out[f] = as_double(obj.get(f))
    return {f: out[f] for f in FIELDS}


def quarantine_reason(payload: bytes | None):
    obj = as_object(payload)
    if obj is None:
        return "not_json_object"
    if obj.get("timestamp") is None:
        return "missing_timestamp"
    if parse_time(obj.get("timestamp")) is None:
        return "bad_timestamp"
    if as_int(obj.get("sensor_id")) is None:
        return "missing_sensor_id"
    return None


def issues(payload: bytes | None) -> set[str]:
    """Decode-quality issues of one record."""
    found = {"records"}
    obj = as_object(payload)
    if obj is None:
        return found | {"not_json_object"}
    d = decode(payload)
    if obj.get("timestamp") is None:
        found.add("timestamp_missing")
    elif d["timestamp"] is None:
        found.add("timestamp_unparsed")
    if d["sensor_id"] is None:
        found.add("sensor_id_missing")
    if obj.get("status") not in ("normal", "warning", "malfunction"):
        found.add("status_replaced")
    if any(d[m] is None for m in MEASURES):
        found.add("measure_missing")
    if any(d[m] is not None and not math.isfinite(d[m]) for m in MEASURES):
        found.add("measure_not_finite")
    if any(k not in FIELDS for k in obj):
        found.add("unknown_keys")
    if d["device_type"] is not None and len(d["device_type"]) > 50:
        found.add("device_type_too_long")
    return found


def mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return math.nan
    return math.fsum(vals) / len(vals)


def window_rows(readings: list[dict], minutes: int = 1) -> dict:
    """(window_start, sensor_id) -> window statistics of decoded readings."""
    groups: dict = {}
    size = minutes * 60_000_000
    for r in readings:
        ts = r["timestamp"]
        if ts is None:
            continue
        micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        start = micros - micros % size
        groups.setdefault((start, r["sensor_id"]), []).append(r)
    out = {}
    for (start, sid), rows in groups.items():
        out[(start, sid)] = (
            mean([r["temperature"] for r in rows]), mean([r["humidity"] for r in rows]),
            mean([r["co2_level"] for r in rows]), mean([r["battery_level"] for r in rows]),
            sum(r["status"] == "warning" for r in rows), sum(r["status"] == "malfunction" for r in rows),
        )
    return out
