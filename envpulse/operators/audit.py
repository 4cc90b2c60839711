"""Audits of the raw broker feed: bad payloads, retries, lateness and clock drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.functions.decode import (
    decoded_field,
    decoded_fields,
    json_type,
    normalize_status,
    parse_event_time,
    parse_payload,
    payload_object,
    payload_text,
    payload_values,
)
from envpulse.functions.numeric import not_finite
from envpulse.functions.timeutil import seconds_between, utc_date
from envpulse.operators.ingest import one_parse, record_id
from envpulse.operators.ordered import max_before
from envpulse.schemas import DEVICE_TYPE_MAX_CHARS, MEASURES, VALID_STATUSES, WIRE_FIELDS

# Quarantine reasons, first match wins.
QUARANTINE_REASONS = ("not_json_object", "missing_timestamp", "bad_timestamp", "missing_sensor_id")

# Issues counted by the decode quality report, in report order.
QUALITY_ISSUES = (
    "records",
    "not_json_object",
    "timestamp_missing",
    "timestamp_unparsed",
    "sensor_id_missing",
    "status_replaced",
    "measure_missing",
    "measure_not_finite",
    "unknown_keys",
    "device_type_too_long",
)


def inspect_payloads(messages: DataFrame, *broker_columns: str | Column, with_keys: bool = False) -> DataFrame:
    """Per record: payload text, the decoded struct, whether it is one JSON object and, on request, its keys.

    ``keys`` (the top-level key list, NULL unless one JSON object) needs a
    second parse of every payload, so it is only computed when asked for.
    """
    text = payload_text(F.col("value"))
    parsed = messages.select(*broker_columns, text.alias("text"), parse_payload(text).alias("data"))
    cols = [*[F.col(c) for c in parsed.columns],
            F.col("data").isNotNull().alias("is_object")]
    if with_keys:
        # json_object_keys only scans keys, but rejects bare NaN/Infinity tokens;
        # such objects fall back to a generic parse.
        keys = F.coalesce(F.json_object_keys(F.col("text")), F.map_keys(payload_object(F.col("text"))))
        cols.append(F.when(F.col("data").isNotNull(), keys).alias("keys"))
    return one_parse(parsed, cols)


def _is_object() -> Column:
    return F.col("is_object")


def _timestamp_present() -> Column:
    """The object carries a non-null timestamp: a JSON null or an absent key decode alike as NULL text."""
    return F.col("data.timestamp").isNotNull()


def quarantine_reason() -> Column:
    """Why a record cannot yield a usable reading (first match wins), or NULL when it can."""
    event_time = parse_event_time(F.col("data.timestamp"))
    return (
        F.when(~_is_object(), F.lit(QUARANTINE_REASONS[0]))
        .when(~_timestamp_present(), F.lit(QUARANTINE_REASONS[1]))
        .when(event_time.isNull(), F.lit(QUARANTINE_REASONS[2]))
        .when(F.col("data.sensor_id").isNull(), F.lit(QUARANTINE_REASONS[3]))
    )


def split_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean): records set aside with their reason, and the records to ingest.

    The quarantined side has partition, offset, reason and the payload text;
    the clean side keeps the broker layout unchanged.
    """
    inspected = inspect_payloads(messages, *messages.columns).withColumn("reason", quarantine_reason())
    bad = inspected.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("text").alias("value"))
    clean = inspected.where(F.col("reason").isNull()).select(*messages.columns)
    return bad, clean


def ingest_with_quarantine(messages: DataFrame, payload: str | None = None) -> DataFrame:
    """Decoded readings with their quarantine outcome, from one parse of each payload.

    Columns: the reading columns, the broker partition and offset, the
    quarantine reason (NULL when accepted), the payload text and ``outcome``
    (``accepted`` or ``quarantined``). ``payload`` names the column of raw payload
    bytes, which then comes along as ``payload``.
    """
    raw = [F.col(payload).alias("payload")] if payload else []
    inspected = inspect_payloads(messages, "partition", "offset", *raw)
    reason = quarantine_reason()
    fields = decoded_fields(F.col("data"), F.col("text"))
    out = inspected.select(record_id(F.col("partition"), F.col("offset")).alias("id"), *fields,
                           "partition", "offset", reason.alias("reason"), F.col("text").alias("value"),
                           *(["payload"] if payload else []))
    return (out.withColumn("status", normalize_status(F.col("status")))
            .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))))


def decode_quality_report(messages: DataFrame) -> DataFrame:
    """Exactly one row per issue with the number of records that have it (0 when none).

    A record counts under every issue it has; all but ``records`` and
    ``not_json_object`` only count JSON objects.
    """
    obj = _is_object()
    ts_present = _timestamp_present()
    # The same decoded values the ingest job stores (status before normalisation).
    d = {name: decoded_field(name, F.col("data"), F.col("text")) for name in WIRE_FIELDS}
    known = F.array(*[F.lit(f) for f in WIRE_FIELDS])
    conditions = {
        "records": F.lit(True),
        "not_json_object": ~obj,
        "timestamp_missing": obj & ~ts_present,
        "timestamp_unparsed": obj & ts_present & d["timestamp"].isNull(),
        "sensor_id_missing": obj & d["sensor_id"].isNull(),
        "status_replaced": obj & ~F.coalesce(d["status"].isin(*VALID_STATUSES), F.lit(False)),
        "measure_missing": obj & F.greatest(*[d[m].isNull() for m in MEASURES]),
        "measure_not_finite": obj & F.greatest(*[not_finite(d[m]) for m in MEASURES]),
        "unknown_keys": obj & F.exists(F.col("keys"), lambda k: ~F.array_contains(known, k)),
        "device_type_too_long": obj & F.coalesce(F.char_length(d["device_type"]) > DEVICE_TYPE_MAX_CHARS,
                                                 F.lit(False)),
    }
    counts = inspect_payloads(messages, with_keys=True).agg(*[F.count_if(c).alias(name) for name, c in conditions.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("issue"), F.col(name).alias("records")) for name in QUALITY_ISSUES])
    return counts.select(F.inline(rows))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads received more than once (compared byte for byte), with copies and first and last arrival.

    Copies are counted by the SHA-256 of their payload, which aggregates partially
    before the shuffle, and one record of each group is remembered by its place in
    the broker. Only those records' texts are fetched.
    """
    place = ["topic", "partition", "offset"]
    counted = messages.groupBy(F.sha2("value", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"),
        F.min(F.struct(*place)).alias("_place"))
    repeated = counted.where(F.col("copies") >= 2).select("_digest", "copies", "first_arrival", "last_arrival", "_place.*")
    # A record stored twice would bring its text twice.
    texts = messages.select(*place, "value").join(repeated, place).dropDuplicates(["_digest"])
    return texts.select(payload_text(F.col("value")).alias("value"), "copies", "first_arrival", "last_arrival")


def event_times(messages: DataFrame) -> DataFrame:
    """topic, partition, offset, arrival (broker time), decoded sensor_id, status and event_time per record."""
    text = payload_text(F.col("value"))
    parsed = messages.select("topic", "partition", "offset", F.col("timestamp").alias("arrival"),
                             parse_payload(text).alias("data"))
    return one_parse(parsed, [
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("arrival"),
        F.col("data.sensor_id").alias("sensor_id"),
        normalize_status(F.col("data.status")).alias("status"),
        parse_event_time(F.col("data.timestamp")).alias("event_time"),
    ])


def with_watermark(times: DataFrame, delay_seconds: int = 120, offset_block: int = 65_536) -> DataFrame:
    """Add ``watermark``, the event-time watermark that each record meets on arrival; NULL before any event time.

    ``times`` comes from ``event_times``. The watermark is the largest event
    time among records strictly earlier in arrival order (broker time,
    partition, offset, topic), minus the delay. Broker time has millisecond
    precision, so the order is (day, minute, millisecond, partition, offset
    block, offset) and the running maximum is computed level by level
    (``ordered.max_before``): even a burst of records in one millisecond of one
    partition is split into offset blocks of ``offset_block`` records.
    """
    arrival_ms = F.floor(F.unix_micros("arrival") / F.lit(1000))
    rows = times.select(
        "*", utc_date(F.col("arrival")).alias("_day"), F.floor(arrival_ms / F.lit(60_000)).alias("_minute"),
        arrival_ms.alias("_ms"), F.floor(F.col("offset") / F.lit(int(offset_block))).alias("_block"))
    seen = max_before(rows, "event_time", ["_day", "_minute", "_ms", "partition", "_block"],
                      ["arrival", "offset", "topic"], name="_newest_before")
    watermark = F.timestamp_micros(F.unix_micros("_newest_before") - F.lit(int(delay_seconds) * 1_000_000))
    return seen.select(*times.columns, watermark.alias("watermark"))


def late_records(messages: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Records that reach the broker behind the event-time watermark (``with_watermark``)."""
    late = with_watermark(event_times(messages), delay_seconds).where(
        F.col("event_time").isNotNull() & F.col("watermark").isNotNull() & (F.col("event_time") <= F.col("watermark")))
    return late.select("partition", "offset", "sensor_id", "event_time", "arrival", "watermark",
                       seconds_between(F.col("watermark"), F.col("event_time")).alias("behind_seconds"))


def lost_by_window(messages: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Per one-minute window and sensor with lost readings: how many it holds and how many came after it closed.

    A reading is lost when the watermark it meets has reached its window's end.
    A reading behind the watermark whose window is still open counts in full.
    """
    timed = with_watermark(event_times(messages).where(F.col("event_time").isNotNull()), delay_seconds)
    grouped = timed.select(F.window("event_time", "1 minute").alias("window"), "sensor_id", "status", "watermark")
    lost = F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    counts = grouped.withColumn("_lost", lost).groupBy("window", "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("_lost").alias("lost_readings"),
        F.count_if(F.col("_lost") & (F.col("status") == "warning")).alias("lost_warnings"),
        F.count_if(F.col("_lost") & (F.col("status") == "malfunction")).alias("lost_malfunctions"),
    )
    return counts.where("lost_readings > 0").select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "sensor_id",
        "readings", "lost_readings", "lost_warnings", "lost_malfunctions")


def field_profile(messages: DataFrame) -> DataFrame:
    """Every top-level payload key with its JSON types: records, first and last arrival, and whether it is decoded.

    Only records holding exactly one JSON object count. Keys are compared
    exactly; of a key repeated inside one object the last value counts.
    """
    text = payload_text(F.col("value"))
    parsed = messages.select("timestamp", payload_values(text).alias("values"), payload_object(text).alias("raw"))
    keys = F.map_keys("values")
    entries = F.arrays_zip(keys.alias("field"), F.map_values("values").alias("value"), F.map_values("raw").alias("raw"))
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["field"]))
    once = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last)
    fields = parsed.select("timestamp", F.inline(once)).select(
        "field", json_type(F.col("value"), F.col("raw")).alias("json_type"), "timestamp")
    return fields.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).select("field", "json_type", "records", F.col("field").isin(*WIRE_FIELDS).alias("in_schema"),
             "first_seen", "last_seen")


def fast_clock_sensors(messages: DataFrame, lead_seconds: float = 60.0) -> DataFrame:
    """Sensors with records stamped more than ``lead_seconds`` ahead of broker arrival."""
    t = event_times(messages).where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    lead = seconds_between(F.col("event_time"), F.col("arrival"))
    ahead = t.select("sensor_id", lead.alias("lead")).where(F.col("lead") > F.lit(float(lead_seconds)))
    return ahead.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("messages_ahead"),
                                          F.max("lead").alias("max_lead_seconds"))


def arrival_rate(messages: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Per broker-time bucket: records, payload bytes and records that are not one JSON object."""
    flagged = inspect_payloads(messages, "timestamp", "value")
    grouped = flagged.groupBy(F.window("timestamp", bucket).alias("w"))
    return grouped.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count_if(~F.col("is_object")).alias("undecodable"),
    ).select(F.col("w.start").alias("minute_start"), "records", "payload_bytes", "undecodable")


def arrival_delay_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor, record count and approximate 50/95/99th percentiles of arrival delay in seconds.

    Uses mergeable quantile sketches, so per-sensor memory is bounded by
    ``accuracy`` whatever the sensor's record count; rank error is at most
    records / accuracy.
    """
    t = event_times(messages).where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
    delay = seconds_between(F.col("arrival"), F.col("event_time"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (t.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("sensor_id", "records", F.col("_q")[0].alias("p50_delay_s"),
                    F.col("_q")[1].alias("p95_delay_s"), F.col("_q")[2].alias("p99_delay_s")))
