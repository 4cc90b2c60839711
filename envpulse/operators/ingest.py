"""From broker records to stored readings, and the reading table's row rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.functions.decode import decoded_fields, normalize_status, parse_payload, payload_text
from envpulse.schemas import (
    DEVICE_TYPE_MAX_CHARS,
    STATUS_MAX_CHARS,
    VALID_STATUSES,
    WIRE_FIELDS,
)

# Record ids pack the broker coordinates: partition in the high bits, offset in
# the low 40 bits. Ids are then deterministic (a recomputed or retried task
# gives the same ids) and unique for the records of one topic.
OFFSET_BITS = 40
MAX_PARTITION = (1 << (63 - OFFSET_BITS)) - 1


def record_id(partition: Column, offset: Column) -> Column:
    """A unique BIGINT per broker record of one topic, from its partition and offset."""
    packed = F.shiftleft(partition.cast("long"), OFFSET_BITS) + offset
    in_range = (offset >= 0) & (offset < F.lit(1 << OFFSET_BITS)) & (partition >= 0) & (partition <= MAX_PARTITION)
    return F.when(in_range, packed).otherwise(
        F.raise_error(F.lit("broker partition or offset out of the range record ids can pack")).cast("long")
    )


def decode_records(messages: DataFrame, *broker_columns: str | Column) -> DataFrame:
    """Decode each record's payload into the eleven reading columns, keeping the named broker columns.

    Status is normalised: only exactly normal, warning or malfunction survive,
    anything else (other case, padding, NULL, absent) becomes normal. Every
    record gives one row, undecodable ones included.
    """
    keep = [F.col(c) if isinstance(c, str) else c for c in broker_columns]
    text = payload_text(F.col("value"))
    parsed = messages.select(*keep, text.alias("_text"), parse_payload(text).alias("_data"))
    kept = [F.col(c) for c in parsed.columns if c not in ("_text", "_data")]
    fields = decoded_fields(F.col("_data"), F.col("_text"))
    return one_parse(parsed, kept + fields).withColumn("status", normalize_status(F.col("status")))


def one_parse(parsed: DataFrame, columns: list[Column]) -> DataFrame:
    """Project columns computed from a parsed payload so that the payload is parsed once.

    Catalyst pushes filters on projected columns below the projection by
    substituting their expressions, which would re-run ``from_json`` in the
    filter. Columns that come out of a generator (here a one-element
    ``inline``) cannot be substituted, so filters on decoded fields stay
    above the single parse.
    """
    return parsed.select(F.inline(F.array(F.struct(*columns))))


def ingest_readings(messages: DataFrame) -> DataFrame:
    """Typed, cleaned readings with the stored reading schema, one per broker record."""
    decoded = decode_records(messages, "partition", "offset")
    return decoded.select(record_id(F.col("partition"), F.col("offset")).alias("id"), *WIRE_FIELDS)


def flag_low_battery(readings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Opt-in rule: a battery level strictly below ``threshold`` marks the reading as a malfunction.

    Overrides warning and normal; NULL or NaN battery leaves the status as it
    is. Applying the rule twice changes nothing.
    """
    low = F.col("battery_level") < F.lit(float(threshold))
    status = F.when(low & ~F.isnan("battery_level"), F.lit("malfunction")).otherwise(F.col("status"))
    return readings.withColumn("status", status)


# Names of the stored table's column rules, in reporting order.
RULES = ("device_type_length", "status_domain", "status_length")


def _violations() -> Column:
    return F.array_compact(
        F.array(
            F.when(F.char_length("device_type") > DEVICE_TYPE_MAX_CHARS, F.lit(RULES[0])),
            F.when(~F.col("status").isin(*VALID_STATUSES), F.lit(RULES[1])),
            F.when(F.char_length("status") > STATUS_MAX_CHARS, F.lit(RULES[2])),
        )
    )


def constraint_violations(readings: DataFrame) -> DataFrame:
    """Readings that break a column rule, with the names of the broken rules.

    ``device_type_length``: more than 50 characters (code points, white space
    counts); ``status_domain``: not exactly normal, warning or malfunction;
    ``status_length``: more than 20 characters. NULL passes every rule.
    Rows that break nothing give no row.
    """
    return readings.select("id", _violations().alias("violations")).where(F.size("violations") > 0)


def enforce_constraints(readings: DataFrame) -> DataFrame:
    """Strict mode: the readings unchanged, but the job fails on any row that breaks a rule."""
    v = _violations()
    guard = F.when(
        F.size(v) > 0,
        F.raise_error(F.concat(F.lit("reading "), F.col("id").cast("string"), F.lit(" breaks "),
                               F.array_join(v, ", "))),
    )
    return readings.where(guard.isNull())
