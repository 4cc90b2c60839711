"""Decoding of broker payloads into typed reading columns.

Everything here is a built-in Spark expression evaluated in the JVM on the
executors (no Python), and works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpulse.schemas import MEASURES, VALID_STATUSES, WIRE_FIELDS, WIRE_SCHEMA

# Strict JSON: single-quoted "objects" are not JSON and must not decode.
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Event-time text: date, 'T', time, then optionally '.' and 1 to 6 digits.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Spellings of infinity that Spark's JSON reader accepts inside quotes but the
# wire format does not (it allows only "NaN", "Infinity" and "-Infinity").
_EXTRA_INFINITY_SPELLINGS = r"(\+INF|-INF|\+Infinity)"

def payload_text(value: Column) -> Column:
    """Broker payload bytes as UTF-8 text."""
    return value.cast("string")


# Numbers that Spark's JSON reader accepts but JSON and the wire format do not.
_STRING_LITERAL = r'"(\\.|[^"\\])*"'
_BAD_NUMBER = r"INF|\+Infinity"


def only_wire_numbers(text: Column) -> Column:
    """False when a bare ``INF``, ``+INF``, ``-INF`` or ``+Infinity`` stands outside the text's strings."""
    suspect = text.contains("INF") | text.contains("+Infinity")
    return ~suspect | ~F.regexp_replace(text, _STRING_LITERAL, "").rlike(_BAD_NUMBER)


# One record as the only element of a list, with a field after it: the field is
# read only if the record's text ends where its object ends.
RECORD_SCHEMA = T.StructType([
    T.StructField(f.name, T.VariantType() if f.name == "device_type" else f.dataType) for f in WIRE_SCHEMA.fields
])


def _one_object(text: Column, object_type: T.DataType) -> Column:
    """The text as a value of ``object_type`` if it is exactly one JSON object, else NULL.

    The text is parsed as the only element of a list, with one more entry after it.
    That entry's key is the text's own hash: a text can end the list early and add
    entries of its own, but then there are more than two, or the last one isn't this.
    """
    closing = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit('{"record":['), text, F.lit('],"'), closing, F.lit('":[]}'))
    parsed = F.array(F.from_json(wrapped, T.MapType(T.StringType(), T.ArrayType(object_type)), JSON_OPTIONS))
    alone = lambda p: (F.size(p) == 2) & (F.get(F.map_keys(p), F.lit(1)) == closing) & (F.size(F.get(F.map_values(p), F.lit(0))) == 1)
    one = lambda p: F.when(alone(p), F.get(F.get(F.map_values(p), F.lit(0)), F.lit(0)))
    return F.when(only_wire_numbers(text), F.get(F.transform(parsed, one), F.lit(0)))


def parse_payload(text: Column) -> Column:
    """Parse one JSON reading into a struct with the wire format's fields.

    Keys match case-sensitively and unknown keys are ignored. A field of the
    wrong JSON type is NULL while the other fields survive; a payload that is
    not exactly one JSON object (invalid, truncated or trailed JSON, several
    objects, arrays, scalars, empty text) gives a NULL struct. ``device_type``
    stays a variant, which remembers whether it was a JSON string.
    """
    return _one_object(text, RECORD_SCHEMA)


def payload_values(text: Column) -> Column:
    """The top-level keys and values of exactly one JSON object as a map of variants, else NULL.

    A key repeated in the text is repeated in the map, in the same order.
    """
    return _one_object(text, T.MapType(T.StringType(), T.VariantType()))


def json_type(value: Column, raw: Column) -> Column:
    """The JSON type of a variant: string, integer, float, boolean, object, array or null.

    ``raw`` is the value as ``payload_object`` gives it. It tells a whole number
    written with a fraction (``2.0``) from an integer too large for 64 bits.
    """
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    simple = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "BIGINT": "integer"}
    named = None
    for spark_name, name in simple.items():
        named = (F if named is None else named).when(kind == spark_name, F.lit(name))
    return (named.when(kind.startswith("OBJECT"), F.lit("object")).when(kind.startswith("ARRAY"), F.lit("array"))
            .when(raw.rlike("^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("float")))


def payload_object(text: Column) -> Column:
    """The payload's top-level keys and raw values as a map; bare NaN, Infinity and -Infinity count as numbers."""
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def parse_event_time(text: Column) -> Column:
    """Parse event-time text as a UTC instant, or NULL.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of 1 to 6 digits.
    A trailing ``Z``, an offset, a space for ``T``, 7 digits, impossible dates
    and junk give NULL. An explicit ``+0000`` makes the result independent of
    the session zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(EVENT_TIME_PATTERN + "Z"))
    return F.when(text.rlike(EVENT_TIME_REGEX), parsed)


def normalize_status(status: Column) -> Column:
    """Keep the three valid statuses, compared exactly; anything else, NULL included, is 'normal'."""
    return F.when(status.isin(*VALID_STATUSES), status).otherwise(F.lit("normal"))


def _strict_measure(name: str, decoded: Column, text: Column) -> Column:
    """Undo the quoted infinity spellings the wire format does not allow."""
    quoted = '"' + name + r'"\s*:\s*"' + _EXTRA_INFINITY_SPELLINGS + '"'
    return F.when(
        F.isnan(decoded) | (F.abs(decoded) == F.lit(float("inf"))),
        F.when(~text.rlike(quoted), decoded),
    ).otherwise(decoded)


def _strict_text(value: Column) -> Column:
    """The text of a JSON string; numbers, booleans, arrays and objects give NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def decoded_field(name: str, data: Column, text: Column) -> Column:
    """One reading column from a parsed payload struct, with the wire format's strictness applied."""
    field = data.getField(name)
    if name == "timestamp":
        return parse_event_time(field)
    if name in MEASURES or name in ("location_x", "location_y"):
        return _strict_measure(name, field, text)
    if name == "device_type":
        return _strict_text(field)
    return field


def decoded_fields(data: Column, text: Column) -> list[Column]:
    """The eleven reading columns from a parsed payload struct, status not yet normalised.

    ``data`` should be a column holding ``parse_payload(text)`` (selected
    once, so the payload is parsed once). The strictness guards only evaluate
    their regular expressions on the rare values that need them.
    """
    return [decoded_field(name, data, text).alias(name) for name in WIRE_FIELDS]
