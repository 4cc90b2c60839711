"""Encoding stored readings back into broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.schemas import WIRE_FIELDS

# Wire time format: UTC, always six fraction digits, no offset.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_readings(readings: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per reading, in the wire format the ingest job decodes.

    The value holds the eleven wire fields and no id; NULL fields are left
    out, NaN and infinities are written as the quoted tokens the decoder
    accepts. Decoding the value gives back the reading's columns.
    """
    value = F.to_json(F.struct(*WIRE_FIELDS), {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"})
    return readings.select("id", value.alias("value"))
