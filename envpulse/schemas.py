"""Fixed schemas of the broker records, the reading table and the window table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of one JSON reading on the wire, in wire order.
WIRE_FIELDS = [
    "timestamp",
    "sensor_id",
    "device_type",
    "temperature",
    "humidity",
    "pressure",
    "co2_level",
    "battery_level",
    "status",
    "location_x",
    "location_y",
]

# The five measured quantities, and the four the window table averages.
MEASURES = ["temperature", "humidity", "pressure", "co2_level", "battery_level"]
WINDOW_MEASURES = {
    "avg_temp": "temperature",
    "avg_humidity": "humidity",
    "avg_co2": "co2_level",
    "avg_battery": "battery_level",
}

# Valid reading statuses; anything else is stored as "normal".
VALID_STATUSES = ("normal", "warning", "malfunction")

# Column limits of the stored reading table.
DEVICE_TYPE_MAX_CHARS = 50
STATUS_MAX_CHARS = 20

# JSON payload as sent by the sensors; the time travels as text.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("co2_level", T.DoubleType()),
        T.StructField("battery_level", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("location_x", T.DoubleType()),
        T.StructField("location_y", T.DoubleType()),
    ]
)

# Broker record layout (the columns a Kafka source yields).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Stored reading table.
READING_COLUMNS = ["id"] + WIRE_FIELDS
READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("co2_level", T.DoubleType()),
        T.StructField("battery_level", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("location_x", T.DoubleType()),
        T.StructField("location_y", T.DoubleType()),
    ]
)

# Stored per-sensor window table.
WINDOW_COLUMNS = [
    "window_start",
    "window_end",
    "sensor_id",
    "avg_temp",
    "avg_humidity",
    "avg_co2",
    "avg_battery",
    "warning_count",
    "malfunction_count",
]
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("avg_co2", T.DoubleType()),
        T.StructField("avg_battery", T.DoubleType()),
        T.StructField("warning_count", T.LongType()),
        T.StructField("malfunction_count", T.LongType()),
    ]
)

# Thinned readings of the months before, with the nightly load that stored each row.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("co2_level", T.DoubleType()),
        T.StructField("battery_level", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("location_x", T.DoubleType()),
        T.StructField("location_y", T.DoubleType()),
    ]
)
