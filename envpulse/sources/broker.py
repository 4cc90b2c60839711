"""Message sources and sinks with the broker record layout.

The Kafka connector yields ``key, value, topic, partition, offset, timestamp,
timestampType``. A folder of Parquet files with the same columns stands in for
the broker offline (replays, backfills, tests); both feed the same decoding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from envpulse.schemas import MESSAGE_SCHEMA
from envpulse.sources.tables import local_file


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None, **extra: str) -> dict[str, str]:
    """Options for the Kafka source subscribing to one topic.

    ``max_offsets_per_trigger`` bounds the records per micro-batch; connection
    and security settings are passed in ``extra`` (``kafka.``-prefixed keys).
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to a topic as a stream of broker records."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting_offsets, **options)).load()


def read_kafka_batch(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Read a topic's retained records once, earliest to latest, as a batch."""
    opts = kafka_options(servers, topic, "earliest", **options)
    opts["endingOffsets"] = "latest"
    return spark.read.format("kafka").options(**opts).load()


def read_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream broker records from a Parquet folder with the Kafka layout.

    New files dropped into the folder become new micro-batches. A single local
    Parquet file is streamed by watching its folder for that file name.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    single = local_file(path)
    if single is not None:
        folder, name = os.path.split(os.path.abspath(single))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_kafka(messages: DataFrame, servers: str, topic: str, **options: str) -> None:
    """Publish a ``value`` (and optional ``key``) column to a topic."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).options(**options).save())


def write_text(messages: DataFrame, path: str) -> None:
    """Write the ``value`` column as one message per line into a text folder."""
    messages.select("value").write.mode("errorifexists").text(path)
