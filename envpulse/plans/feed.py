"""Batch jobs over the broker feed: backfill ingest, recompute, audits, replay and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envpulse.operators import audit, encode, ingest, windows
from envpulse.plans.params import WATERMARK_SECONDS, WINDOW_SIZE
from envpulse.schemas import READING_COLUMNS, READING_SCHEMA
from envpulse.session import prepare_decoding, run_folder, use_utc
from envpulse.sources import archive
from envpulse.sources.broker import write_text
from envpulse.sources.tables import read_messages, read_readings



def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_decoding(spark)
    return read_messages(spark, data_dir)


def ingest_readings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record decoded into a typed, cleaned reading and appended to a new reading table."""
    return backfill_readings(spark, data_dir, run_folder(spark, "reading-table"))


def backfill_readings(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Decode every broker record and append the readings to the reading table at ``table_path``."""
    readings = ingest.ingest_readings(_messages(spark, data_dir))
    readings.write.mode("append").parquet(table_path)
    return spark.read.schema(READING_SCHEMA).parquet(table_path)


def backfill_from_kafka(spark: SparkSession, servers: str, topic: str, table_path: str, **options: str) -> None:
    """Decode every record a topic still retains and append the readings to the reading table.

    Record ids come from the broker coordinates, so a re-run of the same
    range produces the same ids (and ``dedupe_readings`` removes a repeat).
    """
    from envpulse.sources.broker import read_kafka_batch

    prepare_decoding(spark)
    ingest.ingest_readings(read_kafka_batch(spark, servers, topic, **options)).write.mode("append").parquet(table_path)


def window_stats_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute per-sensor window statistics straight from the broker records, no lateness cut."""
    readings = ingest.decode_records(_messages(spark, data_dir))
    return windows.window_stats(readings, WINDOW_SIZE)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records that cannot yield a usable reading, with the reason; the others are ingested in the same pass."""
    path = run_folder(spark, "quarantine")
    ingest_with_quarantine(spark, data_dir, path)
    return read_quarantined(spark, path)


def ingest_with_quarantine(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """One pass over the feed: accepted readings and quarantined records, each payload parsed once.

    Both land in one Parquet folder, partitioned by ``outcome``
    (``accepted`` or ``quarantined``); read them back with
    ``read_accepted`` and ``read_quarantined``.
    """
    audit.ingest_with_quarantine(_messages(spark, data_dir)).write.partitionBy("outcome").parquet(out_path)


def read_accepted(spark: SparkSession, out_path: str) -> DataFrame:
    """The readings of the records that passed quarantine."""
    return spark.read.parquet(out_path).where("outcome = 'accepted'").select(*READING_COLUMNS)


def read_quarantined(spark: SparkSession, out_path: str) -> DataFrame:
    """The quarantined records with their reason."""
    return spark.read.parquet(out_path).where("outcome = 'quarantined'").select("partition", "offset", "reason", "value")


def decode_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per decoding problem, ten rows."""
    return audit.decode_quality_report(_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads received more than once, with copy counts and first and last arrival."""
    return audit.duplicate_payloads(_messages(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived behind the two-minute event-time watermark."""
    return audit.late_records(_messages(spark, data_dir), WATERMARK_SECONDS)


def late_windows_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows left incomplete by readings that arrive after they closed, with the number and status of those lost."""
    return audit.lost_by_window(_messages(spark, data_dir), WATERMARK_SECONDS)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key found in the payloads with its JSON types and counts, to notice new, renamed or retyped fields."""
    return audit.field_profile(_messages(spark, data_dir))


def fast_clock_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose event times run more than a minute ahead of broker arrival."""
    return audit.fast_clock_sensors(_messages(spark, data_dir))


def arrival_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and undecodable records per broker minute."""
    return audit.arrival_rate(_messages(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-sensor quantiles of the delay from event time to broker arrival."""
    return audit.arrival_delay_quantiles(_messages(spark, data_dir))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored readings as broker messages, published to a new text folder: (id, JSON value)."""
    return publish_readings_to_folder(spark, data_dir, run_folder(spark, "published"))


def publish_readings_to_folder(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the encoded readings without a key, one message per line, into a text folder; returns them with their ids."""
    use_utc(spark)
    messages = encode.encode_readings(read_readings(spark, data_dir))
    write_text(messages, out_path)
    return messages


def archive_readings_by_date(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the reading table partitioned by UTC event date and read the written rows back.

    Without ``out_path`` the archive goes to a new folder under the session's
    checkpoint root.
    """
    use_utc(spark)
    path = out_path or run_folder(spark, "reading-archive")
    archive.write_archive(read_readings(spark, data_dir), path)
    return archive.read_archive(spark, path)
