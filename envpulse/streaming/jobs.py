"""The streaming jobs: raw ingest, window aggregate, alerts and current-state tables.

Each ``start_*`` function takes a streaming DataFrame of broker records
(Kafka, or a Parquet folder with the Kafka layout), an output location and a
checkpoint folder, and returns the running ``StreamingQuery``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from envpulse.functions.numeric import is_finite
from envpulse.operators import devices, ingest, windows
from envpulse.operators.audit import ingest_with_quarantine
from envpulse.operators.latest import ALERT_LABELS
from envpulse.sources.jdbc import READING_TABLE, WINDOW_TABLE, batch_appender, connection_settings
from envpulse.sources.tables import READINGS, WINDOWS, table_path
from envpulse.streaming.snapshots import snapshot_writer


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w


def start_ingest(records: DataFrame, table_path: str, checkpoint: str,
                 trigger: dict | None = None, name: str | None = "ingest_readings") -> StreamingQuery:
    """Decode every record and append it to the reading table (Parquet file sink).

    No watermark: late and re-sent records are kept, one row each. The file
    sink commits each micro-batch exactly once, so a restart from the
    checkpoint neither loses nor repeats rows.
    """
    readings = ingest.ingest_readings(records)
    return _writer(readings, checkpoint, trigger, name).format("parquet").outputMode("append").start(table_path)


def start_ingest_with_quarantine(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                                 name: str | None = "ingest_with_quarantine") -> StreamingQuery:
    """Decode every record once; accepted readings and quarantined records go to ``outcome`` partitions.

    One Parquet file sink (exactly-once) partitioned by ``outcome``; read the
    two sides back with ``plans.feed.read_accepted`` and ``read_quarantined``.
    """
    rows = ingest_with_quarantine(records)
    return (_writer(rows, checkpoint, trigger, name).format("parquet").outputMode("append")
            .partitionBy("outcome").start(path))


def start_ingest_foreach(records: DataFrame, write_batch, checkpoint: str,
                         trigger: dict | None = None, name: str | None = "ingest_readings") -> StreamingQuery:
    """Decode every record and hand each micro-batch to ``write_batch(df, batch_id)`` (e.g. a JDBC append)."""
    readings = ingest.ingest_readings(records)
    return _writer(readings, checkpoint, trigger, name).foreachBatch(write_batch).start()


def window_stream(records: DataFrame, size: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """Windowed statistics of the decoded records behind an event-time watermark.

    The watermark trails the newest event time of any sensor by ``delay``;
    readings for windows it has passed are dropped from this branch only.
    """
    readings = ingest.decode_records(records).withWatermark("timestamp", delay)
    return windows.window_stats(readings, size)


def start_window_stats(records: DataFrame, table_path: str, checkpoint: str, size: str = "1 minute",
                       delay: str = "2 minutes", trigger: dict | None = None,
                       name: str | None = "window_stats") -> StreamingQuery:
    """Append each window once, after the watermark passes its end, to the window table."""
    stats = window_stream(records, size, delay)
    return _writer(stats, checkpoint, trigger, name).format("parquet").outputMode("append").start(table_path)


def start_window_stats_foreach(records: DataFrame, write_batch, checkpoint: str, size: str = "1 minute",
                               delay: str = "2 minutes", trigger: dict | None = None,
                               name: str | None = "window_stats") -> StreamingQuery:
    """Hand each micro-batch of closed windows to ``write_batch(df, batch_id)`` (e.g. a JDBC append)."""
    stats = window_stream(records, size, delay)
    return _writer(stats, checkpoint, trigger, name).outputMode("append").foreachBatch(write_batch).start()


def alert_rows(records: DataFrame) -> DataFrame:
    """Decoded records whose normalised status is warning or malfunction."""
    decoded = ingest.decode_records(records, "partition", "offset")
    return decoded.where(F.col("status").isin(*ALERT_LABELS)).select(
        "partition", "offset", "sensor_id", "timestamp", "status", "temperature", "co2_level", "battery_level")


def start_alerts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 name: str | None = "alerts") -> StreamingQuery:
    """Append every warning or malfunction reading to an alert feed as micro-batches arrive."""
    return _writer(alert_rows(records), checkpoint, trigger, name).format("parquet").outputMode("append").start(path)


def latest_state(records: DataFrame) -> DataFrame:
    """Per sensor, the record with the newest event time; ties go to the last arrival.

    Arrival order is broker time, then partition, then offset. A late record
    replaces the current row only if its event time is newer.
    """
    decoded = ingest.decode_records(records, "partition", "offset", F.col("timestamp").alias("arrival"))
    usable = decoded.where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct("timestamp", "arrival", "partition", "offset")
    cols = ["timestamp", "status", "temperature", "humidity", "co2_level", "battery_level"]
    agg = usable.groupBy("sensor_id").agg(F.max_by(F.struct(*cols), order).alias("_n"))
    return agg.select("sensor_id", *[F.col("_n").getField(c).alias(c) for c in cols])


def start_latest_state(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                       name: str | None = "latest_reading") -> StreamingQuery:
    """Keep each sensor's newest reading in state and write the current table after every micro-batch."""
    return (_writer(latest_state(records), checkpoint, trigger, name).outputMode("complete")
            .foreachBatch(snapshot_writer(root)).start())


def warning_totals(records: DataFrame) -> DataFrame:
    """Running per-sensor totals of records, warnings and malfunctions (NULL sensor its own row)."""
    decoded = ingest.decode_records(records)
    return decoded.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("status") == "malfunction").alias("malfunctions"),
    )


def start_warning_totals(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                         name: str | None = "warning_totals") -> StreamingQuery:
    """Keep running totals in state and write the current totals table after every micro-batch."""
    return (_writer(warning_totals(records), checkpoint, trigger, name).outputMode("complete")
            .foreachBatch(snapshot_writer(root)).start())


def clean_outcomes(records: DataFrame, memory: str = "2 hours") -> DataFrame:
    """Each record's outcome: quarantined with a reason, or a reading, once for all copies that were sent again.

    Copies have equal payload bytes. A payload is remembered for ``memory`` after the
    stream first read it, by the stream's own clock: however late a reading is, or
    one partition behind another, it is never dropped as late. Copies are therefore
    found as long as the stream reads them within ``memory`` of each other, and in
    the first micro-batch after any stop. Quarantined records all stay.
    """
    rows = ingest_with_quarantine(records, "value")
    accepted = F.col("reason").isNull()
    place = F.concat_ws(":", "partition", "offset")
    once = F.when(accepted, F.sha2("payload", 256)).otherwise(place)
    rows = rows.withColumn("value", F.when(~accepted, F.col("value")))
    seen = rows.select("*", once.alias("_once"), F.current_timestamp().alias("_read_at")).drop("payload")
    return seen.withWatermark("_read_at", memory).dropDuplicatesWithinWatermark(["_once"]).drop("_once", "_read_at")


def start_clean_ingest(records: DataFrame, path: str, checkpoint: str, memory: str = "2 hours",
                       trigger: dict | None = None, name: str | None = "clean_ingest") -> StreamingQuery:
    """Append readings and quarantined records to two tables under ``path``, re-sent readings once.

    Both tables are written by one query, so each payload is parsed once and a
    restart neither loses nor repeats rows of either. Read them back with
    ``plans.feed.read_accepted`` and ``read_quarantined``.
    """
    return (_writer(clean_outcomes(records, memory), checkpoint, trigger, name).format("parquet").outputMode("append")
            .partitionBy("outcome").start(path))


def incidents(records: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Each device's alerts joined into incidents, as ``operators.devices.alert_incidents`` does for stored readings.

    A session window keeps a device's incidents as merging state: an alert opens
    one, extends one or joins two, in whatever order alerts arrive. There is no
    watermark, since no alert may come too late, so state grows with the incidents.
    """
    decoded = ingest.decode_records(records)
    session = F.session_window("timestamp", f"{int(gap_minutes)} minutes")
    return devices.incident_totals(devices.alerts(decoded), session).drop("session_window")


def start_incidents(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = "live_incidents") -> StreamingQuery:
    """Keep every device's incidents in state and write the current incident table after every micro-batch."""
    return (_writer(incidents(records), checkpoint, trigger, name).outputMode("complete")
            .foreachBatch(snapshot_writer(root)).start())


def uptime_sessions(records: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Each sensor's stretches of reporting without a silence of more than ``gap_minutes``.

    A late reading extends its session or joins the two around it, so the silences
    between sessions are those that ``operators.fleet.silence_gaps`` finds.
    """
    readings = ingest.decode_records(records).where(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    session = F.session_window("timestamp", f"{int(gap_minutes)} minutes")
    return readings.groupBy("sensor_id", session).agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("readings")).drop("session_window")


def start_uptime_sessions(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                          name: str | None = "uptime_sessions") -> StreamingQuery:
    """Keep every sensor's sessions in state and write the current table after every micro-batch."""
    return (_writer(uptime_sessions(records), checkpoint, trigger, name).outputMode("complete")
            .foreachBatch(snapshot_writer(root)).start())


def confirmed_warnings(records: DataFrame, distance: float = 5.0, minutes: int = 5, delay: str = "2 minutes") -> DataFrame:
    """Warnings for which another device within ``distance`` warned at most ``minutes`` earlier or later.

    The stream of warnings is joined with itself. Both sides are cut into squares
    and time slots twice as wide as the reach, so that a warning meets those of its
    own slot only after the other side was put into the few slots it can reach. A
    warning leaves memory once the watermark rules out further matches.
    """
    decoded = ingest.decode_records(records, "partition", "offset")
    warnings = decoded.where(
        (F.col("status") == "warning") & F.col("timestamp").isNotNull() & F.col("sensor_id").isNotNull()
        & is_finite(F.col("location_x")) & is_finite(F.col("location_y"))
    ).withWatermark("timestamp", delay)
    places = {"x": (F.col("location_x"), distance), "y": (F.col("location_y"), distance),
              "t": (F.unix_micros("timestamp"), minutes * 60_000_000)}
    slot = lambda value, reach: F.floor(value / F.lit(2.0 * reach))
    mine, others = warnings, warnings.select(*[F.col(c).alias(f"other_{c}") for c in devices.DEVICE + ["timestamp"]],
                                             *[F.array_distinct(F.array(slot(v - r, r), slot(v + r, r))).alias(f"_{k}")
                                               for k, (v, r) in places.items()])
    for key, (value, reach) in places.items():
        mine = mine.withColumn(f"_{key}", slot(value, reach))
        others = others.withColumn(f"_{key}", F.explode(f"_{key}"))
    reach = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    apart = lambda axis: F.pow(F.col(f"location_{axis}") - F.col(f"other_location_{axis}"), 2)
    near = F.sqrt(apart("x") + apart("y")) <= distance
    same_device = [F.col(c) == F.col(f"other_{c}") for c in devices.DEVICE]
    pairs = mine.alias("a").join(
        others.alias("b"),
        (F.col("a._x") == F.col("b._x")) & (F.col("a._y") == F.col("b._y")) & (F.col("a._t") == F.col("b._t"))
        & (F.col("other_timestamp") >= F.col("timestamp") - reach) & (F.col("other_timestamp") <= F.col("timestamp") + reach)
        & near & ~(same_device[0] & same_device[1] & same_device[2]),
    )
    found = pairs.select("partition", "offset", "sensor_id", "timestamp", "location_x", "location_y", "temperature", "co2_level")
    return found.dropDuplicates(["partition", "offset", "timestamp"])


def start_confirmed_warnings(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                             name: str | None = "confirmed_warnings") -> StreamingQuery:
    """Append every warning once, as soon as a second device nearby confirms it."""
    return (_writer(confirmed_warnings(records), checkpoint, trigger, name).format("parquet").outputMode("append")
            .start(path))


def run_pipeline(raw_records: DataFrame, agg_records: DataFrame, root: str,
                 trigger: dict | None = None, database: str | None = None) -> list[StreamingQuery]:
    """Start the raw ingest and the window aggregate side by side, each with its own checkpoint.

    Tables go to ``<root>/sensor_readings.parquet`` and
    ``<root>/window_stats.parquet``, where the dashboard and history jobs find
    them when ``root`` is their data folder,
    checkpoints to ``<root>/_checkpoints/<query>``. Each query reads the feed
    itself, so either can restart or fall behind without holding the other.

    With ``database``, a JDBC URL, both append to its tables instead; a micro-batch
    that fails half way is then appended again.
    """
    if database:
        append = lambda table: batch_appender(database, table, connection_settings(raw_records.sparkSession))
        return [start_ingest_foreach(raw_records, append(READING_TABLE), f"{root}/_checkpoints/raw", trigger, None),
                start_window_stats_foreach(agg_records, append(WINDOW_TABLE), f"{root}/_checkpoints/agg", trigger=trigger, name=None)]
    raw = start_ingest(raw_records, table_path(root, READINGS), f"{root}/_checkpoints/raw", trigger, None)
    agg = start_window_stats(agg_records, table_path(root, WINDOWS), f"{root}/_checkpoints/agg",
                             trigger=trigger, name=None)
    return [raw, agg]


def await_all(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until all of ``queries`` have ended; when one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
            next(q for q in queries if q.isActive).awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def await_any(queries: list[StreamingQuery], poll_seconds: float = 5.0) -> None:
    """Block until one of ``queries`` stops or fails, then stop the others (the pipeline runs as a unit).

    A failure is re-raised after the other queries have been stopped; each
    restarts from its own checkpoint.
    """
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
