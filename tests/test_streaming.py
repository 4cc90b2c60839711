"""Streaming jobs: lateness across micro-batches, and restarts from a checkpoint."""

from __future__ import annotations

import os

import pytest

from envpulse.sources.broker import read_record_stream
from envpulse.schemas import READING_SCHEMA, WINDOW_SCHEMA
from envpulse.streaming import jobs
from envpulse.streaming.snapshots import read_current
from tests.compare import norm
from tests.frames import messages, t

ONCE = {"availableNow": True}


def payload(ts) -> str:
    return ('{"timestamp": "%s", "sensor_id": 1, "temperature": 20.0, "status": "normal"}'
            % ts.strftime("%Y-%m-%dT%H:%M:%S.%f"))


# Made-up event times per micro-batch: two early readings, a reading three minutes on
# (moves the watermark), a late reading still accepted, a reading behind the
# watermark, and one far ahead that never closes.
BATCHES = [[t(6, 0, 10), t(6, 0, 50)], [t(6, 3)], [t(6, 0, 20)], [t(6, 0, 30), t(6, 1, 5)], [t(6, 10)]]


def stage(spark, tmp_path, batches):
    """Batch folders under one feed folder, oldest first (the file source reads them as one file each)."""
    folder = tmp_path / "feed"
    folder.mkdir()
    offset = 0
    for n, times in enumerate(batches):
        path = os.path.join(folder, f"part-{n:03d}.parquet")
        staging = str(tmp_path / f"stage-{n}")
        messages(spark, [payload(x) for x in times], start_offset=offset).coalesce(1).write.parquet(staging)
        (data,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        os.rename(os.path.join(staging, data), path)
        stamp = 1_700_000_000 + 10 * n
        os.utime(path, (stamp, stamp))
        offset += len(times)
    return str(folder)


def add_batches(spark, tmp_path, feed, batches, first_index, first_offset):
    """Drop more batch files into a feed folder, newer than the ones already there."""
    offset = first_offset
    for n, times in enumerate(batches, start=first_index):
        staging = str(tmp_path / f"more-{n}")
        messages(spark, [payload(x) for x in times], start_offset=offset).coalesce(1).write.parquet(staging)
        (data,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        path = os.path.join(feed, f"part-{n:03d}.parquet")
        os.rename(os.path.join(staging, data), path)
        stamp = 1_700_000_000 + 10 * n
        os.utime(path, (stamp, stamp))
        offset += len(times)


def test_late_reading_sequence(spark, tmp_path):
    """One file per micro-batch: the 00:00:20 reading is still accepted, 00:00:30 is dropped, 00:10 never closes."""
    feed = stage(spark, tmp_path, BATCHES)
    table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    q = jobs.start_window_stats(read_record_stream(spark, feed, max_files_per_trigger=1), table, ckpt,
                                trigger=ONCE, name=None)
    q.awaitTermination()
    rows = spark.read.schema(WINDOW_SCHEMA).parquet(table).collect()
    assert sorted(norm(r.window_start)[1] for r in rows) == [norm(t(6, m))[1] for m in (0, 1, 3)]
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p["stateOperators"])
    assert dropped == 1


def test_window_counts_per_batch_sequence(spark, tmp_path):
    feed = stage(spark, tmp_path, BATCHES)
    table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    records = read_record_stream(spark, feed, max_files_per_trigger=1)
    from pyspark.sql import functions as F
    from envpulse.operators import ingest
    decoded = ingest.decode_records(records).withWatermark("timestamp", "2 minutes")
    counted = decoded.groupBy(F.window("timestamp", "1 minute"), "sensor_id").agg(F.count(F.lit(1)).alias("n"))
    q = (counted.select(F.col("window.start").alias("start"), "n").writeStream.format("parquet")
         .option("checkpointLocation", ckpt).outputMode("append").trigger(availableNow=True).start(table))
    q.awaitTermination()
    got = {norm(r.start)[1]: r.n for r in spark.read.parquet(table).collect()}
    assert got == {norm(t(6, 0))[1]: 3, norm(t(6, 1))[1]: 1, norm(t(6, 3))[1]: 1}


def test_raw_ingest_keeps_late_rows_and_survives_restart(spark, tmp_path):
    feed = stage(spark, tmp_path, BATCHES[:3])
    table, ckpt = str(tmp_path / "readings"), str(tmp_path / "ckpt")
    q = jobs.start_ingest(read_record_stream(spark, feed, 1), table, ckpt, ONCE, None)
    q.awaitTermination()
    assert spark.read.schema(READING_SCHEMA).parquet(table).count() == 4
    # More records arrive; the restarted job continues from its checkpoint.
    add_batches(spark, tmp_path, feed, BATCHES[3:], 3, 4)
    q = jobs.start_ingest(read_record_stream(spark, feed, 1), table, ckpt, ONCE, None)
    q.awaitTermination()
    out = spark.read.schema(READING_SCHEMA).parquet(table).collect()
    assert len(out) == 7 and len({r.id for r in out}) == 7


def test_window_job_restart_neither_repeats_nor_loses(spark, tmp_path):
    feed = stage(spark, tmp_path, BATCHES[:3])
    table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    jobs.start_window_stats(read_record_stream(spark, feed, 1), table, ckpt, trigger=ONCE, name=None).awaitTermination()
    first = {norm(r.window_start)[1] for r in spark.read.schema(WINDOW_SCHEMA).parquet(table).collect()}
    assert first == {norm(t(6, 0))[1]}
    add_batches(spark, tmp_path, feed, BATCHES[3:], 3, 4)
    jobs.start_window_stats(read_record_stream(spark, feed, 1), table, ckpt, trigger=ONCE, name=None).awaitTermination()
    rows = spark.read.schema(WINDOW_SCHEMA).parquet(table).collect()
    starts = [norm(r.window_start)[1] for r in rows]
    assert sorted(starts) == sorted([norm(t(6, 0))[1], norm(t(6, 1))[1], norm(t(6, 3))[1]])


def test_current_state_snapshot_after_restart(spark, tmp_path):
    feed = stage(spark, tmp_path, BATCHES[:2])
    root, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt")
    jobs.start_latest_state(read_record_stream(spark, feed, 1), root, ckpt, ONCE, None).awaitTermination()
    from envpulse.streaming.replay import LATEST_SCHEMA
    (r,) = read_current(spark, root, LATEST_SCHEMA).collect()
    assert norm(r.timestamp) == norm(t(6, 3))
    # A late record with an older event time does not replace the current row.
    add_batches(spark, tmp_path, feed, [[t(6, 1)]], 9, 10)
    jobs.start_latest_state(read_record_stream(spark, feed, 1), root, ckpt, ONCE, None).awaitTermination()
    (r,) = read_current(spark, root, LATEST_SCHEMA).collect()
    assert norm(r.timestamp) == norm(t(6, 3))


def test_single_watermark_setting_drops_the_late_reading(spark, tmp_path):
    """With one global watermark (the behaviour of older Spark versions) 00:00:20 is already late."""
    from pyspark.sql import functions as F

    from envpulse.operators import ingest

    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        feed = stage(spark, tmp_path, BATCHES)
        table, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
        decoded = ingest.decode_records(read_record_stream(spark, feed, 1)).withWatermark("timestamp", "2 minutes")
        counted = decoded.groupBy(F.window("timestamp", "1 minute"), "sensor_id").agg(F.count(F.lit(1)).alias("n"))
        q = (counted.select(F.col("window.start").alias("start"), "n").writeStream.format("parquet")
             .option("checkpointLocation", ckpt).outputMode("append").trigger(availableNow=True).start(table))
        q.awaitTermination()
        got = {norm(r.start)[1]: r.n for r in spark.read.parquet(table).collect()}
        assert got == {norm(t(6, 0))[1]: 2, norm(t(6, 1))[1]: 1, norm(t(6, 3))[1]: 1}
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def test_pipeline_runs_both_queries_with_their_own_checkpoints(spark, tmp_path):
    feed = stage(spark, tmp_path, BATCHES)
    root = str(tmp_path / "pipeline")
    queries = jobs.run_pipeline(read_record_stream(spark, feed, 1), read_record_stream(spark, feed, 1), root, ONCE)
    for q in queries:
        q.awaitTermination()
    jobs.await_any(queries, poll_seconds=0.1)
    assert not any(q.isActive for q in queries)
    assert spark.read.schema(READING_SCHEMA).parquet(f"{root}/sensor_readings.parquet").count() == 7
    assert spark.read.schema(WINDOW_SCHEMA).parquet(f"{root}/window_stats.parquet").count() == 3
    assert sorted(os.listdir(f"{root}/_checkpoints")) == ["agg", "raw"]


def split_feed(data, folder, parts=10):
    """Write an extract's records, in arrival order, as ``parts`` files with increasing modification times."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data, "sensor_messages.parquet")).sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    folder.mkdir()
    step = (table.num_rows + parts - 1) // parts
    for n in range(parts):
        path = str(folder / f"part-{n:03d}.parquet")
        pq.write_table(table.slice(n * step, step), path)
        os.utime(path, (1_700_000_000 + 10 * n, 1_700_000_000 + 10 * n))
    return str(folder)


def test_window_stream_in_small_batches_never_adds_splits_or_repeats(spark, tmp_path):
    from envpulse.plans import feed as feed_jobs
    from envpulse.streaming.jobs import start_window_stats
    from tests.conftest import sf_dir

    data = sf_dir("sf0.01")
    folder = split_feed(data, tmp_path / "feed")
    out, ckpt = str(tmp_path / "windows"), str(tmp_path / "ckpt")
    start_window_stats(read_record_stream(spark, folder, 1), out, ckpt, trigger=ONCE, name=None).awaitTermination()
    streamed = spark.read.schema(WINDOW_SCHEMA).parquet(out).collect()
    batch = {(norm(r.window_start)[1], r.sensor_id): r for r in feed_jobs.window_stats_from_messages(spark, data).collect()}
    keys = [(norm(r.window_start)[1], r.sensor_id) for r in streamed]
    assert len(keys) == len(set(keys)) and len(keys) > 0
    for r in streamed:
        whole = batch[(norm(r.window_start)[1], r.sensor_id)]
        assert r.warning_count <= whole.warning_count and r.malfunction_count <= whole.malfunction_count


def test_ingest_stream_in_small_batches_equals_batch(spark, tmp_path):
    from envpulse.plans import feed as feed_jobs
    from tests.compare import sorted_rows
    from tests.conftest import sf_dir

    data = sf_dir("sf0.01")
    folder = split_feed(data, tmp_path / "feed")
    out, ckpt = str(tmp_path / "readings"), str(tmp_path / "ckpt")
    q = jobs.start_ingest(read_record_stream(spark, folder, 1), out, ckpt, ONCE, None)
    q.awaitTermination()
    assert len(q.recentProgress) >= 10
    streamed = spark.read.schema(READING_SCHEMA).parquet(out).collect()
    assert sorted_rows(streamed) == sorted_rows(feed_jobs.ingest_readings_batch(spark, data).collect())


def test_micro_batch_writers_receive_every_reading_and_each_window_once(spark, tmp_path):
    feed = stage(spark, tmp_path, BATCHES)
    raw_out, agg_out = str(tmp_path / "raw"), str(tmp_path / "agg")

    def append_to(path):
        def write(batch, batch_id):
            batch.write.mode("append").parquet(path)
        return write

    jobs.start_ingest_foreach(read_record_stream(spark, feed, 1), append_to(raw_out), str(tmp_path / "c1"),
                              ONCE, None).awaitTermination()
    jobs.start_window_stats_foreach(read_record_stream(spark, feed, 1), append_to(agg_out), str(tmp_path / "c2"),
                                    trigger=ONCE, name=None).awaitTermination()
    assert spark.read.parquet(raw_out).count() == 7
    starts = [norm(r.window_start)[1] for r in spark.read.parquet(agg_out).collect()]
    assert sorted(starts) == [norm(t(6, m))[1] for m in (0, 1, 3)]


def test_an_open_snapshot_outlives_ten_more_batches(spark, tmp_path):
    from envpulse.streaming.snapshots import write_snapshot

    root = str(tmp_path / "state")
    assert read_current(spark, root, "n long").count() == 0
    write_snapshot(spark.range(7).toDF("n"), 0, root)
    opened = read_current(spark, root, "n long")
    for batch in range(1, 11):
        write_snapshot(spark.range(batch).toDF("n"), batch, root)
    assert opened.count() == 7
    assert read_current(spark, root, "n long").count() == 10


def test_a_damaged_version_record_is_an_error(spark, tmp_path):
    from envpulse.streaming.snapshots import write_snapshot

    root = tmp_path / "state"
    write_snapshot(spark.range(7).toDF("n"), 0, str(root))
    # Deliberately corrupted for the test.
    for file in (root / "_versions").glob("part-*"):
        (root / "_versions" / f".{file.name}.crc").write_bytes(b"")
        file.write_bytes(b"junk")
    with pytest.raises(Exception):
        read_current(spark, str(root), "n long")


def test_dashboard_jobs_read_what_the_pipeline_writes(spark, tmp_path):
    from envpulse.plans import dashboard, feed
    from envpulse.plans.params import Snapshot
    from envpulse.sources import archive
    from envpulse.sources.tables import read_readings

    source, root = stage(spark, tmp_path, BATCHES), str(tmp_path / "tables")
    jobs.await_all(jobs.run_pipeline(read_record_stream(spark, source, 1), read_record_stream(spark, source, 1), root, ONCE))
    snap = Snapshot("2026-03-02T06:10:30Z", 20, None)
    assert dashboard.recent_readings(spark, root, snap).count() == 7
    assert dashboard.trend_view(spark, root, snap).count() > 0
    dated = str(tmp_path / "dated")
    archive.write_archive(read_readings(spark, root), f"{dated}/sensor_readings.parquet")
    assert dashboard.recent_readings(spark, dated, snap).count() == 7


def test_a_failed_query_stops_its_sibling(spark, tmp_path):
    source = stage(spark, tmp_path, BATCHES)

    def fail(batch, batch_id):
        raise ValueError("made to fail")

    lasting = jobs.start_ingest(read_record_stream(spark, source, 1), str(tmp_path / "t"), str(tmp_path / "c1"), None, None)
    failing = jobs.start_ingest_foreach(read_record_stream(spark, source, 1), fail, str(tmp_path / "c2"), None, None)
    with pytest.raises(Exception, match="made to fail"):
        jobs.await_all([lasting, failing])
    assert not lasting.isActive


def test_streaming_ingest_with_quarantine_matches_batch(spark, tmp_path):
    from envpulse.plans import feed as feed_jobs
    from tests.compare import sorted_rows
    from tests.conftest import sf_dir

    data = sf_dir("sf0.01")
    folder = split_feed(data, tmp_path / "feed", parts=4)
    out = str(tmp_path / "out")
    jobs.start_ingest_with_quarantine(read_record_stream(spark, folder, 1), out, str(tmp_path / "ckpt"),
                                      ONCE, None).awaitTermination()
    assert sorted_rows(feed_jobs.read_quarantined(spark, out).collect()) == sorted_rows(
        feed_jobs.quarantine_bad_messages(spark, data).collect())
    assert feed_jobs.read_accepted(spark, out).count() + feed_jobs.read_quarantined(spark, out).count() == 8000
