"""Streaming jobs with lasting state, cut into micro-batches and restarted in between. All messages are made up for the tests."""

from __future__ import annotations

import json
import math
import os
import random
import shutil
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from envpulse.operators import audit, fleet, ingest
from envpulse.plans.feed import read_accepted, read_quarantined
from envpulse.sources.broker import read_record_stream
from envpulse.sources.tables import read_messages
from envpulse.streaming import jobs, replay
from envpulse.streaming.snapshots import read_current
from tests.compare import sorted_rows
from tests.frames import messages, t

ONCE = {"availableNow": True}


class Feed:
    """A folder of broker records to which each call of ``add`` brings one file, read as one micro-batch."""

    def __init__(self, spark, root):
        self.spark, self.root, self.files, self.offset = spark, root, 0, 0
        os.makedirs(root / "in")

    def add(self, records):
        staged = str(self.root / f"staged-{self.files}")
        records.coalesce(1).write.parquet(staged)
        (name,) = [name for name in os.listdir(staged) if name.endswith(".parquet")]
        target = str(self.root / "in" / f"{self.files:03d}.parquet")
        shutil.copy(os.path.join(staged, name), target)
        os.utime(target, (1_700_000_000 + 10 * self.files,) * 2)
        self.files += 1

    def add_texts(self, texts):
        self.add(messages(self.spark, texts, start_offset=self.offset))
        self.offset += len(texts)

    def run(self, start):
        query = start(read_record_stream(self.spark, str(self.root / "in"), 1), str(self.root / "table"),
                      str(self.root / "checkpoint"), trigger=ONCE, name=None)
        query.awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def message(at, sensor=7, status="warning", x=10.0, y=10.0, **other):
    fields = {"timestamp": at.strftime("%Y-%m-%dT%H:%M:%S.%f"), "sensor_id": sensor, "status": status, "location_x": x, "location_y": y}
    return json.dumps(fields | other)


def current_incidents(spark, feed):
    found = read_current(spark, str(feed.root / "table"), replay.INCIDENT_SCHEMA)
    return sorted(tuple(row) for row in found.select("sensor_id", F.date_format("started", "HH:mm:ss.SSSSSS"),
                                                      F.date_format("ended", "HH:mm:ss.SSSSSS"), "warnings", "malfunctions").collect())


def test_incidents_are_right_after_every_batch_and_join_when_a_late_alert_links_them(spark, feed):
    second = timedelta(microseconds=1)
    steps = [
        ([message(t(6, 0)), message(t(6, 10, 0, 1), status="malfunction")],
         [(7, "06:00:00.000000", "06:00:00.000000", 1, 0), (7, "06:10:00.000001", "06:10:00.000001", 0, 1)]),
        # Exactly five minutes on belongs to the first one; the second begins a microsecond too late for it.
        ([message(t(6, 5)), message(t(6, 5)), message(t(7, 30), status="normal"), message(t(9, 0), sensor=8)],
         [(7, "06:00:00.000000", "06:05:00.000000", 3, 0), (7, "06:10:00.000001", "06:10:00.000001", 0, 1),
          (8, "09:00:00.000000", "09:00:00.000000", 1, 0)]),
        # Three hours late, between the two.
        ([message(t(6, 7)), message(t(6, 0) - second)],
         [(7, "05:59:59.999999", "06:10:00.000001", 5, 1), (8, "09:00:00.000000", "09:00:00.000000", 1, 0)]),
    ]
    for texts, expected in steps:
        feed.add_texts(texts)
        feed.run(jobs.start_incidents)
        assert current_incidents(spark, feed) == expected


def dealt(records, parts):
    """The records in parts that mix all times and broker partitions."""
    part = F.pmod(F.xxhash64("partition", "offset"), F.lit(parts))
    return [records.where(part == number) for number in range(parts)]


def test_uptime_sessions_meet_at_the_silences(spark, feed, sf0001):
    records = read_messages(spark, sf0001)
    for part in dealt(records, 3):
        feed.add(part)
    feed.run(jobs.start_uptime_sessions)
    found = read_current(spark, str(feed.root / "table"), replay.SESSION_SCHEMA)
    order = Window.partitionBy("sensor_id").orderBy("started")
    between = found.select("sensor_id", F.lag("ended").over(order).alias("silent_from"), F.col("started").alias("silent_until"))
    readings = ingest.decode_records(records)
    silences = fleet.silence_gaps(readings).drop("silent_minutes")
    assert sorted_rows(between.where("silent_from IS NOT NULL").collect()) == sorted_rows(silences.collect()) != []
    assert found.agg(F.sum("readings")).first()[0] == readings.where("sensor_id IS NOT NULL AND timestamp IS NOT NULL").count()


def test_a_reading_sent_again_is_stored_once_across_batches_and_restarts(spark, feed):
    first, other = message(t(6, 0)), message(t(6, 0), temperature=1.0)
    feed.add_texts([first, other, first, "no json", None])
    feed.run(jobs.start_clean_ingest)
    feed.add_texts([first, message(t(3, 0)), "no json"])
    feed.add_texts([other, message(t(9, 0)), first + " "])
    feed.run(jobs.start_clean_ingest)
    table = str(feed.root / "table")
    times = [row[0] for row in read_accepted(spark, table).select(F.date_format("timestamp", "HH")).collect()]
    assert sorted(times) == ["03", "06", "06", "06", "09"]
    assert sorted(row.offset for row in read_quarantined(spark, table).collect()) == [3, 4, 7]


def test_every_distinct_payload_of_a_mixed_feed_is_stored(spark, feed, sf0001):
    records = read_messages(spark, sf0001)
    for part in dealt(records, 3):
        feed.add(part)
    feed.run(jobs.start_clean_ingest)
    bad, good = audit.split_quarantine(records)
    stored = read_accepted(spark, str(feed.root / "table"))
    payloads = good.join(stored.select("id"), ingest.record_id(F.col("partition"), F.col("offset")) == F.col("id")).select("value")
    assert payloads.distinct().count() == stored.count() == good.select("value").distinct().count() < good.count()
    assert read_quarantined(spark, str(feed.root / "table")).count() == bad.count()


def expected_confirmed(warnings):
    """Offsets of the warnings (time, sensor, x, y) that another device within 5 units and 5 minutes confirms."""
    near = lambda a, b: a[1:] != b[1:] and math.dist(a[2:], b[2:]) <= 5 and abs(a[0] - b[0]) <= timedelta(minutes=5)
    return [n for n, one in enumerate(warnings) if any(near(one, other) for other in warnings)]


def test_warnings_are_confirmed_once_whatever_the_batches(spark, feed):
    rng = random.Random(4)
    warnings = sorted((t(6, 0) + timedelta(seconds=rng.randrange(0, 7200, 20)), rng.randrange(3), float(rng.randrange(-12, 12, 2)),
                       float(rng.randrange(-12, 12, 3))) for _ in range(120))
    # Bounds that count: five minutes and a 3-4-5 triangle; and one device that repeats itself.
    start = t(9, 0)
    warnings += [(start, 1, 0.0, 0.0), (start + timedelta(minutes=5), 2, 3.0, 4.0), (t(9, 30), 1, 0.0, 0.0), (t(9, 30), 1, 0.0, 0.0),
                 (t(9, 31), 1, 5.5, 0.0), (t(9, 40), 1, 0.0, 0.0), (t(9, 40), 2, 0.0, 0.0)]
    texts = [message(at, sensor, "warning", x, y) for at, sensor, x, y in warnings]
    for at in range(0, len(texts), 18):
        feed.add_texts(texts[at:at + 18])
        feed.run(jobs.start_confirmed_warnings)
    found = spark.read.schema(replay.CONFIRMED_SCHEMA).parquet(str(feed.root / "table"))
    assert sorted(row.offset for row in found.collect()) == expected_confirmed(warnings)
    assert 20 < found.count() < len(warnings)


def test_malfunctions_and_unlocated_warnings_confirm_nothing(spark, feed):
    feed.add_texts([message(t(6, 0)), message(t(6, 0), 8, "malfunction"), message(t(6, 0), 9, x=None), message(t(6, 0), None),
                    message(t(6, 0), 10, x=math.inf), message(t(6, 6), 8)])
    feed.run(jobs.start_confirmed_warnings)
    assert spark.read.schema(replay.CONFIRMED_SCHEMA).parquet(str(feed.root / "table")).count() == 0
