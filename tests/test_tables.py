"""Table maintenance jobs: de-duplication, merge, reconciliation, replay, archive and sketches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from envpulse.operators import dedupe, encode, ingest, merge, windows
from envpulse.plans import feed, history
from envpulse.sources import archive
from envpulse.sources.tables import read_readings
from tests.compare import norm, sorted_rows
from tests.conftest import data_root
from tests.frames import reading, readings, t, window
from tests.frames import windows as window_frame

NAN = float("nan")


def test_dedupe_readings(spark):
    undecodable = (None, None, None, None, None, None, None, None, "normal", None, None)
    rows = [reading(5, t(6, 0), temp=NAN), reading(3, t(6, 0), temp=NAN), reading(4, t(6, 0), device="Environment"),
            (10,) + undecodable, (11,) + undecodable, reading(12, None, sensor=None)]
    df = readings(spark, rows)
    out = dedupe.dedupe_readings(df)
    assert sorted(r.id for r in out.collect()) == [3, 4, 10, 12]
    assert sorted_rows(dedupe.dedupe_readings(out).collect()) == sorted_rows(out.collect())


def test_dedupe_windows_keeps_versions(spark):
    w = window_frame(spark, [window(t(6, 0), temp=NAN), window(t(6, 0), temp=NAN), window(t(6, 0), warn=1),
                             window(t(6, 0), sensor=None), window(t(6, 0), sensor=None)])
    out = dedupe.dedupe_windows(w)
    assert out.count() == 3
    assert sorted_rows(dedupe.dedupe_windows(out).collect()) == sorted_rows(out.collect())


def test_upsert_replaces_all_copies_and_is_idempotent(spark):
    target = window_frame(spark, [window(t(6, 0), sensor=1, warn=9), window(t(6, 0), sensor=1, warn=9),
                                  window(t(6, 0), sensor=1, warn=8), window(t(6, 1), sensor=1, warn=7),
                                  window(t(6, 1), sensor=1, warn=7), window(t(6, 0), sensor=None, warn=6)])
    incoming = window_frame(spark, [window(t(6, 0), sensor=1, warn=1), window(t(6, 0), sensor=None, warn=2),
                                    window(t(6, 2), sensor=2, warn=3)])
    once = merge.upsert_windows(target, incoming)
    got = sorted((norm(r.window_start)[1], r.sensor_id or -1, r.warning_count) for r in once.collect())
    m0, m1, m2 = (norm(t(6, m))[1] for m in (0, 1, 2))
    assert got == sorted([(m0, 1, 1), (m0, -1, 2), (m2, 2, 3), (m1, 1, 7), (m1, 1, 7)])
    twice = merge.upsert_windows(once, incoming)
    assert sorted_rows(twice.collect()) == sorted_rows(once.collect())


def test_reconcile_outcomes(spark):
    stored = window_frame(spark, [
        window(t(6, 0), sensor=1, temp=20.0), window(t(6, 0), sensor=1, temp=20.0),        # match, two copies
        window(t(6, 1), sensor=1, temp=NAN), window(t(6, 1), sensor=1, temp=21.0),         # two versions
        window(t(6, 2), sensor=None, temp=20.0 * (1 + 1e-12)),                              # within tolerance
        window(t(6, 3), sensor=1, temp=20.0, warn=1),                                       # count differs
        window(t(6, 4), sensor=1),                                                          # only stored
    ])
    recomputed = window_frame(spark, [window(t(6, 0), sensor=1, temp=20.0), window(t(6, 1), sensor=1, temp=21.0),
                                      window(t(6, 2), sensor=None, temp=20.0), window(t(6, 3), sensor=1, temp=20.0),
                                      window(t(6, 5), sensor=1)])
    got = {(norm(r.window_start)[1], r.sensor_id): (r.stored_rows, r.stored_versions, r.outcome)
           for r in merge.reconcile_windows(stored, recomputed).collect()}
    m = [norm(t(6, i))[1] for i in range(6)]
    assert got == {(m[0], 1): (2, 1, "match"), (m[1], 1): (2, 2, "differs"), (m[2], None): (1, 1, "match"),
                   (m[3], 1): (1, 1, "differs"), (m[4], 1): (1, 1, "only_stored"),
                   (m[5], 1): (0, 0, "only_recomputed")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_round_trip(spark, scale):
    data = os.path.join(data_root(), scale)
    source = read_readings(spark, data).where(F.col("status").isin("normal", "warning", "malfunction"))
    encoded = encode.encode_readings(source)
    as_messages = encoded.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                                 F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                 F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
                                 F.lit(0).alias("timestampType"))
    back = ingest.decode_records(as_messages, F.col("offset").alias("id"))
    assert sorted_rows(back.collect(), 17) == sorted_rows(source.collect(), 17)
    assert '"id"' not in encoded.first().value


def test_publish_writes_keyless_text(spark, tmp_path):
    out = str(tmp_path / "messages")
    feed.publish_readings_to_folder(spark, os.path.join(data_root(), "sf0.001"), out)
    lines = spark.read.text(out)
    assert lines.count() == read_readings(spark, os.path.join(data_root(), "sf0.001")).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_round_trip(spark, scale, tmp_path):
    data = os.path.join(data_root(), scale)
    path = str(tmp_path / "archive")
    back = feed.archive_readings_by_date(spark, data, path)
    src = archive.with_event_date(read_readings(spark, data))
    assert sorted_rows(back.collect(), 17) == sorted_rows(src.collect(), 17)
    folders = sorted(os.listdir(path))
    assert any(f.startswith("event_date=2026-03-02") for f in folders)
    pruned = archive.read_archive(spark, path).where(F.col("event_date") == "2026-03-02")
    assert "PartitionFilters: [isnotnull(event_date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_active_sensors_within_five_percent(spark):
    data = os.path.join(data_root(), "sf0.1")
    df = read_readings(spark, data)
    approx = {norm(r.minute_start)[1]: r.active_sensors for r in windows.active_sensors_per_minute(df).collect()}
    exact = df.where("timestamp is not null and sensor_id is not null").groupBy(
        F.window("timestamp", "1 minute").start.alias("m")).agg(F.count_distinct("sensor_id").alias("n"))
    exact = {norm(r.m)[1]: r.n for r in exact.collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_classifier_beats_majority_on_held_out_rows(spark):
    from envpulse.operators import classify

    prepared = classify.prepare(read_readings(spark, os.path.join(data_root(), "sf0.01"))).withColumn(
        "split", classify.holdout_split(20))
    model = classify.fit_alert_model(prepared.where("split = 'train'"))
    out = classify.score_alerts(model, prepared.where("split = 'test'"))
    test = out.select("actual_alert", "predicted_alert").collect()
    assert len(test) > 500
    acc = sum(r.actual_alert == r.predicted_alert for r in test) / len(test)
    majority = max(sum(r.actual_alert for r in test), sum(1 - r.actual_alert for r in test)) / len(test)
    tp = sum(r.actual_alert and r.predicted_alert for r in test)
    positives = sum(r.actual_alert for r in test)
    assert acc > majority
    assert tp / positives > 0.5


def test_classifier_job_scores_every_reading(spark):
    data = os.path.join(data_root(), "sf0.001")
    out = history.warning_classifier(spark, data)
    assert out.count() == read_readings(spark, data).count()
    assert out.where("alert_probability < 0 or alert_probability > 1").count() == 0


def test_classifier_scores_readings_where_they_lie_and_alike_however_stored(spark):
    from envpulse.operators import classify

    prepared = classify.prepare(read_readings(spark, os.path.join(data_root(), "sf0.001")))
    scores = lambda df: sorted((row.id, row.predicted_alert) for row in classify.score_held_out(df, 400).collect())
    assert scores(prepared) == scores(prepared.repartition(5, "sensor_id"))
    scored = classify.score_held_out(prepared, 400)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_archive_of_unordered_readings_has_few_files(spark, tmp_path):
    days = spark.range(4000).selectExpr("id", "timestamp_seconds(1700000000 + id % 20 * 86400) AS timestamp").repartition(16)
    archive.write_archive(days, str(tmp_path / "archive"))
    assert 20 <= len(list((tmp_path / "archive").rglob("*.parquet"))) <= 40


def test_slices_of_the_archive_prune_date_folders(spark, tmp_path):
    import contextlib
    import io

    from envpulse.operators import slices
    from tests.frames import t

    data = os.path.join(data_root(), "sf0.001")
    path = str(tmp_path / "archive")
    feed.archive_readings_by_date(spark, data, path)
    recent = slices.recent_readings(archive.read_archive(spark, path), t(7, 50))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        recent.explain()
    assert "PartitionFilters: [isnotnull(event_date" in out.getvalue() and ">= 2026-03-02" in out.getvalue()
    base = slices.recent_readings(read_readings(spark, data), t(7, 50))
    assert sorted_rows(recent.drop("event_date").collect()) == sorted_rows(base.collect())


def test_strict_constraint_mode_fails_on_real_violations(spark):
    data = os.path.join(data_root(), "sf0.01")
    assert history.check_reading_constraints(spark, data).count() > 0
    with pytest.raises(Exception, match="breaks"):
        history.enforce_reading_constraints(spark, data).collect()
