"""Keyed merge and reconciliation of window tables.

The window key is (window_start, sensor_id), where a NULL sensor id matches a
NULL sensor id. Both operations are one shuffle join on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite
from envpulse.schemas import WINDOW_COLUMNS

KEY = ("window_start", "sensor_id")
AVERAGES = ("avg_temp", "avg_humidity", "avg_co2", "avg_battery")


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    return (left["window_start"] == right["window_start"]) & left["sensor_id"].eqNullSafe(right["sensor_id"])


def upsert_windows(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` windows into ``target`` by key.

    Every incoming row appears once; target rows whose key has no incoming row
    are kept as stored, copies included; target rows whose key has an incoming
    row are all replaced by it. Merging the same incoming rows again changes
    nothing.
    """
    inc = incoming.select(*WINDOW_COLUMNS)
    keys = inc.select(*KEY)
    kept = target.join(keys, _key_match(target, keys), "left_anti").select(*WINDOW_COLUMNS)
    return kept.unionByName(inc)


def _same_value(a: Column, b: Column, rel_tol: float) -> Column:
    """Equal, or finite and within a relative tolerance; both NULL or both NaN also count as equal."""
    close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return (
        F.when(a.isNull() & b.isNull(), F.lit(True))
        .when(a.isNull() | b.isNull(), F.lit(False))
        .when(F.isnan(a) & F.isnan(b), F.lit(True))
        .when(F.isnan(a) | F.isnan(b), F.lit(False))
        .when(a == b, F.lit(True))
        .otherwise(is_finite(a) & is_finite(b) & close)
    )


def _null_safe_key(df: DataFrame) -> DataFrame:
    """Add the window key as plain columns that compare NULL sensor ids as equal.

    Joining and grouping on the same plain columns lets the join reuse the
    partitioning of the aggregation before it instead of shuffling again.
    """
    return df.withColumn("_k_sensor", F.coalesce(F.col("sensor_id"), F.lit(-(2**31)))).withColumn(
        "_k_null", F.col("sensor_id").isNull())


def reconcile_windows(stored: DataFrame, recomputed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Classify every (window_start, sensor_id) of either table.

    stored_rows counts stored rows with the key (copies included);
    stored_versions counts the distinct ones. outcome is only_stored,
    only_recomputed, match (one stored version equal to the recomputed row:
    equal counts, averages equal within ``rel_tol``, both NULL or both NaN) or
    differs.
    """
    key = ["window_start", "_k_sensor", "_k_null"]
    values = [c for c in WINDOW_COLUMNS[3:]]
    versions = (_null_safe_key(stored.groupBy(*WINDOW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
                .groupBy(*key).agg(F.first("sensor_id").alias("s_sensor_id"),
                                   F.sum("_copies").alias("stored_rows"), F.count(F.lit(1)).alias("stored_versions"),
                                   *[F.first(c).alias(f"s_{c}") for c in values]))
    rec = _null_safe_key(recomputed).select(*key, F.col("sensor_id").alias("r_sensor_id"),
                                            *[F.col(c).alias(f"r_{c}") for c in values], F.lit(True).alias("_rec"))
    joined = versions.join(rec, key, "full_outer")
    same = F.lit(True)
    for c in ("warning_count", "malfunction_count"):
        same = same & F.coalesce(F.col(f"s_{c}") == F.col(f"r_{c}"), F.lit(False))
    for c in AVERAGES:
        same = same & _same_value(F.col(f"s_{c}"), F.col(f"r_{c}"), rel_tol)
    outcome = (F.when(F.col("_rec").isNull(), F.lit("only_stored"))
               .when(F.col("stored_rows").isNull(), F.lit("only_recomputed"))
               .when((F.col("stored_versions") == 1) & same, F.lit("match"))
               .otherwise(F.lit("differs")))
    return joined.select(
        "window_start",
        F.when(F.col("_rec").isNull(), F.col("s_sensor_id")).otherwise(F.col("r_sensor_id")).alias("sensor_id"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce(F.col("stored_versions"), F.lit(0)).cast("long").alias("stored_versions"),
        outcome.alias("outcome"),
    )
