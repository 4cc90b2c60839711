"""Quantiles of any recent time range, from small summaries stored per minute."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite
from envpulse.functions.timeutil import as_utc, ts_literal
from envpulse.schemas import MEASURES

#: Size of a summary: about 10 KB, and a rank error far below one percent.
ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def minute_sketches(readings: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per UTC minute and metric, a mergeable quantile sketch of its finite values; its size doesn't grow with them."""
    minute = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / 60_000_000) * 60_000_000)
    finite = lambda name: F.when(is_finite(F.col(name)), F.col(name))
    sketches = readings.where(F.col("timestamp").isNotNull()).groupBy(minute.alias("minute")).agg(
        *[F.when(F.count(finite(m)) > 0, F.kll_sketch_agg_double(finite(m), F.lit(accuracy))).alias(m) for m in MEASURES])
    return sketches.unpivot("minute", MEASURES, "metric", "sketch").where("sketch IS NOT NULL")


def lookback_quantiles(sketches: DataFrame, as_of: datetime, longest: int = 60) -> DataFrame:
    """Quantiles of every lookback of 1 to ``longest`` minutes before ``as_of``, a whole minute, with no upper bound.

    Reads the stored summaries only. Each minute belongs to all lookbacks that
    reach back to it.
    """
    if as_utc(as_of).replace(second=0, microsecond=0) != as_utc(as_of):
        raise ValueError(f"summaries are kept per whole minute, so as_of must be one, got {as_of}")
    age = F.ceil((F.unix_micros(ts_literal(as_of)) - F.unix_micros("minute")) / 60_000_000)
    recent = sketches.where(F.col("minute") >= ts_literal(as_utc(as_of) - timedelta(minutes=longest)))
    shared = recent.select("metric", "sketch", F.explode(F.sequence(F.greatest(age, F.lit(1)), F.lit(longest))).alias("lookback_minutes"))
    merged = shared.groupBy(F.col("lookback_minutes").cast("int").alias("lookback_minutes"), "metric").agg(
        F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    return merged.select("lookback_minutes", "metric", F.kll_sketch_get_n_double("sketch").alias("readings"),
                         *[quantile(rank).alias(name) for name, rank in QUANTILES.items()])
