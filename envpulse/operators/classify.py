"""A learned anomaly flag: predict warning or malfunction status from a reading's measures.

Devices that do not self-report their status can still be flagged. Training
and scoring are Spark ML stages, distributed over the reading table.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.functions.numeric import is_finite
from envpulse.schemas import MEASURES

FEATURES = list(MEASURES)
#: Most readings that the two models learn from together.
TRAINING_ROWS = 500_000


def alert_label() -> F.Column:
    """1.0 for a warning or malfunction reading, else 0.0."""
    return F.col("status").isin("warning", "malfunction").cast("double")


def holdout_split(test_percent: int = 20) -> F.Column:
    """For evaluation: a deterministic split by id hash, 'test' for about ``test_percent`` % of readings."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def prepare(readings: DataFrame) -> DataFrame:
    """Measures as features (NaN and infinities become missing) and the alert label."""
    feats = [F.when(is_finite(F.col(m)), F.col(m)).alias(f"f_{m}") for m in FEATURES]
    return readings.select("id", "sensor_id", "timestamp", "status", *feats, alert_label().alias("label"))


def fit_alert_model(prepared: DataFrame, num_trees: int = 20, max_depth: int = 6, seed: int = 7) -> PipelineModel:
    """Fit imputation (medians of the given rows) and a random forest on the given rows."""
    inputs = [f"f_{m}" for m in FEATURES]
    imputed = [f"i_{m}" for m in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=inputs, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees,
                               maxDepth=max_depth, seed=seed),
    ])
    return pipeline.fit(prepared)


def score_alerts(model: PipelineModel, prepared: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per reading: the actual alert label and the predicted alert probability and flag."""
    scored = model.transform(prepared)
    prob = vector_to_array("probability")[1]
    return scored.select("id", "sensor_id", "timestamp", "status", F.col("label").cast("int").alias("actual_alert"),
                         prob.alias("alert_probability"),
                         (prob >= F.lit(threshold)).cast("int").alias("predicted_alert"))


def training_sample(prepared: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` readings chosen by id hash, or all if there are fewer.

    Bootstrap samples and split candidates depend on how rows lie in partitions, so
    the sample goes by id hash into a fixed number of them, in order: the same
    readings give the same model however they are stored.
    """
    share = min(1.0, rows / max(prepared.count(), 1))
    chosen = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1_000_000)) < F.lit(math.ceil(share * 1_000_000))
    return prepared.where(chosen).repartition(16, "id").sortWithinPartitions("id", "timestamp")


def score_held_out(prepared: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every reading with a model that has not seen it.

    Readings are halved by id hash; each half is scored, where it lies, by a model
    fitted on a bounded sample of the other half.
    """
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))
    sample = training_sample(prepared, rows).persist()
    first, second = (fit_alert_model(sample.where(half == part)) for part in (0, 1))
    sample.unpersist()
    return score_alerts(second, prepared.where(half == 0)).union(score_alerts(first, prepared.where(half == 1)))
