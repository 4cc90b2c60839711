"""A document quality score learned from preferences, after Bradley and Terry.

Of two documents, the one labelled good is preferred; the chance of that is the
logistic function of the difference of their scores. A score is a weighted sum of
features, so learning is logistic regression on feature differences of pairs.
All pairs count: their loss depends on two scores only, so rows of nearly equal
score are summed up by the tasks and these sums meet each other. Scores are then shifted so that the quantile of the training scores at the share
of bad documents gets the value of the decision threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.llm.cleaning import bind, capitals_of, count_of, words_of
from envpulse.llm.common import write_table

THRESHOLD = 0.3
PAIRS = 1_000_000


def features(text: Column) -> Column:
    """Numbers between 0 and about 1 that describe a text's form, as an array of doubles."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda count, most: F.least(count / length / most, F.lit(1.0))

    def of_words(words: Column) -> Column:
        count = F.greatest(F.size(words), F.lit(1))
        size = F.log1p(F.size(words))
        return bind(F.size(F.array_distinct(words)) / count, lambda distinct: F.array(distinct, size / 10, distinct * size / 10))

    def of_marks(marks: Column) -> Column:
        return F.array(
            share(count_of(marks, "#*$%&"), 0.02), share(count_of(marks, "#*$%&"), 0.2),
            share(count_of(marks, "|<>"), 0.02), share(count_of(marks, "|<>"), 0.2),
            share(count_of(marks, "!?"), 0.02), share(count_of(marks, "!?"), 0.2),
            share(capitals_of(marks), 0.1), share(capitals_of(marks), 1.0), share(count_of(marks, "0123456789"), 0.1),
            share(count_of(marks, ".,;:"), 0.1), share(count_of(marks, "\n"), 0.05),
        )

    # One pass over the text leaves the few characters that are counted.
    marks = F.regexp_replace(text, r"[^\p{Lu}0-9#*$%&|<>!?.,;:\n]+", "")
    values = F.concat(bind(marks, of_marks), bind(words_of(text), of_words))
    return F.transform(values, lambda value: value.cast("double"))


def _sums(batches: Iterable[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, pairs: int) -> dict[tuple[int, int], np.ndarray]:
    """Rows summed up by kind (1 good, 0 bad) and range of scores: their count, features and products of features, as one matrix."""
    width = np.abs(weights).sum() / pairs**0.5 or 1.0
    sums: dict[tuple[int, int], np.ndarray] = {}
    for values, good in batches:
        place = np.floor(values @ weights / width).astype(int) * 2 + good
        order = np.argsort(place, kind="stable")
        starts = np.flatnonzero(np.diff(place[order])) + 1
        rows = np.column_stack([np.ones(len(values)), values])[order]
        for key, part in zip(place[order[np.append(0, starts)]].tolist() if len(order) else [], np.split(rows, starts)):
            key = key % 2, key // 2
            sums[key] = sums.get(key, 0) + part.T @ part
    return sums


def _fit(sums_at: Callable[[np.ndarray], dict[tuple[int, int], np.ndarray]], size: int) -> np.ndarray:
    """The weights of least logistic loss over all pairs of a good and a bad row, from the sums of rows at given weights."""
    weights, penalty = np.zeros(size), 1e-3
    for _ in range(25):  # Newton's method
        sums = sorted(sums_at(weights).items(), key=lambda item: item[0])
        better, worse = (np.array([total for (kind, _), total in sums if kind == wanted]) for wanted in (1, 0))
        if not len(better) or not len(worse):
            return weights
        (n, x), (m, y) = ((part[:, 0, 0], part[:, 0, 1:]) for part in (better, worse))
        chance = 1 / (1 + np.exp(-np.clip((x @ weights / n)[:, None] - y @ weights / m, -30, 30)))
        miss, bend, pairs = chance - 1, chance * (1 - chance), n.sum() * m.sum()
        slope = ((miss @ m) @ x - (n @ miss) @ y) / pairs + penalty * weights
        mixed = x.T @ bend @ y
        own = np.tensordot(bend @ m, better[:, 1:, 1:], 1) + np.tensordot(n @ bend, worse[:, 1:, 1:], 1)
        step = np.linalg.solve((own - mixed - mixed.T) / pairs + penalty * np.eye(size), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_pairwise(values: np.ndarray, good: np.ndarray, pairs: int = PAIRS) -> np.ndarray:
    """Weights under which good rows tend to score above bad ones: logistic loss on the differences of all their pairs.

    Rows of nearly equal score meet the others together, in about ``pairs`` pairs of score ranges.
    """
    return _fit(lambda weights: _sums([(values, good)], weights, pairs), values.shape[1])


def fit_table(rows: DataFrame, size: int, pairs: int = PAIRS) -> np.ndarray:
    """``fit_pairwise`` over a table of ``values`` (arrays of ``size`` doubles) and ``good``; each step reads all its rows."""

    def sums_at(weights: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays = ((b.column(0).flatten().to_numpy().reshape(-1, size), b.column(1).to_numpy(False)) for b in batches)
            sums = _sums(arrays, weights, pairs)
            columns = [pa.array([key[at] for key in sums], pa.int64()) for at in (0, 1)]
            columns.append(pa.array([total.ravel() for total in sums.values()], pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays(columns, ["kind", "place", "sums"])

        parts = rows.select("values", "good").mapInArrow(run, "kind long, place long, sums array<double>")
        total = Summarizer.sum(array_to_vector("sums")).alias("total")
        found = parts.groupBy("kind", "place").agg(total).collect()
        return {(row.kind, row.place): row.total.toArray().reshape(size + 1, -1) for row in found}

    return _fit(sums_at, size)


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """Weights and shift of the score, learned from all documents with a ``quality`` in ``labels`` (1 good, 0 bad).

    Of rows with one id, one counts. Null labels are left out; with labels of one
    kind only, all scores are equal.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    # Features are taken before the join, which then moves a few numbers per document and no text.
    described = docs.select("doc_id", features(F.col("text")).alias("values")).join(known, "doc_id")
    row = F.struct("values", (F.col("quality") == 1).alias("good"))
    rows = write_table(described.groupBy("doc_id").agg(F.min(row).alias("row")).select("row.*"), "features")
    first = rows.first()
    if first is None:
        return [], 0.0
    # Sums differ in their last digits with the order of tasks; rounding keeps that out of the scores.
    weights = fit_table(rows, len(first["values"])).round(6).tolist()
    bad = rows.agg(F.avg((~F.col("good")).cast("int"))).first()[0]
    # Rounded totals have few distinct values, which bounds what the exact quantile holds.
    cut = rows.agg(F.percentile(F.round(_total(F.col("values"), weights), 3), bad)).first()[0]
    return weights, float(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)


def _total(values: Column, weights: list[float]) -> Column:
    weighted = F.zip_with(values, F.array(*map(F.lit, weights)), lambda value, weight: value * weight)
    return F.aggregate(weighted, F.lit(0.0), lambda all, value: all + value)


def score(text: Column, weights: list[float], shift: float) -> Column:
    """The score of a text, from 0 to 1; from ``THRESHOLD`` on it counts as good."""
    total = _total(features(text), weights) if weights else F.lit(0.0)
    return 1 / (1 + F.exp(-(total + shift)))
