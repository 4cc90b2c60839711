"""Hard negatives: for each anchor vector and its best partners of the same label, the nearest vectors of other labels.

Scores are exact integer inner products. Vectors become integers once. For every
group of eight dimensions, the sums of all 256 subsets of an anchor's values are
tabled; a candidate's bits of one weight in these dimensions form a byte that looks
up its share of the score, and the shares are added up weight by weight.

Anchors and candidates meet in cells of bounded size, each one task's work. A cell
returns only its best rows per anchor, which Spark then ranks over all cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.common import write_table

#: Rows of one cell, and candidates scored at once, which keeps sums in the processor's cache.
CELL_ANCHORS, CELL_CANDIDATES, TILE = 1024, 65_536, 2048
#: Components of this size or more would let scores leave 64 bits.
LARGEST = 2.0**20


def whole_numbers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with components as whole numbers of 1/``scale``, rounded down.

    Rows take no part if their id, label or vector is null or a component is null,
    NaN or infinite. Of rows that repeat an id, the one with the least label and
    vector counts. A component of 2^20 or more in size fails the job.
    """
    value = lambda x: x.cast("double")
    usable = lambda x: F.coalesce(~F.isnan(value(x)) & (F.abs(value(x)) != float("inf")), F.lit(False))
    rows = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", usable)
    )
    large = F.raise_error(F.lit("a component is too large for exact scores")).cast("int")
    number = lambda x: F.when(F.abs(value(x)) < LARGEST, F.floor(value(x) * scale).cast("int")).otherwise(large)
    row = F.struct("label", F.transform("embedding", number).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.label", "row.vector")


def matrices(*sides: pa.Table) -> list[np.ndarray]:
    """The vectors of both sides as rows of one length, filled up with zeros to a multiple of eight dimensions."""
    columns = [side.column("vector").combine_chunks() for side in sides]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = -(-max(int(found.max(initial=0)) for found in lengths) // 8) * 8
    filled = [np.zeros((len(found), width), np.int64) for found in lengths]
    for rows, column, found in zip(filled, columns, lengths):
        rows[np.arange(width) < found[:, None]] = column.flatten().to_numpy()
    return filled


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight dimensions and byte, the sum of each anchor's values in the dimensions whose bit is set."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for dimension in range(8):
        sums = np.concatenate([sums, sums + groups[:, dimension, None]], axis=1)
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The candidates' bits by weight, highest first: one byte per group of eight dimensions. The highest bit is the sign."""
    bits = int(np.abs(candidates).max(initial=0)).bit_length() + 1
    weights = np.arange(bits - 1, -1, -1)[:, None, None]
    return np.packbits((candidates >> weights & 1).astype(np.uint8), axis=2, bitorder="little")


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns)."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    share = np.empty_like(total)
    for weight, plane in enumerate(planes):
        total += total
        for group, table in enumerate(sums):
            np.take(table, plane[:, group], axis=0, out=share, mode="clip")
            total += share
        if weight == 0:
            np.negative(total, out=total)
    return total


def all_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) and candidates (columns), in 32 bits where these are enough."""
    most = np.abs(anchors).sum(axis=1).max(initial=0) * 2 * (np.abs(candidates).max(initial=0) + 1)
    sums = subset_sums(anchors.astype(np.int32 if most < 2**31 else np.int64))
    planes = bit_planes(candidates)
    found = np.empty((len(anchors), len(candidates)), np.int64)
    for at in range(0, len(candidates), TILE):
        found[:, at:at + TILE] = scores(sums, planes[:, at:at + TILE]).T
    return found


def _cells(anchors: DataFrame, vectors: DataFrame, pick: Callable) -> DataFrame:
    """Let every anchor meet every vector, in cells.

    ``pick(anchor, scores, ids, labels)`` gets one anchor's row and a cell's vectors,
    ordered by id, and returns the places of the vectors to keep with a tag each.
    The two sides must be tables of their own: Spark mixes up the columns of a table
    that is grouped with itself.
    """
    count = lambda side, rows: math.ceil(side.count() / rows) or 1
    columns = count(anchors, CELL_ANCHORS)
    rows = max(count(vectors, CELL_CANDIDATES), vectors.sparkSession.sparkContext.defaultParallelism)

    def place(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        dealt = side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int"))
        spread = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))))
        return spread.repartition(2 * columns * rows, "row", "column").groupBy("row", "column")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty((4, 0), np.int64)]
        if not left.num_rows or not right.num_rows:
            return pa.table(dict(zip(names, found[0])))
        right = right.sort_by("vec_id")
        own, others = matrices(left, right)
        ids, labels = (right.column(name).to_numpy() for name in ("vec_id", "label"))
        for at in range(0, len(own), 64):
            anchors = left.select([name for name in left.column_names if name != "vector"]).slice(at, 64).to_pylist()
            for anchor, row in zip(anchors, all_scores(own[at:at + 64], others)):
                places, tags = pick(anchor, row, ids, labels)
                found.append(np.stack([np.full(len(places), anchor["vec_id"]), tags, ids[places], row[places]]))
        return pa.table(dict(zip(names, np.concatenate(found, axis=1))))

    names = ("anchor_id", "tag", "vec_id", "score")
    left = place(anchors, "column", columns, "row", rows)
    return left.cogroup(place(vectors, "row", rows, "column", columns)).applyInArrow(
        meet, ", ".join(f"{name} long" for name in names)
    )


def _best(found: DataFrame, count: int, *group: str) -> DataFrame:
    """The ``count`` best rows of each group over all cells, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def positives(vectors: DataFrame, anchors: DataFrame, count: int = 5) -> DataFrame:
    """The anchors with ``positives``, their ``count`` best other vectors of the same label as ``id`` and ``score``."""

    def pick(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        places = places[np.argsort(-scores[places], kind="stable")[:count]]
        return places, places * 0

    best = _best(_cells(anchors, vectors, pick), count, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id"))
    return anchors.join(best.agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")), "vec_id")


def hard_negatives(embeddings: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Per anchor and positive, the best vectors of other labels that score ``percent`` of the positive's score.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored, and ``whole_numbers`` says which rows take part. ``is_anchor`` chooses
    the anchors by ``vec_id`` and ``label``. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; higher scores come first, equal
    ones by id. Vectors of unequal length count as filled up with zeros. An anchor
    without positives or fitting negatives gives no row.
    """
    low, high = percent
    vectors = write_table(whole_numbers(embeddings), "whole-number-vectors")
    anchors = write_table(vectors.where(is_anchor), "anchors")
    anchors = write_table(positives(vectors, anchors, n_positives), "anchors-with-positives")

    def pick(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        goals = np.array([positive["score"] for positive in anchor["positives"]])
        usable = (labels != anchor["label"]) & (100 * scores <= high * goals.max()) & (100 * scores >= low * goals.min())
        places = np.flatnonzero(usable)
        places = places[np.argsort(-scores[places], kind="stable")]
        found = 100 * scores[places]
        kept = [np.empty((2, 0), np.int64)]
        for tag, goal in enumerate(goals):
            first = np.searchsorted(-found, -high * goal)
            fits = places[first:first + n_negatives][found[first:first + n_negatives] >= low * goal]
            kept.append(np.stack([fits, np.full(len(fits), tag)]))
        return tuple(np.concatenate(kept, axis=1))

    found = _cells(anchors, vectors, pick)
    best = _best(found, n_negatives, "anchor_id", "tag")
    goals = anchors.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("tag", "positive"))
    return best.join(goals, ["anchor_id", "tag"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
