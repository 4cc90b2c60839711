"""Exact copies, hard negatives and the prefix tree against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from envpulse.llm import copies, negatives, prefixes

DOCS = "doc_id long, text string, digest string, run int, best string"
VECTORS = "vec_id long, embedding array<double>, label int, row int, score string"
TURNS = "conv_id long, turn long, role string, text string, node string, place int"


def expected_copies(rows):
    groups = {}
    for doc_id, text in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id is None, doc_id or 0, doc_id))
    found = []
    for content, members in groups.items():
        members.sort()
        digest = hashlib.sha256(content.encode()).hexdigest()
        found += [(m[3], members[0][3], len(members), at == 0, digest) for at, m in enumerate(members)]
    return sorted(found, key=str)


ODD_TEXTS = [
    (1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "ab"), (6, "a  b"), (7, "a b"), (8, "é 漢" * 50_000), (9, "é漢" * 50_000),
    (10, "ab"), (10, "ab"), (10, "a b c"), (None, "ab"), (None, "lone"), (None, "lone"), (11, "A b"), *((n, "copy") for n in range(20, 60)),
]


@pytest.mark.parametrize("run_rows", [1, 3, 65_536])
def test_copies_equal_grouping_whole_texts(spark, run_rows):
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in ODD_TEXTS], DOCS)
    found = copies.exact_copies(docs, run_rows).collect()
    assert sorted(map(tuple, found), key=str) == expected_copies(ODD_TEXTS)


def test_copies_with_a_shared_digest_stay_apart(spark):
    rows = [(n, f"text {n // 3}") for n in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = copies.exact_copies(docs, 4, digest=lambda content: F.substring(F.sha2(content, 256), 1, 0)).collect()
    assert sorted(row[:4] for row in found) == [(n, n // 3 * 3, 3, n % 3 == 0) for n in range(30)]


def test_copies_of_no_documents(spark):
    assert copies.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_read_their_texts_once_and_stay_in_the_engine(spark):
    found = copies.exact_copies(spark.createDataFrame([(*row, "x", 1, "y") for row in ODD_TEXTS], DOCS))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan and "Python" not in plan and "Arrow" not in plan


def expected_negatives(rows, every, n_positives, n_negatives, low, high):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), vec_id, kind) for vec_id, (kind, other) in usable.items())
        for score, positive, _ in [row for row in ranked if row[2] == label and row[1] != anchor][:n_positives]:
            fits = [row for row in ranked if row[2] != label and low * -score <= 100 * -row[0] <= high * -score]
            found += [(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(fits[:n_negatives], 1)]
    return sorted(found)


def test_negatives_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CELL_ANCHORS", 16)
    monkeypatch.setattr(negatives, "CELL_CANDIDATES", 40)
    rng = random.Random(3)
    vector = lambda size=12: [rng.choice([-1.5, -0.25, 0.1, 0.125, 0.4, 2.0]) for _ in range(size)]
    rows = [(n, vector(), n % 4) for n in range(400)]
    rows += [(500, None, 1), (501, vector(), None), (None, vector(), 1), (502, [None, 1.0], 1), (503, [float("nan")], 1)]
    rows += [(504, [float("inf")], 1), (505, [], 1), (506, vector(3), 2), (507, vector(30), 2), (508, [900_000.0, -900_000.0], 3)]
    rows += [(0, vector(), 3), rows[7], *((n, rows[1][1], 1) for n in range(600, 620))]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], VECTORS)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, 4, 3, (40, 90))
    expected = expected_negatives(rows, 10, 4, 3, 40, 90)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 300


def test_table_scores_equal_inner_products():
    rng = np.random.default_rng(1)
    for size in (1, 200, 2**27):
        anchors, others = rng.integers(-size, size + 1, (5, 16)), rng.integers(-size, size + 1, (3000, 16))
        assert (negatives.all_scores(anchors, others) == anchors @ others.T).all()


def test_negatives_of_no_vectors_and_of_too_large_ones(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(empty, F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too large"):
        negatives.hard_negatives(spark.createDataFrame([(1, [2.0**21], 1, 1, "")], VECTORS), F.lit(True)).collect()


def expected_tree(sequences):
    members = {}
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved, found = {}, {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[child] for child in below) or 1
        saved[path] = sum(saved[child] for child in below)
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children.setdefault(path[:-1], []).append(path)
        ends = ",".join(str(n) for n in sorted(members[path]) if len(sequences[n]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        found.append((min(members[path]), len(path), parent, len(members[path]), len(below), leaves[path], saved[path],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def test_tree_equals_walking_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "CHUNK", 3)
    rng = random.Random(5)
    sequences = {n: [(rng.choice(["user", ""]), rng.choice(["", "é", "yes"])) for _ in range(rng.choice([0, 1, 2, 7, 8, 9]))] for n in range(80)}
    long = [("user", f"turn {n}") for n in range(50)]
    sequences |= {100: long, 101: long[:16], 102: long[:33] + [("user", "other")], 103: long, -4: long[:8], 104: [("user", "x" * 100_000)]}
    rows = [(n, at if at else None, role or None, text or None, "", 1) for n, turns in sequences.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "", 1)], TURNS)
    ids = spark.createDataFrame([(n,) for n in [*sequences, None]], "conv_id long")
    assert sorted(map(tuple, prefixes.prefix_tree(turns, ids).collect())) == expected_tree(sequences)


def test_tree_keeps_repeated_turns_and_knows_no_node_without_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "", 1)] * 2 + [(2, 0, "user", "a", "", 1)], TURNS)
    found = sorted(map(tuple, prefixes.prefix_tree(turns).collect()))
    assert found == expected_tree({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefixes.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
