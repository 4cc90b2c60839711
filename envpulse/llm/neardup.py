"""Near-duplicate groups by b-bit MinHash.

Documents link when their sets of five-word shingles are similar enough; groups
are what links connect. Texts with equal sets first become one class, so exact
copies cost nothing later. Of every class's minima, whole values make the band
keys that name candidates, and the low two bits of each, packed, estimate the
similarity of candidates by counting equal bit pairs. Whatever the estimate
leaves possible is confirmed on full sets.

Groups of similar texts can be large, so their pairs are never formed as rows.
Per band bucket, a spanning forest of the pairs that may link is enough to find
the clusters outside which no link is possible. Each cluster is then confirmed
where its texts meet, again keeping only the links that connect something new.
Large buckets and clusters are cut into blocks of bounded size. Each block is
compared within itself and with a few pivots, which already joins most of a large
group of copies; only members outside the largest part are then compared with all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.common import schema_of, slices, utf8_values, write_table

SHINGLE = 5
MINIMA, BANDS = 256, 32
# Standard errors by which an estimate may fall short before a pair is given up.
DOUBT = 4.0
BLOCK = 512
PIVOTS = 64
# Shingles from which on a text counts as more than one member of a block.
LONG = 2048
MULTIPLIERS = np.random.default_rng(85).integers(0, 2**31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = np.random.default_rng(58).integers(0, 2**32, MINIMA, np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen before; emptied when large."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of five words, without regard to the case of A-Z.

    A shorter text is one shingle; one without words has none.
    """
    if len(_hashes) > 500_000:
        _hashes.clear()
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ hashes[at:at + count]) * MIX
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        values = (short[at:at + 512, None] ^ OFFSETS) * MULTIPLIERS
        np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, -1).T.astype(np.uint64):
        keys = (keys ^ (keys >> np.uint64(29)) ^ column) * MIX
    return keys.view(np.int64)


def low_bits(least: np.ndarray) -> bytes:
    """The low two bits of all minima, packed."""
    quads = (least & 3).astype(np.uint8).reshape(-1, 4)
    return (quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6).tobytes()


def estimates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of packed signatures, corrected for the quarter of unequal minima whose bits agree."""
    differing = left[:, None] ^ right[None]
    differing = np.bitwise_count((differing | differing >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return 1 - differing.sum(axis=2, dtype=np.int32) / (0.75 * MINIMA)


def least_estimate(percent: int) -> float:
    """The lowest estimate that a pair of the wanted similarity may get."""
    agree = 0.25 + 0.75 * percent / 100
    return percent / 100 - DOUBT * (agree * (1 - agree) / MINIMA) ** 0.5 / 0.75


class ShingleSets:
    """Shingle sets that are compared with each other, as numbers of the distinct shingles among them."""

    def __init__(self, sets: dict[int, np.ndarray]):
        sizes = np.array([len(part) for part in sets.values()], int)
        known, numbers = np.unique(np.concatenate(list(sets.values())), return_inverse=True)
        self.numbers = dict(zip(sets, np.split(numbers.astype(np.int32), np.cumsum(sizes)[:-1])))
        self.marks = np.zeros(len(known), bool)

    def similar(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which ``others`` share at least ``percent`` of their union with set ``one``."""
        own, parts = self.numbers[one], [self.numbers[other] for other in others.tolist()]
        sizes = np.array([len(part) for part in parts], int)
        fits = 100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own))
        if fits.any():
            chosen, sizes = np.flatnonzero(fits), sizes[fits]
            self.marks[own] = True
            shared = self.marks[np.concatenate([parts[at] for at in chosen.tolist()])]
            self.marks[own] = False
            common = np.add.reduceat(shared, np.cumsum(sizes) - sizes, dtype=np.int64)
            fits[chosen] = 100 * common >= percent * (sizes + len(own) - common)
        return fits


def signatures(docs: DataFrame) -> DataFrame:
    """Per document its whole row as ``record``, then ``row_id, n_shingles, digest, bits, bands``; the last three null without words."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, digests, bits, bands = [], [], [], []
            for text in utf8_values(batch.column(0).field("text")):
                shingles = shingle_set(text)
                least = minima(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                digests.append(None if least is None else xxhash.xxh3_128_digest(shingles.tobytes()))
                bits.append(None if least is None else low_bits(least))
                bands.append(None if least is None else band_keys(least))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bits, pa.binary())]
            columns.append(pa.array(bands, pa.list_(pa.int64())))
            names = ["record", "row_id", "n_shingles", "digest", "bits", "bands"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    rows = docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("row_id"))
    columns = "row_id long, n_shingles long, digest binary, bits binary, bands array<long>"
    return rows.mapInArrow(sign, schema_of(docs, columns, record=None))


def _links(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs that may link, or that do where the rows carry texts.

    Rows of side 0 are compared with those of side 1, rows of side 2 with both and
    with each other. Rows of one ``root`` are known to be connected.
    """
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(table.num_rows, -1)
    ids, side, root = (table.column(name).to_numpy() for name in ("class_id", "side", "root"))
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    found = [(np.empty(0, int), np.empty(0, int))]
    for at in range(0, len(left), 128):
        some = left[at:at + 128]
        a, b = np.nonzero((estimates(bits[some], bits[right]) >= least_estimate(percent)) & (root[some][:, None] != root[right]))
        once = (side[some[a]] != side[right[b]]) | (some[a] < right[b])
        found.append((some[a][once], right[b][once]))
    a, b = map(np.concatenate, zip(*found))
    sets = None
    if "text" in table.column_names and len(a):
        texts = table.column("text")
        sets = ShingleSets({row: shingle_set(texts[row].as_py().encode()) for row in np.unique([a, b]).tolist()})
    part, starts = np.unique(root, return_inverse=True)[1], np.flatnonzero(np.diff(a, prepend=-1))
    kept = [(np.empty(0, int), np.empty(0, int))]
    for one, others in zip(a[starts].tolist(), np.split(b, starts[1:])):
        others = others[part[others] != part[one]]
        if sets and len(others):
            others = others[sets.similar(one, others, percent)]
        if len(others):
            joined, first = np.unique(part[others], return_index=True)
            kept.append((np.full(len(first), one), others[first]))
            part[np.isin(part, joined)] = part[one]
    a, b = map(np.concatenate, zip(*kept))
    return ids[a], ids[b]


def _compared(placed: DataFrame, percent: int) -> DataFrame:
    """Distinct links ``a``, ``b`` that span what can be linked among the rows of each ``bucket`` and ``cell``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(part.num_rows for part in held) < 2 * BLOCK:
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            columns = np.stack([table.column(name).to_numpy() for name in ("bucket", "cell")])
            edges = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist()]
            if batch is None:
                edges.append(table.num_rows)  # else the last group may go on
            for start, end in zip(edges, edges[1:]):
                if end - start > 1:
                    a, b = _links(table.slice(start, end - start), percent)
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
            held = [] if batch is None else table.slice(edges[-1]).to_batches()

    columns = ["bucket", "cell", "side", "class_id", "root", "bits", *(["text"] if "text" in placed.columns else [])]
    rows = placed.select(*columns).repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    return rows.mapInArrow(run, "a long, b long").distinct()


def _components(members: DataFrame, details: DataFrame, percent: int) -> DataFrame:
    """``class_id`` and ``root`` of all members that links connect, where only members of one ``bucket`` can link.

    ``members`` has ``bucket, class_id, n_shingles``; ``details`` has, by
    ``class_id``, ``bits`` and, to confirm links, ``text``. Work grows with a
    bucket's size times the number of blocks that its largest part leaves over.
    """
    load = F.ceil(F.sum(F.greatest(F.lit(1.0), F.col("n_shingles") / LONG))).alias("size")
    sizes = write_table(members.groupBy("bucket").agg(load), "sizes")
    blocks_of = lambda size: F.ceil(size / BLOCK)
    part_of = lambda blocks: F.pmod(F.xxhash64("class_id"), blocks)

    blocks = blocks_of(F.col("size"))
    pivot = F.pmod(F.xxhash64("class_id", F.lit("pivot")), "size") < PIVOTS
    cells = F.when(pivot, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array("block"))
    placed = members.join(sizes, "bucket").join(details, "class_id").withColumn("block", part_of(blocks))
    placed = placed.withColumn("cell", F.explode(cells)).withColumn("root", F.col("class_id"))
    roots = connected(_compared(placed.withColumn("side", F.when(F.col("cell") == F.col("block"), 2).otherwise(1)), percent))

    large = sizes.where(F.col("size") > BLOCK).select("bucket")
    if large.isEmpty():
        return roots
    known = members.join(large, "bucket").join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    known = write_table(known, "parts")
    parts = known.groupBy("bucket", "root").agg(load)
    main = F.max(F.struct("size", "root")).alias("main")
    open_ = parts.groupBy("bucket").agg(main, F.sum("size").alias("all")).where("all > main.size")
    rest, whole = blocks_of(F.col("all") - F.col("main.size")), blocks_of(F.col("main.size"))
    inside = F.col("root") == F.col("main.root")
    placed = known.join(open_, "bucket").select(
        *known.columns, rest.alias("rest"), (rest + whole).alias("blocks"), inside.alias("inside"),
        F.when(inside, rest + part_of(whole)).otherwise(part_of(rest)).alias("block"),
    )
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("inside"), F.col("rest")).otherwise(F.col("blocks")) - 1)
    placed = placed.join(details, "class_id").withColumn("other", F.explode(others))
    first, second = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(first == second, 2).when(F.col("block") == first, 0).otherwise(1)
    more = _compared(placed.withColumn("cell", first * F.col("blocks") + second).withColumn("side", side), percent)
    return connected(roots.where("class_id != root").select(F.col("class_id").alias("a"), F.col("root").alias("b")).union(more))


def connected(links: DataFrame) -> DataFrame:
    """``class_id`` and ``root`` for every end of the links ``a``, ``b``; equal roots mean connected.

    Each round, every node joins its neighbour (or itself) with the least hash,
    and the graph of the nodes joined to takes the place of the last one. Few
    rounds suffice, and a node with many links is only ever pre-aggregated.
    """
    edges = write_table(links.select("a", "b").union(links.select("b", "a")), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda name: F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("node"))
        best = edges.groupBy("a").agg(F.least(F.min(rank("b")), F.first(rank("a"))).alias("best"))
        joined = write_table(best.select(F.col("a").alias("node"), F.col("best.node").alias("next")), "joined")
        steps.append(joined)
        ends = lambda name: joined.select(F.col("node").alias(name), F.col("next").alias(f"next_{name}"))
        moved = edges.join(ends("a"), "a").join(ends("b"), "b").select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))
        edges = write_table(moved.where("a != b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("class_id"), F.col("b").alias("root")).limit(0)
    roots = steps.pop().select("node", F.col("next").alias("root"))
    for step in reversed(steps):
        above = roots.withColumnRenamed("node", "next")
        roots = step.join(above, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return write_table(roots.withColumnRenamed("node", "class_id"), "roots")


def _picked(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The ``rows`` whose ``class_id`` is among ``members``.

    One number marks the wanted ones of 64 ids in a row. So few numbers can be sent
    to where the rows lie, and rows that are not wanted are never moved.
    """
    block, place = F.shiftright("class_id", 6).alias("block"), F.expr("int(class_id & 63)")
    marks = members.groupBy(block).agg(F.bit_or(F.expr("shiftleft(1L, int(class_id & 63))")).alias("marks"))
    found = rows.withColumn("block", block).join(write_table(marks, "marks"), "block")
    return found.where(F.getbit("marks", place) == 1).select(rows.columns)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document (``doc_id``, ``text``).

    Two documents link when their shingle sets share at least ``percent`` of
    their union. Returns one row per input row: ``record`` (all its columns),
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to)
    and ``kept``, true for one row of each group. Texts without words are empty
    sets, linked with nothing and kept. Rows with null ids take part, but a group
    keeps one only if it has no other.
    """
    signed = write_table(signatures(docs), "signatures").withColumn("doc_id", F.col("record.doc_id"))
    keeper = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("keeper")
    worded = signed.where("digest is not null")
    # A class goes by the row id of its first text, whose signature and words stand for all.
    first = F.min("row_id").alias("class_id")
    classes = write_table(worded.groupBy("digest").agg(keeper, first, F.first("n_shingles").alias("n_shingles")), "classes")

    signs = signed.withColumnRenamed("row_id", "class_id")
    banded = _picked(signs.select("class_id", "bands"), classes).select("class_id", F.explode("bands").alias("bucket"))
    # Most keys belong to one class only. Counting where a key's rows meet moves each row once.
    shared = banded.withColumn("rows", F.count("*").over(Window.partitionBy("bucket"))).where("rows > 1")
    # Only signatures are compared in a bucket, so long texts weigh no more than others there.
    shared = write_table(shared.select("class_id", "bucket", F.lit(1).alias("n_shingles")), "bands")
    clusters = _components(shared, _picked(signs.select("class_id", "bits"), shared), percent).withColumnRenamed("root", "bucket")
    clustered = write_table(clusters.join(classes.select("class_id", "n_shingles"), "class_id"), "clusters")
    texts = signs.select("class_id", "bits", F.col("record.text").alias("text"))
    roots = _components(clustered, write_table(_picked(texts, clustered), "texts"), percent)

    grouped = classes.join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    keepers = grouped.groupBy("root").agg(F.min("keeper").alias("chosen"))
    chosen = grouped.join(keepers, "root").select("digest", "chosen")
    named = worded.join(chosen, "digest").select(
        "record", "n_shingles", F.col("chosen.doc_id").alias("component_id"),
        (F.col("row_id") == F.col("chosen.row_id")).alias("kept"),
    )
    alone = signed.where("digest is null").select(
        "record", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    )
    return named.union(alone)
