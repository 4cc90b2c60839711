"""Best-fit packing of tokenised documents into training sequences.

Packing is hierarchical. Each task packs its own pieces by best fit, largest
first. Bins that come out nearly full are finished; the others go on as items
of the next round, where fewer tasks pack them together, until one task holds
all that is left or another round no longer saves bins. No task ever holds more
than ``block`` items, and only underfull bins are moved between tasks.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envpulse.llm.common import schema_of, slices, utf8_values, write_table
from envpulse.llm.tokens import word_tokenizer

BINS = "fill int, members array<struct<row_id: bigint, piece: int, offset: int>>"
MEMBER = pa.struct([("row_id", pa.int64()), ("piece", pa.int32()), ("offset", pa.int32())])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every document (``doc_id``, ``text``), each closed by ``end_id``.

    A document longer than ``capacity`` is cut into pieces of that length; only
    its last piece may be shorter. Null and empty texts give the end id alone.
    ``token_ids`` holds little-endian unsigned 32-bit integers; ``row_id`` tells
    rows with equal or null document ids apart.
    """
    end, width = array("I", [end_id]).tobytes(), 4 * capacity

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in slices(batches):
            rows = []
            for row, ids in enumerate(encoder.encode(utf8_values(batch.column(2)))):
                ids += end
                rows += [
                    (row, number, at // 4, min(width, len(ids) - at) // 4, ids[at:at + width])
                    for number, at in enumerate(range(0, len(ids), width))
                ]
            source, piece, start, length, token_ids = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(source)),
                    batch.column(0).take(pa.array(source)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int32()),
                    pa.array(token_ids, pa.binary()),
                ],
                ["doc_id", "row_id", "piece", "start", "length", "token_ids"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    columns = "row_id long, piece int, start long, length int, token_ids binary"
    return rows.mapInArrow(encode, schema_of(docs, columns, doc_id="doc_id"))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item when items go, largest first, where they leave the least room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, opened
            opened += 1
        bins[item], offsets[item] = target, capacity - room
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    return bins, offsets


def _merge(fills: np.ndarray, members: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Pack bins into fuller ones; each keeps its members, moved by where it now starts."""
    bins, offsets = best_fit(fills, capacity)
    order = np.argsort(bins, kind="stable")
    members = members.take(pa.array(order))
    counts = members.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = members.flatten()
    moved = flat.field(2).to_numpy() + np.repeat(offsets[order], counts)
    flat = pa.StructArray.from_arrays([flat.field(0), flat.field(1), pa.array(moved, pa.int32())], fields=list(MEMBER))
    packed = int(bins.max()) + 1
    ends = np.cumsum(np.bincount(bins[order], counts, packed).astype(np.int64))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), flat)
    filled = pa.array(np.bincount(bins, fills, packed), pa.int32())
    return pa.RecordBatch.from_arrays([filled, lists], ["fill", "members"])


def _packer(capacity: int, block: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, block):
            if held and sum(b.num_rows for b in held) + batch.num_rows > block:
                yield from emit(held)
                held = []
            held.append(batch)
        if held:
            yield from emit(held)

    def emit(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        if table.num_rows:
            fills = table.column("fill").to_numpy().astype(np.int64)
            yield from slices([_merge(fills, table.column("members").chunk(0), capacity)], 10_000)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int, nearly_full: float = 0.995, block: int = 200_000) -> DataFrame:
    """Place pieces (``row_id``, ``piece``, ``length``) in sequences of at most ``capacity`` tokens.

    Returns ``row_id, piece, sequence_id, offset``; the pieces of a sequence lie
    one after another from offset 0. A bin filled to ``nearly_full`` is not
    packed again. Equal input rows are packed each on their own; no input gives
    no rows.
    """
    pack, full = _packer(capacity, block), int(capacity * nearly_full)
    member = F.struct("row_id", "piece", F.lit(0).alias("offset"))
    items = pieces.select(F.col("length").alias("fill"), F.array(member).alias("members"))
    packed = write_table(items.mapInArrow(pack, BINS), "packed")
    finished = packed.where(F.col("fill") >= full)
    left = packed.where(F.col("fill") < full)
    count = left.count()
    while count > 1:
        tasks = -(-count // block)
        packed = write_table(left.repartition(tasks).mapInArrow(pack, BINS), "packed")
        finished = finished.union(packed.where(F.col("fill") >= full))
        left = packed.where(F.col("fill") < full)
        before, count = count, left.count()
        if tasks == 1 or packed.count() > 0.99 * before:
            break
    bins = finished.union(left).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return bins.select("sequence_id", F.inline("members")).select(
        "row_id", "piece", "sequence_id", F.col("offset").cast("long")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Tokenise and pack documents (``doc_id``, ``text``): the pieces with their ids, and where each one lies.

    Both tables name a piece by ``row_id`` and ``piece``, so repeated and null
    document ids stay apart. ``sequences`` joins them to whole training sequences.
    """
    pieces = write_table(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return pieces, pack_pieces(pieces, capacity)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id, length, token_ids`` with all pieces' ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return (
        pieces.join(placed, ["row_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select("sequence_id", "length", F.expr("aggregate(parts, X'', (all, p) -> concat(all, p.token_ids))").alias("token_ids"))
    )
