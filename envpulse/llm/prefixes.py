"""The tree of common beginnings of conversations, with what sharing them saves.

A node is one sequence of first turns. Conversations become rows of eight positional
turn columns, and one ROLLUP over these columns counts the prefixes of all lengths
together. Longer conversations continue in further rows of eight, which are keyed by
the node that their row before ends in, so one pass serves every length.

A node goes by its smallest conversation. From the depth where a conversation first
is the smallest, it stays so up to its last turn. It owns these nodes, and nothing
that has to be summed over a subtree is owned twice: a second ROLLUP, over the owners'
totals, gives the sums of all subtrees without walking the tree.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envpulse.llm.common import write_table

WIDTH = 8
TURNS = [f"turn_{place}" for place in range(WIDTH)]
#: Conversation ids joined into one text before a node's digest reads them.
CHUNK = 4096


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``node`` and eight turn columns per eight turns of a conversation; ``node`` is where it stood before.

    A turn is known by two 64-bit hashes of its place and content, and a node by its
    depth and the hashes of its turns, combined by exclusive or.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
    known = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", content.alias("content"), F.octet_length(text).alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("turn", "content")
    placed = known.withColumn("place", F.row_number().over(order) - 1)
    hashed = lambda seed: F.xxhash64(F.lit(seed), "place", "content").alias("ab"[seed])
    placed = placed.select("conv_id", "place", F.struct(hashed(0), hashed(1), "bytes").alias("turn"))
    earlier = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name: F.coalesce(F.bit_xor(F.col("turn")[name]).over(earlier), F.lit(0)).alias(name)
    placed = placed.withColumn("node", F.struct(F.col("place").alias("depth"), before("a"), before("b")))
    if conversations is not None:
        placed = placed.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    at = lambda place, value: F.first(F.when(F.col("place") % WIDTH == place, F.col(value)), ignorenulls=True)
    row = F.coalesce(F.floor(F.col("place") / WIDTH), F.lit(0)).alias("row")
    zero = F.lit(0).cast("long")
    root = F.struct(F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"))
    return placed.groupBy("conv_id", row).agg(
        F.coalesce(at(0, "node"), root).alias("node"), *(at(place, "turn").alias(name) for place, name in enumerate(TURNS))
    ).drop("row")


def _after(node: Column) -> Column:
    """The node reached from ``node`` by the turn columns that are not null."""
    joined = lambda name: functools.reduce(lambda key, turn: key.bitwiseXOR(F.coalesce(F.col(turn)[name], F.lit(0))), TURNS, node[name])
    turns = functools.reduce(lambda count, turn: count + F.col(turn).isNotNull().cast("int"), TURNS, node["depth"])
    return F.struct(turns.alias("depth"), joined("a").alias("a"), joined("b").alias("b"))


def rolled_up(rows: DataFrame, **totals: Column) -> DataFrame:
    """Totals over the conversations of every node: ``node``, ``parent``, ``bytes`` of its last text, and ``totals``."""
    levels = rows.rollup("node", *TURNS).agg(
        F.grouping_id().alias("left_out"), *(total.alias(name) for name, total in totals.items())
    )
    last = F.coalesce(*TURNS[::-1])
    reached = levels.where(F.col("left_out") < 2**WIDTH).select("*", _after(F.col("node")).alias("end"), last.alias("last"))
    # A conversation that ends within a row has no prefix as long as the columns of the longer levels say.
    whole = F.col("end.depth") - F.col("node.depth") == WIDTH - F.bit_count("left_out")
    starts = (F.col("left_out") < 2**WIDTH - 1) | (F.col("node.depth") == 0)
    parent = F.struct(
        (F.col("end.depth") - 1).alias("depth"), *(F.col("end")[name].bitwiseXOR(F.col("last")[name]).alias(name) for name in "ab")
    )
    return reached.where(whole & starts).select(
        F.col("end").alias("node"), F.when(F.col("end.depth") > 0, parent).alias("parent"),
        F.coalesce("last.bytes", F.lit(0)).alias("bytes"), *totals,
    )


def end_digests(rows: DataFrame) -> DataFrame:
    """Per node in which conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined in chunks first; a node's chunks then pass through its digest one by one.
    """
    ends = rows.groupBy("conv_id").agg(F.max(_after(F.col("node"))).alias("node"))
    chunk = F.floor(F.col("conv_id") / CHUNK).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    chunks = ends.groupBy("node", chunk).agg(ids).select("node.*", "chunk", "ids")

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        columns = ["depth", "a", "b", "ends_sha256"]
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                now = (row["depth"], row["a"], row["b"])
                if now == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = now, hashlib.sha256()
                state.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in done], schema=wanted)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(columns, (*node, state.hexdigest())))], schema=wanted)

    wanted = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    ordered = chunks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "chunk")
    found = ordered.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")
    return found.select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), down from the empty one.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes below or here
    without children), ``saved_tokens`` (UTF-8 bytes that need no second storage when
    the subtree's texts are stored once per node) and ``ends_sha256`` (of the ids of
    conversations that end here).

    Turns go by ``turn``, null first, equal ones by a digest of their content; null
    roles and texts are empty, and repeated rows are turns of their own. Rows with a
    null ``conv_id`` are left out. ``conversations`` may name further ids, which have
    no turns and end in the root. Without any conversation there is no node. One
    conversation's turns are put in order in one task, as rows of about 100 bytes.
    """
    rows = write_table(turn_rows(turns, conversations), "turn-rows")
    nodes = write_table(rolled_up(rows, n_convs=F.count("*"), conv_id=F.min("conv_id")), "prefix-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    cost = (F.col("n_convs") - 1) * F.col("bytes")
    above = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(Window.unboundedPreceding, -1)
    counted = nodes.join(children, "node", "left").fillna(0, "n_children").withColumn("cost", cost)
    owners = counted.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = rolled_up(rows.join(owners, "conv_id"), n_leaves=F.sum("leaves"), cost_below=F.sum("cost"))
    whole = counted.withColumn("cost_above", F.coalesce(F.sum("cost").over(above), F.lit(0)))
    joined = whole.join(parents, "parent", "left").join(sums.select("node", "n_leaves", "cost_below"), "node")
    empty = F.lit(hashlib.sha256().hexdigest())
    return joined.join(end_digests(rows), "node", "left").select(
        "conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("cost_below") - F.col("cost_above")).alias("saved_tokens"), F.coalesce("ends_sha256", empty).alias("ends_sha256"),
    )
