"""Exact copies: documents whose texts are equal but for white space, with built-in functions only.

Copies are combined in three steps, so that a group of any size is small before it
meets in one task: first within runs of a task's own rows, then per digest and run,
then per digest. Every step compares whole texts; the digest only decides where they
meet. The answer goes back to the rows by way of each run's best copy, so texts are
never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one task whose copies may be listed together.
RUN = 65_536


def text_digest(content: Column) -> Column:
    """SHA-256 of a text, in lowercase hex; never null, so that joins need not compute it once more to check."""
    return F.coalesce(F.sha2(content, 256), F.lit(""))


def exact_copies(docs: DataFrame, run_rows: int = RUN, digest=text_digest) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are the same without white space; null is empty,
    and all empty texts are copies of each other. The row with the most code
    points stays, of equally long ones that with the smallest ``doc_id`` (null
    last). Repeated rows count one by one, and only one of them stays. Different
    texts that share a digest stay apart. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    content = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    run = F.floor(F.monotonically_increasing_id() / F.lit(run_rows)).alias("run")
    copy = F.struct((-F.char_length(text)).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    rows = docs.select(digest(content).alias("digest"), run, content.alias("content"), copy.alias("copy"))
    local = rows.groupBy("digest", "run", "content").agg(F.collect_list("copy").alias("copies"))

    first = F.struct(F.array_min("copies").alias("copy"), "run").alias("first")
    whole = local.select("digest", "content", first, F.size("copies").alias("size")).groupBy("digest", "content").agg(
        F.min("first").alias("best"), F.sum("size").alias("group_size"), F.collect_list("first").alias("firsts")
    )
    answers = whole.select("digest", "best", "group_size", F.explode("firsts").alias("first"))
    joined = local.select("digest", first, "copies").join(answers, ["digest", "first"])
    place = F.when(F.col("first") == F.col("best"), F.array_position("copies", F.col("best.copy"))).otherwise(0)
    return joined.select("*", place.alias("place"), F.posexplode("copies").alias("at", "copy")).select(
        F.col("copy.doc_id").alias("doc_id"),
        F.col("best.copy.doc_id").alias("keep_id"),
        "group_size",
        (F.col("at") + 1 == F.col("place")).alias("kept"),
        "digest",
    )
