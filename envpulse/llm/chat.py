"""Chat formatting: one training example per assistant turn, with built-in functions only.

An example's context is everything said before its reply, and only the reply is
trained on. Examples of a conversation share their prefixes, so each one stores
just what it adds: the turns since the last reply, then its own. Storage grows
with the conversation, not with its square; ``with_context`` puts whole examples
together. Turns after the last reply make a closing example with nothing to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Strings with which chat templates steer a model, after their opening bracket.
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break control strings by a tilde after their bracket; one that has tildes there gets one more."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def format_examples(conversations: DataFrame) -> DataFrame:
    """Training examples of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 0), ``segment`` (the text it adds) and
    the reply's place in it: ``loss_start`` (from 0) and ``loss_end``, equal where
    there is no reply. Turns go by ``turn``, equal ones by role and text, nulls
    first; repeated rows stay. Null texts and roles are empty, and rows with a
    null ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    reply = (F.col("role") == "assistant").cast("long")
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    numbered = turns.select(
        "*", F.coalesce(F.sum(reply).over(earlier), F.lit(0)).alias("example"), F.count("*").over(earlier).alias("place")
    )
    marked = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    last = F.max_by(F.struct("role", F.length(escape(F.col("text"))).alias("chars")), "place")
    examples = numbered.groupBy("conv_id", "example").agg(
        F.sort_array(F.collect_list(F.struct("place", marked.alias("marked")))).alias("turns"), last.alias("last")
    )
    segment = F.array_join(F.col("turns.marked"), "")
    loss_end = F.length("segment") - len(END)
    chars = F.when(F.col("last.role") == "assistant", F.col("last.chars")).otherwise(0)
    return examples.withColumn("segment", segment).select(
        "conv_id", "example", "segment", (loss_end - chars).alias("loss_start"), loss_end.alias("loss_end")
    )


def with_context(examples: DataFrame) -> DataFrame:
    """Whole examples: ``conv_id, example, text, loss_start, loss_end``, each with all turns before its reply."""
    before = Window.partitionBy("conv_id").orderBy("example")
    text = F.array_join(F.collect_list("segment").over(before), "")
    moved = lambda name: (F.length("text") - F.length("segment") + F.col(name)).alias(name)
    return examples.withColumn("text", text).select(
        "conv_id", "example", "text", moved("loss_start"), moved("loss_end")
    )


def read_turns(text: Column) -> Column:
    """The turns of formatted text, as ``role`` and ``text``."""
    marked = F.filter(F.split(text, r"<\|end\|>"), lambda turn: turn != "")
    part = lambda turn, at: unescape(F.get(F.split(F.substring(turn, len(START) + 1, 2**31 - 1), r"<\|text\|>"), F.lit(at)))
    return F.transform(marked, lambda turn: F.struct(part(turn, 0).alias("role"), part(turn, 1).alias("text")))


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Checksums per conversation, read back from its whole examples: all turns, and all text under the loss masks.

    ``formatted_chars`` is the length of all whole examples together.
    """
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = with_context(examples).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).select("conv_id", "text", F.array_join("parts.reply", "").alias("loss"), "formatted_chars")
    turns = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return whole.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
