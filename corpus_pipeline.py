"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists its steps in order. Each takes ``(spark, docs, data_dir)``, works on
every document that the step before it kept, and returns documents with the same
columns, the last one their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.llm import cleaning, decontaminate, neardup, packing, secrets
from envpulse.llm.common import read_corpus_table, write_table
from envpulse.llm.tokens import tokenizer_file


def _with_text(docs: DataFrame, columns: list[str], text) -> DataFrame:
    """The records' columns with another text, and its length where they have ``n_chars``."""
    changed = docs.select("record.*", text.alias("_changed"))
    new = {"text": F.col("_changed"), "n_chars": F.length("_changed").cast("long")}
    return changed.select(*(new.get(name, F.col(f"`{name}`")).alias(name) for name in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove failing lines, and documents that lose too much text by it or fail the basic checks."""
    return _with_text(cleaning.judge(docs).where("kept"), docs.columns, F.col("cleaned"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return neardup.near_duplicates(docs).where("kept").select("record.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain an item of the ``benchmark`` table."""
    items = decontaminate.split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return decontaminate.find_leaks(docs, items).where("size(leaks) = 0").select("record.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets; all documents stay."""
    return _with_text(secrets.find_secrets(docs), docs.columns, secrets.redacted(F.col("record.text"), F.col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens: each piece's ids and its place."""
    pieces, placed = packing.pack_documents(docs, tokenizer_file())
    return pieces.join(placed, ["row_id", "piece"]).drop("row_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is written before the next one reads it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
