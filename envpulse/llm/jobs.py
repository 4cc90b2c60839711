"""The corpus jobs over a data folder, each ``(spark, data_dir) -> DataFrame``.

A job applies an operator to a whole table and reports its result in checkable
columns: ids, counts, checksums and digests in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.llm import cleaning, copies, decontaminate, frames, neardup, packing, ranking, secrets, sharding, wordpiece
from envpulse.llm.common import read_corpus_table
from envpulse.llm.tokens import tokenizer_file

SHARDS = 40
RANKS = "byte_bpe_50k.tiktoken"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces, placed = packing.pack_documents(read_corpus_table(spark, data_dir, "documents"), tokenizer_file())
    digests = pieces.select(
        "row_id", "doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("token_ids").alias("ids_crc32")
    )
    return digests.join(placed, ["row_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot after a uniform shuffle into 40 shards of equal row counts."""
    shuffled = sharding.shuffle_into_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS)
    text = F.col("record.text")
    return shuffled.select(
        F.col("record.doc_id").alias("doc_id"),
        sharding.record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 85 %."""
    found = neardup.near_duplicates(read_corpus_table(spark, data_dir, "documents"), percent=85)
    return found.select(F.col("record.doc_id").alias("doc_id"), "n_shingles", "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copies of every document that differ from it in white space at most, and which of them stays."""
    return copies.exact_copies(read_corpus_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and longest-match tokens of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return wordpiece.count_tokens(read_corpus_table(spark, data_dir, "documents"), ranks)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids as read back from compressed token files."""
    manifest = frames.write_token_files(read_corpus_table(spark, data_dir, "documents"), tokenizer_file())
    return frames.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the common kinds and the spans of all."""
    base = ("assign", "access", "hex")
    found = secrets.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    basic = F.filter("secrets", lambda s: s.kind.isin(*base))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("record.doc_id").alias("doc_id"),
        *map(count, base),
        F.sha2(joined(basic), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the line-first verdict for every document."""
    judged = cleaning.judge(read_corpus_table(spark, data_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(F.col("record.doc_id").alias("doc_id"), *counts, "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its score and overlaps."""
    items = decontaminate.split_items(read_corpus_table(spark, data_dir, "benchmark"))
    found = decontaminate.find_leaks(read_corpus_table(spark, data_dir, "documents"), items)
    leaks = found.select(F.col("record.doc_id").alias("doc_id"), F.inline("leaks"))
    return leaks.withColumnsRenamed({"question": "question_overlap", "answer": "answer_overlap"})


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids, by checksum, is held out of training."""
    docs, labels = (read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    weights, shift = ranking.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ranking.score(F.col("text"), weights, shift).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ranking.THRESHOLD).cast("int"))
