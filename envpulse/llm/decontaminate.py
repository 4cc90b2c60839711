"""Benchmark decontamination: a ranked search of test items for every passage of the corpus.

The test items form an inverted index with BM25 weights, each item's scaled to
sum to 1, so a passage's score says which share of an item's weight it carries.
Every passage of every document queries the index. Block-max WAND skips items
whose blocks cannot reach the threshold and returns all that do; a hit counts
only if the passage also has the item's question and its answer, word for word
or with a few words changed.
"""

from __future__ import annotations

import functools
import math
import pickle
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from envpulse.llm.common import schema_of, slices, utf8_values, write_table

PUNCTUATION = b".,;:!?\"'()[]{}*#$%&|<>"
SHINGLE = 5
K1, B = 1.2, 0.75
BLOCK = 64
END = 2**62
NEAR = 4  # words that may stand between a question and its answer if the answer is changed
RANGE = 4  # items whose greatest weights are added up together before a search


def terms_of(text: bytes) -> list[bytes]:
    """The words of a text in lower case (A-Z) and without punctuation."""
    return text.lower().translate(None, PUNCTUATION).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of five words; fewer words are one run."""
    return {tuple(words[at:at + SHINGLE]) for at in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def best_place(part: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """Where ``words`` come closest to ``part``: how many words differ there (replaced, added or left out), and its end.

    Myers' bit-parallel search: the bits are the columns of the edit distance
    table, so each word costs a few operations on whole numbers.
    """
    places: dict[bytes, int] = {}
    for at, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << at
    every, last = (1 << len(part)) - 1, 1 << len(part) >> 1
    up, down, differ = every, 0, len(part)
    best = differ, 0
    for end, word in enumerate(words, 1):
        same = places.get(word, 0)
        across = ((same & up) + up ^ up) | same
        more, less = down | every & ~(across | up), up & across
        differ += bool(more & last) - bool(less & last)
        more, less, same = more << 1 & every, less << 1 & every, same | down
        up, down = less | every & ~(same | more), more & same
        if differ < best[0]:
            best = differ, end
    return best


def found_shares(question: list[bytes], answer: list[bytes], words: list[bytes], overlap: float) -> tuple[float, float] | None:
    """The shares of a question's and an answer's words that a passage has in order; None if it lacks one of them.

    Each needs a share of ``overlap``. A few changed words are a large share of a
    short answer. Right beside its question, half of it (two words at least) is
    enough if question and answer together reach ``overlap``.
    """
    differ, end = best_place(question, words)
    if differ > (1 - overlap) * len(question) + 1e-9:
        return None
    changed = best_place(answer, words)[0]
    if changed > (1 - overlap) * len(answer) + 1e-9:
        start, reach = max(0, end - len(question)), len(answer) + NEAR
        changed = min(best_place(answer, words[end:end + reach])[0], best_place(answer, words[max(0, start - reach):start])[0])
        same = len(answer) - changed
        if not question or same < max(2, len(answer) / 2) or differ + changed > (1 - overlap) * (len(question) + len(answer)) + 1e-9:
            return None
    return 1 - differ / max(1, len(question)), 1 - changed / max(1, len(answer))


class Postings:
    """The items that hold a term, by number, with their weights and each block's greatest weight."""

    __slots__ = ("items", "weights", "block_max", "most", "at")

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights, self.at = items, weights, 0
        self.block_max = [max(weights[at:at + BLOCK]) for at in range(0, len(weights), BLOCK)]
        self.most = max(weights)

    def item(self) -> int:
        return self.items[self.at] if self.at < len(self.items) else END

    def seek(self, item: int) -> None:
        """Go to the first posting at or after ``item``, block by block."""
        at, items = self.at, self.items
        while at + BLOCK < len(items) and items[at + BLOCK] < item:
            at += BLOCK
        while at < len(items) and items[at] < item:
            at += 1
        self.at = at

    def block(self, item: int) -> tuple[float, int]:
        """The greatest weight in the block where ``item`` would be, and that block's last item."""
        at = self.at // BLOCK
        while at < len(self.block_max):
            last = self.items[min((at + 1) * BLOCK, len(self.items)) - 1]
            if last >= item:
                return self.block_max[at], last
            at += 1
        return 0.0, END


class ItemIndex:
    """A BM25 index of test items (id, question, answer).

    ``whole`` describes the test set that the items are a part of: how many items
    hold each term, the number of items, their mean length and the greatest.
    """

    def __init__(self, items: Iterable[tuple[int, str | None, str | None]], whole: tuple[dict[bytes, int], int, float, int] | None = None):
        self.ids, self.parts, self.runs, texts = [], [], [], []
        for item_id, question, answer in items:
            parts = [terms_of((part or "").encode()) for part in (question, answer)]
            if any(parts):
                self.ids.append(item_id)
                self.parts.append(parts)
                self.runs.append([shingles(part) for part in parts])
                texts.append(parts[0] + parts[1])
        holders = Counter(term for text in texts for term in set(text))
        own = holders, len(texts), sum(map(len, texts)) / max(1, len(texts)), max(map(len, texts), default=0)
        held, count, mean, self.longest = whole or own
        self.terms = {term: number for number, term in enumerate(holders, 1)}  # 0: in no item
        lists: list[tuple[list[int], list[float]]] = [([], []) for _ in holders]
        for number, text in enumerate(texts):
            norm = K1 * (1 - B + B * len(text) / mean)
            weights = {
                term: math.log(1 + (count - held[term] + 0.5) / (held[term] + 0.5)) * times * (K1 + 1) / (times + norm)
                for term, times in Counter(text).items()
            }
            total = sum(weights.values())
            for term, weight in weights.items():
                found = lists[self.terms[term] - 1]
                found[0].append(number)
                found[1].append(weight / total)
        self.postings = [None, *(Postings(*found) for found in lists)]
        # Per term, its greatest weight in each range of items.
        self.ranges = np.zeros((len(lists) + 1, -(-len(texts) // RANGE)), np.float32)
        for term, (numbers, weights) in enumerate(lists, 1):
            np.maximum.at(self.ranges[term], np.array(numbers) // RANGE, weights)

    def search(self, terms: Iterable[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose score for a set of terms reaches ``threshold``."""
        cursors = [self.postings[term] for term in terms]
        for cursor in cursors:
            cursor.at = 0
        found = []
        while True:
            cursors = sorted((c for c in cursors if c.at < len(c.items)), key=Postings.item)
            bound, pivot = 0.0, None
            for number, cursor in enumerate(cursors):
                bound += cursor.most
                if bound >= threshold:
                    pivot = number
                    break
            if pivot is None:
                return found
            item = cursors[pivot].item()
            while pivot + 1 < len(cursors) and cursors[pivot + 1].item() == item:
                pivot += 1
            blocks = [cursor.block(item) for cursor in cursors[:pivot + 1]]
            if sum(most for most, _ in blocks) < threshold:
                # No item can reach the threshold before one of these blocks ends or another term comes in.
                after = min(last for _, last in blocks) + 1
                if pivot + 1 < len(cursors):
                    after = min(after, cursors[pivot + 1].item())
                for cursor in cursors[:pivot + 1]:
                    cursor.seek(max(after, item + 1))
            elif cursors[0].item() == item:
                score = sum(cursor.weights[cursor.at] for cursor in cursors[:pivot + 1])
                if score >= threshold:
                    found.append((item, score))
                for cursor in cursors[:pivot + 1]:
                    cursor.at += 1
            else:
                for cursor in cursors[:pivot]:
                    cursor.seek(item)

    def leaks(self, text: bytes, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items that a document contains: by number the score and the shares found of question and answer.

        Passages are twice as long as the longest item and start one such length
        apart, so each item lies whole in one of them.
        """
        words = terms_of(text)
        if not words or not self.longest:
            return {}
        terms = np.fromiter(map(self.terms.get, words, [0] * len(words)), np.int32, len(words))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        # Each word lies in the passage that starts before it, and in the one before that.
        place = np.arange(len(words)) // self.longest
        inside = np.concatenate([place, place - 1]) * len(self.ranges) + np.tile(terms, 2)
        inside = np.unique(inside[(np.tile(terms, 2) > 0) & (inside >= 0)])
        owner, term = np.divmod(inside, len(self.ranges))
        owner, first = np.unique(owner, return_index=True)
        found: dict[int, tuple[float, float, float]] = {}
        if not len(owner):
            return found
        # Only where some range of items can reach the threshold is there anything to search for.
        reach = np.add.reduceat(self.ranges[term], first, axis=0).max(axis=1)
        for passage in owner[(reach >= threshold - 1e-4) & (owner < len(starts))].tolist():
            start, end = int(starts[passage]), int(ends[passage])
            present = None
            for item, score in self.search(set(terms[start:end].tolist()) - {0}, threshold):
                present = present or shingles(words[start:end]) | {tuple(words[at:at + n]) for n in range(1, SHINGLE) for at in range(start, end - n + 1)}
                shares = [len(part & present) / len(part) if part else 1.0 for part in self.runs[item]]
                if min(shares) < overlap:
                    shares = found_shares(*self.parts[item], words[start:end], overlap)
                if shares:
                    found[item] = max(found.get(item, (0.0,)), (score, *shares))
        return found


def item_terms(items: DataFrame) -> DataFrame:
    """``items`` that have words, with their ``terms`` as ``terms_of`` finds them."""
    marks = PUNCTUATION.decode()
    plain = F.translate(F.concat_ws(" ", "question", "answer"), string.ascii_uppercase + marks, string.ascii_lowercase)
    terms = F.filter(F.split(plain, "[ \\t\\n\\x0B\\f\\r]+"), lambda term: term != "")
    return items.withColumn("terms", terms).where("size(terms) > 0")


@functools.lru_cache(maxsize=1)
def _loaded(index: bytes) -> ItemIndex:
    return pickle.loads(index)


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, index_bytes: int = 256 << 10
) -> DataFrame:
    """Test items (``item_id``, ``question``, ``answer``) that documents contain.

    Returns ``record`` (all columns of a document) and ``leaks``: an array, empty
    for clean documents, of ``item_id``, ``score`` and the shares of the question
    and the answer found: of their runs of words, or of their words in order where
    some are changed. Items without words and null
    texts match nothing. The items are indexed in shards of about
    ``index_bytes`` of text; each shard is sent to the tasks, which try one after
    another, so a larger test set costs time and not memory at once.
    """
    size = F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")))
    shards = (items.select(size).first()[0] or 0) // index_bytes + 1
    number = F.pmod(F.xxhash64("item_id", "question"), F.lit(shards))
    spark, sent, whole = docs.sparkSession, [], None
    if shards > 1:
        # Weights come from the whole test set, so that scores do not depend on how it is split.
        known = item_terms(items).select(number.alias("shard"), "terms")
        count, mean, longest = known.select(F.count("*"), F.avg(F.size("terms")), F.max(F.size("terms"))).first()
        terms = known.select("shard", F.explode(F.array_distinct("terms")).alias("term"))
        holders = write_table(terms.groupBy("term").agg(F.count("*").alias("held"), F.collect_set("shard").alias("shards")), "item-terms")
    for shard in range(shards):
        rows = items.where(number == shard).select("item_id", "question", "answer").collect()
        if shards > 1:
            held = holders.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("term", "held").collect()
            whole = {term.encode(): times for term, times in held}, count, mean, longest
        sent.append(spark.sparkContext.broadcast(pickle.dumps(ItemIndex(map(tuple, rows), whole))))
    leak = pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8_values(batch.column(0).field("text"))
            found: list[list[dict]] = [[] for _ in texts]
            for shard in sent:
                index = _loaded(shard.value)
                for leaks, text in zip(found, texts):
                    for item, (score, question, answer) in index.leaks(text, threshold, overlap).items():
                        leaks.append({"item_id": index.ids[item], "score": score, "question": question, "answer": answer})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(leak))], ["record", "leaks"])

    columns = "leaks array<struct<item_id: long, score: double, question: double, answer: double>>"
    return docs.select(F.struct("*").alias("record")).mapInArrow(search, schema_of(docs, columns, record=None))


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items stored as one ``text`` in question and answer: the last quarter of the words, at least one, answers."""
    words: Column = F.split(F.btrim(F.coalesce("text", F.lit(""))), r"\s+")
    asked = F.floor(F.size(words) * 0.75).cast("int")
    part = lambda start, count: F.array_join(F.slice(words, start, count), " ")
    return benchmark.select(
        "item_id", part(F.lit(1), asked).alias("question"), part(asked + 1, F.size(words) - asked).alias("answer")
    )
