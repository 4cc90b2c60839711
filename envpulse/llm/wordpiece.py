"""Token counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie over bytes. Where a node has no child for the
next byte, its failure link says in which node matching goes on after the
longest tokens so far are taken off the front, and how many those were. Both
are worked out beforehand for every node and byte, so counting follows one
transition per byte and adds one number; no token is ever cut out.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from envpulse.llm.common import schema_of, slices, utf8_values


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file: per line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatchCounter:
    """Number of tokens that greedy longest match cuts a word into, for a vocabulary with all single bytes."""

    def __init__(self, vocabulary: Iterable[bytes], max_words: int = 500_000):
        tokens = set(vocabulary)
        missing = [byte for byte in range(256) if bytes([byte]) not in tokens]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        children: list[dict[int, int]] = [{}]
        is_token, levels = [False], [[0]]
        for token in tokens:
            node = 0
            for depth, byte in enumerate(token, 1):
                below = children[node].get(byte)
                if below is None:
                    below = children[node][byte] = len(children)
                    children.append({})
                    is_token.append(False)
                    if len(levels) == depth:
                        levels.append([])
                    levels[depth].append(below)
                node = below
            is_token[node] = True
        size = len(children)
        self._next = np.zeros((size, 256), np.int32)
        self._popped = np.zeros((size, 256), np.uint8)
        # Tokens taken when the word ends in a node.
        self._rest = np.zeros(size, np.int32)
        failure, taken = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for level in levels:
            for node in level:
                if node:
                    # Without a child, go on as from the failure node, after its tokens are taken.
                    self._next[node] = self._next[failure[node]]
                    self._popped[node] = self._popped[failure[node]] + taken[node]
                    self._rest[node] = taken[node] + self._rest[failure[node]]
                for byte, below in children[node].items():
                    if is_token[below]:
                        failure[below], taken[below] = 0, 1
                    else:
                        failure[below], taken[below] = self._next[node, byte], self._popped[node, byte]
                for byte, below in children[node].items():
                    self._next[node, byte], self._popped[node, byte] = below, 0
        self._max_words = max_words
        self._counts: dict[bytes, int] = {}

    def count_words(self, words: list[bytes]) -> np.ndarray:
        """Token counts of many words, which step through the transitions side by side."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        state, count = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        for at in range(int(sizes[0]) if len(words) else 0):
            running = int(np.searchsorted(-sizes, -at, side="left"))  # the words longer than ``at``
            byte, here = data[starts[:running] + at], state[:running]
            count[:running] += self._popped[here, byte]
            state[:running] = self._next[here, byte]
        found = np.empty(len(words), np.int64)
        found[order] = count + self._rest[state]
        return found

    def count_text(self, text: bytes) -> tuple[int, int]:
        """Words and tokens of a text; a word is a run without white space, matched with one space before it."""
        words = text.split()
        new = list(set(words).difference(self._counts))
        if new:
            if len(self._counts) > self._max_words:
                self._counts.clear()
                new = list(set(words))
            self._counts.update(zip(new, self.count_words([b" " + word for word in new]).tolist()))
        return len(words), sum(map(self._counts.__getitem__, words))


@functools.lru_cache(maxsize=1)
def counter_for(path: str) -> LongestMatchCounter:
    """The process's counter for a rank file, shared by the tasks that a worker runs in turn."""
    return LongestMatchCounter(read_ranks(path))


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document: ``doc_id, n_words, n_tokens``.

    White space (ASCII) separates words and is not counted beyond the one space
    that starts each word. Null and empty texts have no words and no tokens.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(rank_file)
        for batch in slices(batches):
            counts = np.array([counter.count_text(text) for text in utf8_values(batch.column(1))], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["doc_id", "n_words", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, schema_of(docs, "n_words long, n_tokens long", doc_id="doc_id"))
