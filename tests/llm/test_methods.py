"""The corpus operators' methods against brute force. All texts are made up for the tests."""

from __future__ import annotations

import io
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from envpulse.llm import decontaminate, frames, neardup, packing, ranking, secrets, tokens, wordpiece


def test_longest_match_counts_equal_cutting_tokens_off():
    rng = random.Random(1)
    vocabulary = {bytes([byte]) for byte in range(256)}
    vocabulary |= {bytes(rng.choices(b"abc", k=rng.randint(2, 7))) for _ in range(60)}

    def cut(word: bytes) -> int:
        count = 0
        while word:
            word = word[max(n for n in range(1, len(word) + 1) if word[:n] in vocabulary):]
            count += 1
        return count

    words = [bytes(rng.choices(b"abcd", k=rng.randint(0, 25))) for _ in range(2000)]
    assert wordpiece.LongestMatchCounter(vocabulary).count_words(words).tolist() == [cut(word) for word in words]


ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def test_scanner_finds_what_the_regular_expressions_find():
    # Invented fragments; none is a real credential.
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", "'", '"', "abc", "x9", "é", "漢", "?",
             "AKIA", "ABCD1234EFGH5678", "0123456789abcdef", "deadbeef", "=token:", ".", "\n", "-"]
    rng, scanner = random.Random(2), secrets.Scanner()
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = [(m.start(), 0, m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [span for span in scanner.scan(text) if span[2] in ("assign", "access", "hex")]
        assert found == [(start, end, kind) for start, _, end, kind in sorted(want)], text


def test_word_by_word_encoding_equals_encoding_whole_texts():
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file()
    whole = Tokenizer.from_file(path)
    texts = ["", "Hello, WORLD!! hello", "<|endoftext|> A", "don't DON'T\t12 3\x0b4\x1c5\x85y", "H̱e ΑΣ ς́", "Élève über ñ$$$ 漢字"]
    for text, ids in zip(texts, tokens.WordTokenizer(path).encode([text.encode() for text in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_best_fit_never_overfills_and_leaves_no_gap():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    bins, offsets = packing.best_fit(lengths, 100)
    for number in range(bins.max() + 1):
        inside = np.flatnonzero(bins == number)
        inside = inside[np.argsort(offsets[inside])]
        assert offsets[inside].tolist() == [0, *np.cumsum(lengths[inside])[:-1]]
        assert lengths[inside].sum() <= 100
    assert bins.max() + 1 <= 1.25 * lengths.sum() / 100


def test_token_file_round_trip_and_damage():
    sink, contents = io.BytesIO(), [b"", b"abcd" * 1000, b"\x01\x00\x00\x00"]
    sink.close, close = (lambda: None), sink.close
    writer = frames.FrameWriter(sink)
    for doc_id, content in zip([None, 5, 7], contents):
        writer.add(doc_id, content)
    writer.close()
    reader = frames.FrameReader(pa.BufferReader(sink.getvalue()))
    assert [reader.read(index) for index in range(3)] == contents
    assert reader.doc_ids.tolist() == [frames.NO_ID, 5, 7]
    damaged = bytearray(sink.getvalue())  # deliberately corrupted
    damaged[int(reader.entries["packed"][0]) + 12] ^= 255
    with pytest.raises(Exception):
        frames.FrameReader(pa.BufferReader(bytes(damaged))).read(1)
    close()


def test_search_returns_every_item_above_the_threshold():
    rng = random.Random(4)
    words = [f"w{number}" for number in range(60)]
    some = lambda: " ".join(rng.choices(words, k=rng.randint(3, 20)))
    index = decontaminate.ItemIndex([(number, some(), some()) for number in range(300)])
    for _ in range(200):
        terms = {index.terms[word.encode()] for word in rng.sample(words, 25)}
        scores = np.zeros(300)
        for term in terms:
            scores[index.postings[term].items] += index.postings[term].weights
        found = dict(index.search(terms, 0.5))
        assert sorted(found) == np.flatnonzero(scores >= 0.5).tolist()


def test_items_with_changed_words_are_found_and_questions_alone_are_not():
    # Made-up items and texts; the changed words are put in on purpose.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(2000)] + ["the", "of", "to"] * 100
    some = lambda count: rng.choices(words, k=count)
    items = [(some(3 * count), some(count)) for count in range(4, 16) for _ in range(5)]
    index = decontaminate.ItemIndex([(number, " ".join(q), " ".join(a)) for number, (q, a) in enumerate(items)])
    leaks = lambda text: set(index.leaks(" ".join(some(150) + text + some(90)).encode(), 0.6, 0.8))
    for number, (question, answer) in enumerate(items):
        for changed in range(3):
            copy = question + answer
            for at in rng.sample(range(len(copy)), changed):
                copy[at] = "changed"
            assert leaks(copy) == {number}, (changed, copy)
        assert not leaks(question) and not leaks(answer) and not leaks([])


def test_estimates_follow_the_true_similarity():
    rng = np.random.default_rng(5)
    for share in (0.3, 0.85, 1.0):
        common, own = rng.integers(0, 2**63, int(2000 * share)), rng.integers(0, 2**63, (2, int(1000 * (1 - share))))
        sets = [np.unique(np.concatenate([common, part]).astype(np.uint64)) for part in own]
        true = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
        bits = [np.frombuffer(neardup.low_bits(neardup.minima(part)), np.uint64)[None] for part in sets]
        assert abs(neardup.estimates(*bits)[0, 0] - true) < 0.15
        assert neardup.ShingleSets(dict(enumerate(sets))).similar(0, np.array([1, 0]), 85).tolist() == [true >= 0.85, True]


def test_pairwise_fit_ranks_held_out_rows():
    rng = np.random.default_rng(6)
    values = rng.normal(size=(600, 4))
    good = values @ [2.0, -1.0, 0.0, 0.5] + rng.normal(scale=0.3, size=600) > 0
    weights = ranking.fit_pairwise(values[:300], good[:300], pairs=5000)
    scores = values[300:] @ weights
    assert np.mean(scores[good[300:]][:, None] > scores[~good[300:]][None]) > 0.95
    assert not ranking.fit_pairwise(values, np.ones(600, bool)).any()


def test_pairwise_fit_minimises_the_loss_over_all_pairs():
    rng = np.random.default_rng(7)
    values = rng.normal(size=(200, 3))
    good = values @ [1.0, -1.0, 0.5] + rng.normal(size=200) > 0
    weights = ranking.fit_pairwise(values, good)
    pairs = (values[good][:, None] - values[~good][None]).reshape(-1, 3)
    slope = -(pairs / (1 + np.exp(pairs @ weights))[:, None]).mean(axis=0) + 1e-3 * weights
    assert np.abs(slope).max() < 1e-4
