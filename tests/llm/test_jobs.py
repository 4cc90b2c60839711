"""The corpus jobs against plain Python versions of what they report, on small stored tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from envpulse.llm import jobs
from envpulse.llm.tokens import tokenizer_file
from tests.conftest import sf_dir

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return sf_dir(request.param)


@pytest.fixture(scope="module")
def texts(folder):
    """Text by document id; null texts stay null."""
    return dict(duckdb.sql(f"SELECT doc_id, text FROM '{os.path.join(folder, 'documents.parquet')}'").fetchall())


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = sorted(texts)
    found = tokenizer.encode_batch([texts[doc_id] or "" for doc_id in ids], add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(ids, found)}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_hold_the_tokenizers_ids(spark, folder, token_ids):
    rows = jobs.packed_documents(spark, folder).collect()
    expected = {}
    for doc_id, ids in token_ids.items():
        whole = [*ids, 1]
        for piece, start in enumerate(range(0, len(whole), 4096)):
            part = whole[start:start + 4096]
            expected[doc_id, piece] = start, len(part), crc(part)
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in rows} == expected and len(rows) == len(expected)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(length for _, length in places[:n]) for n in range(len(places))]
        assert sum(length for _, length in places) <= 4096
    total = sum(length for _, length, _ in expected.values())
    assert len(sequences) <= 1.02 * total / 4096 + 1


def test_token_files_hold_the_tokenizers_ids(spark, folder, token_ids):
    start, expected = 0, []
    for doc_id in sorted(token_ids):
        ids = [*token_ids[doc_id], 2]
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, jobs.token_files(spark, folder).collect())) == expected


def test_shards_hold_every_document_in_gapless_slots(spark, folder, texts):
    rows = jobs.sharded_documents(spark, folder).collect()
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted((row.doc_id, row["size"], row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in data.items())
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [(shard, slot) for shard in range(40) for slot in range(sizes[shard])]


def test_near_duplicate_groups_equal_comparing_all_documents(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = SPACE.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    holders, root = defaultdict(list), {doc_id: doc_id for doc_id in sets}

    def find(doc_id):
        while root[doc_id] != doc_id:
            doc_id = root[doc_id]
        return doc_id

    for doc_id in sorted(sets):
        shared = Counter(other for shingle in sets[doc_id] for other in holders[shingle])
        for other, common in shared.items():
            if 100 * common >= 85 * (len(sets[doc_id]) + len(sets[other]) - common):
                low, high = sorted((find(doc_id), find(other)))
                root[high] = low
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    expected = sorted((doc_id, len(found), find(doc_id), find(doc_id) == doc_id) for doc_id, found in sets.items())
    assert sorted(map(tuple, jobs.near_duplicate_documents(spark, folder).collect())) == expected
    assert any(not row[3] for row in expected)


def test_quality_scores_hold_out_a_fifth_and_follow_the_threshold(spark, folder, texts):
    rows = jobs.quality_scores(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
    labels = dict(duckdb.sql(f"SELECT doc_id, quality FROM '{os.path.join(folder, 'labels.parquet')}'").fetchall())
    judged = [row.predicted == labels[row.doc_id] for row in rows if row.held_out and labels.get(row.doc_id) is not None]
    assert sum(judged) >= 0.9 * len(judged)


def test_line_cleaning_reports_the_counts_of_whole_texts(spark, folder, texts):
    for row in jobs.line_cleaning(spark, folder).collect():
        text = texts[row.doc_id] or ""
        words = SPACE.findall(text)
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({at + n for at, window in enumerate(windows) if times[window] > 1 for n in range(3)})
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert tuple(row)[:7] == (row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and row.kept)


KINDS = {
    "assign": re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
LONG_ENOUGH = {"assign": lambda found: len(found[2]) >= 6, "access": lambda found: len(found[0]) >= 20, "hex": lambda found: len(found[0]) >= 24}


def test_secret_spans_include_those_of_the_plain_rules(spark, folder, texts):
    seen = 0
    for row in jobs.secret_spans(spark, folder).collect():
        found = [(match.start(), order, kind, match.end()) for order, (kind, rule) in enumerate(KINDS.items())
                 for match in rule.finditer(texts[row.doc_id] or "") if LONG_ENOUGH[kind](match)]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(kind == name for _, _, kind, _ in found) for name in KINDS)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
        seen += len(spans)
    assert seen or not folder.endswith("odd")


def test_whole_benchmark_items_are_found_in_documents(spark, folder, texts):
    plain = lambda text: f" {' '.join((text or '').lower().split())} "
    items = duckdb.sql(f"SELECT item_id, text FROM '{os.path.join(folder, 'benchmark.parquet')}' WHERE text IS NOT NULL").fetchall()
    items = [(item_id, plain(text)) for item_id, text in items if text.strip()]
    expected = {(doc_id, item_id) for doc_id, text in texts.items() for whole in [plain(text)] for item_id, item in items if item in whole}
    found = {(row.doc_id, row.item_id) for row in jobs.benchmark_leaks(spark, folder).collect()}
    assert expected <= found


def test_exact_copies_group_texts_without_white_space(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(SPACE.findall(text or ""))].append((-len(text or ""), doc_id))
    expected = sorted((doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(content.encode()).hexdigest())
                      for content, members in groups.items() for _, doc_id in members)
    assert sorted(map(tuple, jobs.exact_copies(spark, folder).collect())) == expected
