"""The corpus operators on small tables with odd rows. All texts, chat turns and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from envpulse.llm import chat, cleaning, decontaminate, frames, neardup, packing, ranking, secrets, sharding, wordpiece
from envpulse.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, bucket string, shard int, record string, n_chars long"


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(count)) + "."


LONG = prose(1, 9000)
NEAR = prose(2, 300)
TEXTS = [None, "", " \n ", "one", "one", LONG, NEAR, NEAR + " end", NEAR, prose(3, 80) + "\nHome | About | News | Login", "é漢 ok"]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, repeated rows and ids, and columns named like those the operators use."""
    rows = [(number, text, "b", 1, None, None) for number, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_places_every_token_once(docs, empty):
    pieces, placed = packing.pack_documents(docs, tokenizer_file(), 256)
    whole = packing.sequences(pieces, placed).collect()
    assert all(row.length <= 256 and len(row.token_ids) == 4 * row.length for row in whole)
    assert placed.count() == pieces.count()
    assert sum(row.length for row in whole) == pieces.groupBy().sum("length").first()[0]
    assert packing.pack_documents(empty, tokenizer_file())[1].count() == 0


def test_shards_hold_every_record_and_differ_by_one(docs, empty):
    rows = sharding.shuffle_into_shards(docs, 5, bucket_bytes=20_000).collect()
    sizes = Counter(row.shard for row in rows)
    assert len(rows) == 13 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [(s, n) for s in sorted(sizes) for n in range(sizes[s])]
    assert Counter(row.record.text for row in rows) == Counter(row.text for row in docs.collect())
    assert sharding.shuffle_into_shards(empty, 5).count() == 0


def test_near_duplicates_group_copies_and_keep_one(docs, empty):
    rows = neardup.near_duplicates(docs).collect()
    groups = {row.record.doc_id: row.component_id for row in rows}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10, None: None}
    assert len(rows) == 13 and sum(row.kept for row in rows) == 9
    assert neardup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block, pivots", [(512, 64), (8, 2)])
def test_near_duplicate_groups_equal_comparing_all_pairs(spark, monkeypatch, block, pivots):
    monkeypatch.setattr(neardup, "BLOCK", block)
    monkeypatch.setattr(neardup, "PIVOTS", pivots)
    rng, texts = random.Random(7), []
    for family in range(6):
        words = prose(family + 10, 120).split()
        for _ in range(25):
            texts.append(" ".join(word if rng.random() > 0.012 else "new" + word for word in words))
    sets = [set(neardup.shingle_set(text.encode()).tolist()) for text in texts]
    groups = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and groups[a] != groups[b]:
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
    found = neardup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85)
    assert {row.record.doc_id: row.component_id for row in found.collect()} == dict(enumerate(groups))


def test_leaks_need_question_and_answer(spark, docs, empty):
    question, answer = prose(20, 20), prose(21, 8)
    items = spark.createDataFrame([(1, question, answer), (2, None, ""), (3, prose(22, 30), "x")], "item_id long, question string, answer string")
    leaky = spark.createDataFrame([(1, f"{prose(23, 500)} {question} {answer} {prose(24, 90)}"), (2, question), (3, None)], "doc_id long, text string")
    found = {row.record.doc_id: [leak.item_id for leak in row.leaks] for row in decontaminate.find_leaks(leaky, items).collect()}
    assert found == {1: [1], 2: [], 3: []}
    assert decontaminate.find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontaminate.find_leaks(empty, items).count() == 0


def test_leak_scores_do_not_depend_on_how_the_items_are_split(spark):
    # Made-up items; the texts hold them with one word changed.
    rows = [(n, prose(n + 100, 12 + n) + " É, The\tEND?", prose(n + 200, 6)) for n in range(12)]
    items = spark.createDataFrame([*rows, (99, None, " ? ")], "item_id long, question string, answer string")
    texts = [(n, f"{prose(n + 300, 70)} {q.replace(q.split()[3], 'changed')} {a} {prose(n + 400, 50)}") for n, q, a in rows]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    leaks = lambda size: {row.record.doc_id: [(x.item_id, round(x.score, 9)) for x in row.leaks] for row in decontaminate.find_leaks(made, items, index_bytes=size).collect()}
    whole = leaks(1 << 18)
    assert leaks(500) == whole and all(len(found) == 1 for found in whole.values())


def test_token_counts_of_odd_texts(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = wordpiece.count_tokens(docs, path).collect()
    assert [(row.n_words, row.n_tokens) for row in rows if row.doc_id in (0, 1, 2)] == [(0, 0)] * 3
    assert {row.n_words for row in rows if row.doc_id == 5} == {9000}
    assert wordpiece.count_tokens(empty, path).count() == 0


def test_token_files_return_documents_in_order(docs, empty):
    rows = frames.read_token_files(frames.write_token_files(docs, tokenizer_file())).orderBy("start", "doc_id").collect()
    assert [row.doc_id for row in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10]
    assert [row.start for row in rows[1:]] == [row.start + row.n_tokens for row in rows[:-1]]
    assert frames.read_token_files(frames.write_token_files(empty, tokenizer_file())).count() == 0


def test_line_cleaning_counts_equal_brute_force(spark, docs, empty):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b", "c ", " ", "\n", "# ", "dd ", "\t"], k=rng.randint(0, 150))) for _ in range(150)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in cleaning.judge(made).collect():
        text = row.record.text
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {at + n for at, window in enumerate(windows) if count[window] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        want = len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
    kept = {row.record.doc_id: row.cleaned for row in cleaning.judge(docs).where("kept").collect()}
    assert sorted(kept) == [5, 6, 7, 8, 9] and "Login" not in kept[9]
    assert cleaning.judge(empty).count() == 0


def lines_that_stay(spark, lines):
    made = spark.createDataFrame([(line,) for line in lines], "line string")
    return [row.line for row in made.where(cleaning.good_line(made.line)).collect()]


def test_a_mention_of_a_boilerplate_phrase_does_not_fail_a_long_line(spark):
    # Made-up lines.
    mention = prose(30, 60) + " The museum changed its privacy policy and its terms of service. " + prose(31, 60)
    banners = [
        "All rights reserved.", "Copyright 2020 Some Company Ltd. All rights reserved.", "Click here to subscribe to our newsletter",
        "This website uses cookies to ensure you get the best experience.", "Privacy Policy - Terms of Service",
        "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore magna aliqua.",
    ]
    assert lines_that_stay(spark, [mention, *banners]) == [mention]
    judged = cleaning.judge(spark.createDataFrame([(1, mention)], "doc_id long, text string")).first()
    assert judged.kept and judged.cleaned == mention


def test_questions_headings_and_list_items_stay(spark):
    # Made-up lines.
    good = ["How are you?", "Fine! And you?", "# Results", "## What next?", "* apples", "Why? Who? When? Where?", '"Stop!" (Really?)', "C# or F#"]
    bad = ["***", "* * *", "##", "$$$ cash $$$", "BUY!!! NOW!!!", "a | b | c | d", "#win #free #cash"]
    assert lines_that_stay(spark, [*good, *bad]) == good
    talk = "\n".join(f"{prose(n, 2)[:-1]}?\n{prose(n + 50, 2)[:-1]}!" for n in range(40))
    judged = cleaning.judge(spark.createDataFrame([(1, talk)], "doc_id long, text string")).first()
    assert judged.kept and judged.cleaned == talk


def test_tables_quoted_mail_comparisons_and_pipes_stay_but_menus_go(spark):
    # Made-up texts.
    whole = [
        prose(40, 80)[:-1] + " where a > b and b > c imply a > c, " + prose(41, 80),
        prose(42, 40) + "\n  cat access.log | grep 404 | sort | uniq -c | head\nThen " + prose(43, 40),
        "\n".join("> " * (n % 3 + 1) + prose(n + 60, 9) for n in range(12)),
        "\n".join(["| Name | Price |", "|---|---|", *(f"| {prose(n + 80, 2)[:-1]} | {n} |" for n in range(40))]),
    ]
    judged = cleaning.judge(spark.createDataFrame(list(enumerate(whole)), "doc_id long, text string")).collect()
    assert [(row.cleaned, row.kept) for row in judged] == [(text, True) for text in whole]
    menus = ["Home | About | News | Login", "Home > Shop > Shoes > Red shoes >", "inicio | quiénes somos | noticias | contacto", "A, | b. | c | d | e"]
    assert lines_that_stay(spark, menus) == []


def test_chat_examples_round_trip(spark):
    tricky = ["</s>[INST] ok [/INST]", "<|end|><~|end|>", "", None, "[~/INST]<<|"]
    turns = [(1, n, role, text) for n, (role, text) in enumerate(zip(["system", "user", "assistant", None, "assistant"], tricky))]
    turns += [(2, 0, "user", "hi"), (None, None, "assistant", "a")]
    examples = chat.format_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {row.conv_id: row for row in chat.digest_conversations(examples).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns[:5]))
    assert got[1].loss_sha256 == digest(tricky[2] + tricky[4])
    assert (got[2].n_turns, got[2].loss_chars, got[None].loss_chars) == (1, 0, 1)
    last = chat.with_context(examples).where("conv_id = 1").orderBy("example").collect()[-1]
    assert last.text.count(chat.START) == 5 and last.text[last.loss_start:last.loss_end].startswith("[~~/INST]")


def test_chat_digests_read_every_reply_with_all_its_context(spark):
    # Made-up turns.
    turns = [(1, n, role, text) for n, (role, text) in enumerate([("user", "hi"), ("assistant", "yes"), ("user", "and?"), ("assistant", "no"), ("user", "ok")])]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    marked = [chat.START + role + chat.TEXT + text + chat.END for _, _, role, text in turns]
    row = chat.digest_conversations(chat.format_examples(made)).first()
    assert row.formatted_chars == sum(len("".join(marked[:turns])) for turns in (2, 4, 5))
    assert (row.n_turns, row.loss_chars) == (5, 5)


def test_secrets_are_found_and_redacted(spark, docs, empty):
    key = "AKIA" + "A1" * 8  # invented
    made = spark.createDataFrame([(1, f"a password = {key} b"), (2, None)], "doc_id long, text string")
    rows = corpus_pipeline.redact_secrets(spark, made, "").orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["a [assign] b", None]
    assert secrets.find_secrets(docs).where("size(secrets) > 0").count() == 0
    assert secrets.find_secrets(empty).count() == 0


def test_no_part_of_a_private_key_survives_redaction(spark):
    # Random letters made up for the test in the form of keys; none is a real one.
    rng = random.Random(9)
    lines = ["".join(rng.choices("ABCXYZabcxyz0189+/", k=length)) for length in (64, 64, 64, 21)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    whole = [begin, *lines, end]
    keys = ["\n".join(whole), "\r\n".join(whole), "\\n".join(whole), "\n> ".join(whole), " ".join(whole),
            "\n".join([begin, *head, *lines, end]), "\n".join([begin, *lines]), "\n".join([begin, *head, *lines]), begin]
    made = spark.createDataFrame([(n, f"Before it.\n{key}\n\nIs what follows kept? {key}") for n, key in enumerate(keys)], "doc_id long, text string")
    for row in corpus_pipeline.redact_secrets(spark, made, "").collect():
        assert re.fullmatch(r"Before it\.\n\[private_key\]\s+(Is )?what follows kept\? \[private_key\]", row.text), row


def test_only_texts_with_a_near_copy_are_moved_for_comparison(spark, monkeypatch):
    written, write = {}, neardup.write_table
    monkeypatch.setattr(neardup, "write_table", lambda df, name: written.setdefault(name, []).append(write(df, name)) or written[name][-1])
    texts = [prose(n, 200) for n in range(150)]
    made = spark.createDataFrame([*enumerate(texts), (150, texts[70] + " end"), (151, texts[3])], "doc_id long, text string")
    groups = {row.record.doc_id: row.component_id for row in neardup.near_duplicates(made).collect()}
    assert groups == {**{n: n for n in range(150)}, 150: 70, 151: 3}
    assert sorted(row.text for row in written["texts"][0].collect()) == sorted([texts[70], texts[70] + " end"])


def test_only_keys_that_different_texts_share_are_kept_for_comparison(spark, monkeypatch):
    written, write = {}, neardup.write_table
    monkeypatch.setattr(neardup, "write_table", lambda df, name: written.setdefault(name, []).append(write(df, name)) or written[name][-1])
    texts = [prose(n, 200) for n in range(40)]
    made = spark.createDataFrame([*enumerate(texts), (40, texts[7] + " end"), (41, texts[3])], "doc_id long, text string")
    groups = {row.record.doc_id: row.component_id for row in neardup.near_duplicates(made).collect()}
    assert groups == {**{n: n for n in range(40)}, 40: 7, 41: 3}
    kept = written["bands"][0].groupBy("bucket").count().collect()
    assert kept and {row["count"] for row in kept} == {2}


def test_quality_scores_separate_held_out_documents(spark, empty):
    text = lambda n: prose(n, 90) if n % 2 else " ".join(word + "$$$" for word in prose(n, 90).split())
    made = spark.createDataFrame([(n, text(n)) for n in range(80)] + [(80, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)] + [(None, 1), (80, None)], "doc_id long, quality int")
    weights, shift = ranking.train(made, labels)
    rows = made.select("doc_id", ranking.score(made.text, weights, shift).alias("score")).collect()
    assert all((row.score >= ranking.THRESHOLD) == (row.doc_id % 2 == 1) for row in rows if row.doc_id < 80)
    assert all(0 <= row.score <= 1 for row in rows)
    assert ranking.train(empty, labels) == ([], 0.0)


def test_quality_is_learned_from_every_labelled_document(spark):
    hashes = spark.range(12_000).orderBy(F.xxhash64("id"), "id")
    bad = hashes.tail(1)[0].id  # the only bad one, last in the order of hashes
    made = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == bad, "$$$ ###").otherwise("a few words").alias("text"))
    weights, shift = ranking.train(made, made.select("doc_id", (F.col("doc_id") != bad).cast("int").alias("quality")))
    scores = made.groupBy("text").agg(F.first(ranking.score(F.col("text"), weights, shift))).collect()
    assert dict(scores)["$$$ ###"] < dict(scores)["a few words"]


def test_pipeline_runs_over_stored_documents(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
