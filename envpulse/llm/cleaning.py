"""Line-first cleaning of documents, with built-in functions only.

Every line is judged on its own: lines made of symbols or shouting, navigation
bars and boilerplate are removed. A document is rejected if too much of its text
went that way, or if it fails the basic checks of length and repetition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of consent banners, page furniture and placeholder text, in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here to", "enable javascript", "lorem ipsum",
    "privacy policy", "sign up for our newsletter", "terms of service", "this website uses cookies",
)
#: Words of placeholder text; they count only in lines that have a phrase of BOILERPLATE.
PLACEHOLDER = (
    "adipisci(?:ng)?", "aliqu(?:a|am|ip|et)", "amet", "commodo", "consectetu[er]r?", "consequat", "cupidatat", "dolor[ei]?", "eiusmod",
    "elit", "enim", "fugiat", "incididunt", "labor(?:e|is|um)", "magna", "mollit", "nostrud", "nulla", "pariatur", "reprehenderit",
    "tempor", "ullamco", "velit", "veniam", "voluptate",
)
#: Up to four words without digits or options, and lines of four or more such entries between bars or arrows.
ENTRY = r"(?!-)[^\s|>\p{N}]++(?:\s++(?!-)[^\s|>\p{N}]++){0,3}+\s*+"
MENU = rf"^\s*+(?:{ENTRY}[|>]\s*+){{3,}}(?:{ENTRY})?$"
MAX_MARKS = 0.05  # share of a line's characters
FEW_MARKS = 2  # so many never fail a line with other text
MAX_BOILERPLATE = 0.25  # share of a line's characters
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of the words
MAX_LOST = 0.3  # share of the characters


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def trimmed(text: Column) -> Column:
    """Text without white space at its ends."""
    return F.btrim(text, F.lit(SPACE))


def words_of(text: Column) -> Column:
    """The words of a text: what ASCII white space separates."""
    return F.filter(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), lambda word: word != "")


def count_of(text: Column, characters: str) -> Column:
    """How many of a text's characters are among ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{re.escape(characters)}]+", "")).cast("long")


def capitals_of(text: Column) -> Column:
    """How many capital letters a text has."""
    return F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has more than once."""

    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
        window = lambda at: F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))
        return F.sort_array(F.transform(starts, lambda at: F.struct(window(at).alias("hash"), at.alias("at"))))

    def again(found: Column) -> Column:
        same = lambda item, at: item["hash"].eqNullSafe(F.get(found, at)["hash"])
        repeated = F.filter(found, lambda item, at: same(item, at - 1) | same(item, at + 1))
        return F.sort_array(F.transform(repeated, lambda item: item["at"]))

    def covered(starts: Column) -> Column:
        # A window adds the words up to where the next one starts.
        added = F.transform(starts, lambda at, n: F.least(F.lit(3), F.coalesce(F.get(starts, n + 1) - at, F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, value: total + value)

    return bind(bind(bind(words, windows), again), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")
    return bind(lines, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def stray_marks(line: Column) -> Column:
    """How many marks a line has besides those that belong to its text.

    These are leading heading, list and quotation marks, the single ``?`` or ``!`` that
    ends a sentence, the bars of a table row, and ``|``, ``<`` and ``>`` between words.
    """
    marks = re.escape(SYMBOLS + "!?")
    quoting = rf"^\s*(?:>\s*)+(?=[^\s{marks}])"
    between = rf"(?<=[^\s{marks}] )[|<>](?= [^\s{marks}])"
    leading = rf"^\s*(?:#{{1,6}}|\*)\s+(?=[^\s{marks}])"
    ending = rf"""(?<=[^\s{marks}])[!?](?=["'”’»)\]]*(?:\s|$))"""
    table_row = line.rlike(rf"^\s*\|.*[^\s{marks}].*\|\s*$")
    text = F.when(table_row, F.replace(line, F.lit("|"), F.lit(""))).otherwise(line)
    return count_of(F.regexp_replace(text, f"{leading}|{quoting}|{ending}|{between}", ""), SYMBOLS + "!?")


def boilerplate_chars(low: Column) -> Column:
    """How many characters of a line in lower case belong to boilerplate phrases or placeholder words."""
    phrases = "|".join([*BOILERPLATE, rf"\b(?:{'|'.join(PLACEHOLDER)})\b"])
    return F.length(low) - F.length(F.regexp_replace(low, phrases, ""))


def good_line(line: Column) -> Column:
    """Whether a line stays: blank, or neither symbols, shouting, navigation nor boilerplate.

    Questions, exclamations, headings, list items, quoted mail, table rows, comparisons
    and shell pipes stay, and so does a long line that only mentions a boilerplate
    phrase. Navigation is a line of nothing but short entries between bars or arrows.
    """
    length = F.length(line)
    letters = F.length(F.regexp_replace(line, r"[^\p{L}]+", ""))
    calm = bind(letters, lambda letters: (letters < 20) | (capitals_of(line) <= 0.5 * letters))
    # Most lines have few marks of any kind, so only the others are looked at closely.
    allowed = F.greatest(MAX_MARKS * length, F.least(F.lit(FEW_MARKS), length / 2))
    punctuation = ((count_of(line, SYMBOLS + "!?") <= MAX_MARKS * length) | (stray_marks(line) <= allowed)) & calm
    navigation = (count_of(line, "|>") >= 3) & line.rlike(MENU)
    low = F.lower(line)
    boilerplate = F.lit(False)
    for phrase in BOILERPLATE:
        boilerplate |= low.contains(phrase)
    boilerplate &= boilerplate_chars(low) > MAX_BOILERPLATE * F.length(trimmed(line))
    return (trimmed(line) == "") | (punctuation & ~navigation & ~boilerplate)


def clean_lines(text: Column) -> Column:
    """The text without its failing lines."""
    return F.array_join(F.filter(F.split(text, "\n"), good_line), "\n")


def judge(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in ``record``, with the counts and the verdict on its whole ``text``.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed``, ``kept`` and ``cleaned``, the text that good lines leave.
    Null texts count as empty; texts with few words fail, so empty ones go.
    """
    text = F.coalesce("record.text", F.lit(""))
    counts = F.struct(
        bind(words_of(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )).alias("words"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        clean_lines(text).alias("cleaned"),
    )
    # Filters on the result of a generator stay above it, so they never repeat this work.
    counted = docs.select(F.struct("*").alias("record")).select("record", F.inline(F.array(counts)))
    n_words, n_repeat = F.col("words.n_words"), F.col("words.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED * n_words)
    lost = F.length(text) - F.length("cleaned")
    return counted.select(
        "record", n_words.alias("n_words"), "words.word_chars", "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (lost <= MAX_LOST * F.length(text))).alias("kept"), "cleaned",
    )
