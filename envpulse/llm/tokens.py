"""Token ids of whole texts, encoded word by word with a bounded cache."""

from __future__ import annotations

import functools
import os
import string
from array import array

WORD_BPE = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None, name: str = WORD_BPE) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with the word-based BPE vocabulary, one distinct word at a time.

    The vocabulary ignores case, drops white space and splits letters from
    punctuation before it merges. A text's ids are therefore the ids of its
    white-space separated words in order, and ``Word``, ``word`` and ``word,``
    share the merges of ``word``. Known words are looked up; the tables are
    emptied when they hold ``max_words`` words, which never changes a result.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        # How the vocabulary spells each lower-case Latin-1 letter.
        letters = filter(str.isalpha, map(chr, range(128, 256)))
        self._spelling = {ord(letter): split(letter)[0][0] for letter in letters}
        self._max_words = max_words
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _full(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(string.punctuation)
        if not core.isalpha() or not (core.isascii() or max(core) < "\u0100"):
            return self._full(text)
        tail = text[len(core):]
        core = core.lower()
        parts = self._parts
        ids = parts.get(core)
        if ids is None:
            spelled = core if core.isascii() else core.translate(self._spelling)
            ids = parts[core] = array("I", [token.id for token in self._merge(spelled)]).tobytes()
        if tail:
            if tail not in parts:
                parts[tail] = self._full(tail)
            ids += parts[tail]
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        if len(self._words) > self._max_words:
            self._words.clear()
            self._parts.clear()
        words = self._words
        found = []
        for text in texts:
            split = text.split()
            for word in set(split).difference(words):
                words[word] = self._word(word)
            found.append(b"".join(map(words.__getitem__, split)))
        return found


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for ``path``, shared by the tasks that a worker runs in turn."""
    return WordTokenizer(path)
