"""A byte-level tokenizer that encodes each distinct word once per process."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

from urbanmove.llm.memory import forget_when_idle

# A space before a visible character always opens a new pre-token, so a text
# can be cut there without changing its tokens.
WORD_START = re.compile(r" (?=\S)")
# Letters, and signs that never share a pre-token with letters before them.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]*")
WORD_END = ",.;:!?\n"
# How byte-level vocabularies write a space.
SPACE = "\u0120"
REMEMBERED = 1_000_000


def load_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


class Remembered(dict):
    """Values of ``make(key)``, kept for the first ``limit`` keys until the process is idle."""

    def __init__(self, make, limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit = make, limit
        forget_when_idle(self.clear)

    def __missing__(self, key: str):
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class Encoder:
    """Token ids of whole texts as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merge = self.tokenizer.model.tokenize
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # How the vocabulary writes each of the letters.
        self.written = {c: as_bytes(chr(c))[0][0] for c in range(0x250) if LETTERS.fullmatch(chr(c))}
        self.after_space = Remembered(self.word_ids)
        self.after_letters = Remembered(self.ids)

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        """Ids of a space and ``word``, whose letters and the rest are encoded apart."""
        end = LETTERS.match(word).end()
        if end == len(word):
            tokens = self.merge(SPACE + word.translate(self.written))
            return array("I", [token.id for token in tokens]).tobytes()
        if 0 < end < len(word) and word[end] in WORD_END:
            return self.after_space[word[:end]] + self.after_letters[word[end:]]
        return self.ids(" " + word)

    def encode(self, text: str) -> bytes:
        first, *rest = WORD_START.split(text)
        return self.ids(first) + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The process's encoder for a vocabulary; later tasks use it again."""
    return Encoder(vocabulary)
