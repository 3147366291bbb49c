"""Token counts by the whole-token shortcut.

Most pre-tokens of a text are themselves vocabulary strings.  Which of these
strings encode alone as one token is proved once, when the vocabulary is
loaded, by merging each of them.  Pre-tokens found in that set count as one;
only the others are merged.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanmove.llm.memory import given_back_when_idle
from urbanmove.llm.vocabulary import WORD_START, Remembered, load_vocabulary


class TokenCounter:
    """Counts the tokens that the tokenizer gives, without special tokens added."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.encode = tokenizer.encode
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.whole = frozenset(s for s in tokenizer.get_vocab(with_added_tokens=False)
                               if len(self.merge(s)) == 1)
        self.after_space = Remembered(lambda word: self.count_piece(" " + word))

    def count_piece(self, piece: str) -> int:
        if any(s in piece for s in self.special):
            return len(self.encode(piece, add_special_tokens=False).ids)
        return sum(1 if p in self.whole else len(self.merge(p)) for p, _ in self.split(piece))

    def count(self, text: str) -> int:
        first, *rest = WORD_START.split(text)
        return self.count_piece(first) + sum(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """The process's counter for a vocabulary; later tasks use it again."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as long column ``name``.

    NULL and empty texts have 0 tokens.  Special strings inside a text count
    as the tokenizer takes them by default, as one token.  Every row stays,
    repeated ones too; other columns pass through, one called ``name`` is
    replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        with given_back_when_idle():
            count = token_counter(vocabulary.value).count
            return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(name, counts(F.col(text)))
