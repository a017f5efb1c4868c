"""Token counts of texts without encoding them.

Most pieces of a text are one token as a whole. Which vocabulary strings are is proved once,
before any text is read: the string must come out of the split pattern uncut, and its merges
must end in that very token. Texts then count such pieces directly. Only other pieces are
merged, each distinct one once a worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.bpe import Merges, Pieces, Vocabulary, blocks, token_texts
from eventmart.llm.words import in_small_batches


def single_tokens(vocabulary: Vocabulary) -> dict[str, int]:
    """Vocabulary strings that encode, standing alone, as exactly one token; each counts 1."""
    cut = regex.compile(vocabulary.pattern).findall
    texts = [text for text in token_texts(vocabulary) if cut(text) == [text]]
    merged = Merges(vocabulary).replay([text.encode() for text in texts])
    return {text: 1 for text, ids in zip(texts, merged, strict=True) if len(ids) == 1}


class Counter:
    """Counts tokens of texts, remembering the counts of pieces that need merges."""

    def __init__(self, vocabulary: Vocabulary, single: dict[str, int]):
        self.cut = regex.compile(vocabulary.pattern).findall
        self.pieces = Pieces(vocabulary, single, len)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def count(self, texts: list[str]) -> Iterator[int]:
        for block in blocks(texts):
            parts = [self.special.split(text) for text in block]
            cut = [[piece for part in own for piece in self.cut(part)] for own in parts]
            tokens = self.pieces.learn(set().union(*cut)).__getitem__
            for pieces, own in zip(cut, parts, strict=True):
                yield sum(map(tokens, pieces)) + len(own) - 1


@lru_cache(maxsize=1)
def _counter(shared: Broadcast) -> Counter:
    """One counter for all tasks of a Python worker."""
    return Counter(*shared.value)


def count_tokens(df: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens; null and empty texts have 0.

    A special token's string inside a text is one token. A column named like `into` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, single_tokens(vocabulary)))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared)
        for batch in batches:
            yield pa.array(counter.count([t or "" for t in batch.to_pylist()]), pa.int64())

    return in_small_batches(df).withColumn(into, tokens(F.col(text)))
