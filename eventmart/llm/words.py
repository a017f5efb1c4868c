"""Words and word shingles of many texts at once, hashed with NumPy.

The functions run inside Spark tasks on one Arrow batch at a time. A word is a run of bytes
other than ASCII white space; A-Z count as a-z unless case is kept. Hashes have 64 bits and are
the same in every process, so tables of hashes can be joined and compared across a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

#: Bytes of text that are hashed together; it bounds the memory of the arrays.
BLOCK_BYTES = 1_000_000
#: Bytes of rows that Spark hands to Python together.
BATCH_BYTES = 12_000_000
SPACES = b" \t\n\v\f\r"

_random = np.random.Generator(np.random.PCG64(20))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[list(SPACES)] = 0
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; distinct inputs stay distinct."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows; from now on the session hands Python at most BATCH_BYTES of them at a time, or one long row."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


class Words(NamedTuple):
    """Words of a list of texts: text i holds words offsets[i] up to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: list[str | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about `size` bytes at a time, each with the first one's index.

    A null text is empty. A text longer than `size` makes a block of its own and stays whole.
    """
    first, block, held = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if block and held + len(raw) > size:
            yield first, block
            first, block, held = i, [], 0
        block.append(raw)
        held += len(raw)
    if block:
        yield first, block


def split_words(block: list[bytes], keep_case: bool = False) -> Words:
    joined = b" ".join(block) + b" "
    data = np.frombuffer(joined if keep_case else joined.lower(), np.uint8)
    lengths = np.fromiter(map(len, block), np.int64, len(block))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    edge = np.diff((_BYTE[data] != 0).view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    offsets = np.searchsorted(starts, begins)
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), offsets)
    powers = np.multiply.accumulate(np.full(int((ends - starts).max()) + 1, _BASE))
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    terms = _BYTE[data] * powers[np.minimum(place, len(powers) - 1)]
    return Words(data, starts, ends, mix(np.add.reduceat(terms, starts)), offsets)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every `size` neighbouring words, in order."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, np.uint64(size))
    for j in range(size):
        total += hashes[j : j + count] * _PLACE[j]
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer words has its whole sequence as one."""
    grams = sequence_hashes(words.hashes, size)
    for begin, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        if end - begin >= size:
            yield np.unique(grams[begin : end - size + 1])
        else:
            yield sequence_hashes(words.hashes[begin:end], end - begin) if end > begin else grams[:0]
