"""Byte-pair encoding and decoding of whole text columns.

Text is cut into pieces by the vocabulary's split pattern. Few pieces are new, so each task
remembers the ids of pieces it has met, and encodes the distinct new ones of a block of texts
together: they form one corpus over which the vocabulary's merges are replayed. An inverted
index leads from each mergeable pair to the places where it stands. Merges are taken in rank
order; each touches only its own places and their neighbours.
"""

from __future__ import annotations

import base64
import heapq
import json
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import in_small_batches

#: How these vocabularies cut text: English endings, then runs of letters, digits, other signs and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text encoded together, words merged together, and pieces remembered; they bound memory only.
BLOCK_CHARS = 1_000_000
REPLAY_WORDS = 10_000
KNOWN_PIECES = 150_000

_SHIFT = 32
_LOW = (1 << _SHIFT) - 1


class Vocabulary(NamedTuple):
    """A byte-level vocabulary.

    tokens: the bytes of each id. merges: for a pair of ids (left << 32 | right), the order in
    which it merges and the id it gives (order << 32 | id). special: strings that are one token
    wherever they stand in a text.
    """

    tokens: dict[int, bytes]
    merges: dict[int, int]
    special: dict[str, int]
    pattern: str = SPLIT_PATTERN


def read_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """A rank file: one base64 token and its rank a line. Any two tokens that together spell a token may merge."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                merges[left << _SHIFT | right] = rank << _SHIFT | rank
    return Vocabulary({rank: token for token, rank in ranks.items()}, merges, {}, pattern)


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in JSON vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_json(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """A JSON vocabulary: ids by token, the list of merges in order, and the added special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    letters = printable_bytes()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
    merges = {ids[a] << _SHIFT | ids[b]: order << _SHIFT | ids[a + b] for order, (a, b) in enumerate(pairs)}
    tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
    special = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
    return Vocabulary(tokens, merges, special, pattern)


class Merges:
    """Replays a vocabulary's merges over many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.merge_of = vocabulary.merges.get
        single = {token[0]: i for i, token in vocabulary.tokens.items() if len(token) == 1}
        self.first = np.array([single.get(b, 0) for b in range(256)])
        #: The merge of each two bytes, or -1.
        self.pairs = np.array([[self.merge_of(a << _SHIFT | b, -1) for b in self.first.tolist()] for a in self.first.tolist()])

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word after all merges that apply to it.

        In every word the earliest merge goes first and, among equal ones, the leftmost. Words
        do not affect each other, so one pass over all of them in merge order gives the same
        ids. When a merge makes an even earlier one possible, that word's other places wait
        until it is done.
        """
        merge_of = self.merge_of
        data = np.frombuffer(b"".join(b"\0" + word for word in words) + b"\0", np.uint8)
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        ids = self.first[data]
        ids[starts] = -1
        symbols: list[int] = ids.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))

        merges = self.pairs[data[:-1], data[1:]]
        merges[starts[:-1]] = merges[starts[1:] - 1] = -1
        at = np.flatnonzero(merges >= 0)
        at = at[np.argsort(merges[at], kind="stable")]
        ordered = merges[at]
        cuts = np.flatnonzero(np.diff(ordered, prepend=-1))
        places = dict(zip(ordered[cuts].tolist(), (x.tolist() for x in np.split(at, cuts[1:])), strict=True)) if len(at) else {}
        queue = list(places)
        while queue:
            merge = heapq.heappop(queue)
            new_id = merge & _LOW
            waiting: set[int] = set()
            later: list[int] = []
            for at in sorted(places.pop(merge)):
                if waiting and bisect_right(starts, at) in waiting:
                    later.append(at)
                    continue
                gone = after[at]
                left, right = symbols[at], symbols[gone]
                if left < 0 or right < 0 or merge_of(left << _SHIFT | right) != merge:
                    continue
                symbols[at], symbols[gone] = new_id, -2
                following = after[at] = after[gone]
                previous, before[following] = before[at], at
                other = symbols[previous]
                if other >= 0 and (new := merge_of(other << _SHIFT | new_id)) is not None:
                    if new in places:
                        places[new].append(previous)
                    else:
                        places[new] = [previous]
                        heapq.heappush(queue, new)
                    if new < merge:
                        waiting.add(bisect_right(starts, at))
                other = symbols[following]
                if other >= 0 and (new := merge_of(new_id << _SHIFT | other)) is not None:
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heapq.heappush(queue, new)
                    if new < merge:
                        waiting.add(bisect_right(starts, at))
            if later:
                if merge not in places:
                    heapq.heappush(queue, merge)
                places.setdefault(merge, []).extend(later)
        return [[i for i in symbols[a + 1 : b] if i >= 0] for a, b in pairwise(starts.tolist())]


class Pieces:
    """What is known of the pieces met so far: what `value` makes of the ids of each.

    Two generations bound the memory: when the younger one is full, it replaces the older one,
    from which pieces return when they are met again. Pieces given at the start always stay.
    """

    def __init__(self, vocabulary: Vocabulary, start: dict, value: Callable[[list[int]], object]):
        self.merges, self.start, self.value = Merges(vocabulary), start, value
        self.known, self.old = dict(start), {}

    def learn(self, pieces: set[str]) -> dict:
        """Merge the pieces not met before; the returned table has all of `pieces`."""
        if len(self.known) + len(pieces) > KNOWN_PIECES:
            self.known, self.old = dict(self.start), self.known
        new = []
        for piece in pieces - self.known.keys():
            if piece in self.old:
                self.known[piece] = self.old[piece]
            else:
                new.append(piece)
        for i in range(0, len(new), REPLAY_WORDS):
            part = new[i : i + REPLAY_WORDS]
            merged = self.merges.replay([piece.encode("utf-8", "replace") for piece in part])
            self.known.update(zip(part, map(self.value, merged), strict=True))
        return self.known


def token_texts(vocabulary: Vocabulary) -> dict[str, int]:
    """The tokens that are valid text, with their ids."""
    texts = {}
    for i, token in vocabulary.tokens.items():
        try:
            texts[token.decode("utf-8")] = i
        except UnicodeDecodeError:
            continue
    return texts


def packed(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts one block at a time; a piece that is a token as a whole needs no merge."""

    def __init__(self, vocabulary: Vocabulary):
        self.cut = regex.compile(vocabulary.pattern).findall
        self.pieces = Pieces(vocabulary, {text: packed([i]) for text, i in token_texts(vocabulary).items()}, packed)
        self.tokens = np.full(max(vocabulary.tokens, default=0) + 1, None, object)
        self.tokens[list(vocabulary.tokens)] = list(vocabulary.tokens.values())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        for block in blocks(texts):
            cut = [self.cut(text) for text in block]
            ids = self.pieces.learn(set(chain.from_iterable(cut))).__getitem__
            for pieces in cut:
                yield b"".join(map(ids, pieces))

    def decode(self, ids: bytes) -> bytes:
        """What packed ids spell."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the pieces of earlier ones."""
    return Encoder(shared.value)


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about BLOCK_CHARS together; a longer one stays whole, alone."""
    block: list[str] = []
    held = 0
    for text in texts:
        if block and held + len(text) > BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "tokens", decoded: bool = False) -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers; a null or empty text has none.

    With `decoded`, the new column is a struct of the ids and the bytes that they decode to, so
    that a corpus can be checked while it is written. Special tokens get no treatment of their
    own. A column named like `into` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids binary, decoded binary>" if decoded else "binary")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in batches:
            ids = list(encoder.encode([t or "" for t in batch.to_pylist()]))
            column = pa.array(ids, pa.binary())
            if decoded:
                column = pa.StructArray.from_arrays([column, pa.array(map(encoder.decode, ids), pa.binary())], ["ids", "decoded"])
            yield column

    return in_small_batches(df).withColumn(into, tokens(F.col(text)))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's packed token ids spell; null ids spell nothing. An unknown id fails the job."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in batches:
            yield pa.array((encoder.decode(x or b"") for x in batch.to_pylist()), pa.binary())

    return in_small_batches(df).withColumn(into, spelled(F.col(ids)))
