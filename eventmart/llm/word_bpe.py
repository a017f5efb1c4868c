"""Byte-pair encoding for vocabularies of lower-case words, by guess and proof.

Such a vocabulary drops white space and marks the end of a word inside its tokens. Each new word
is first cut greedily into the longest tokens. A row of tokens is what the merges would give
exactly if no two neighbours would have merged across their border; all borders of a block of
words are tested together. Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.bpe import blocks, printable_bytes
from eventmart.llm.words import in_small_batches

#: How these vocabularies cut text: English endings, runs of letters, single digits, runs of other signs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words and stretches of text whose ids a worker remembers; it bounds memory only.
KNOWN_WORDS = 200_000
#: Stands for the end of a word; words are held as one character a byte.
END = "Ā"
#: Words up to this many bytes are merged side by side, longer ones each by itself.
SHORT_WORD = 64
NEVER = 1 << 31
_SHIFT = 32


class Vocabulary(NamedTuple):
    """tokens: each id's text. spelled: the same as one character a byte, with END. merges: left, right and
    resulting id of each merge, in order. special: strings that are one token wherever they stand in a text."""

    tokens: list[str]
    spelled: list[str]
    merges: np.ndarray
    special: dict[str, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a JSON vocabulary with a word-end suffix."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, letters = content["model"], printable_bytes()
    ids, suffix = model["vocab"], model["end_of_word_suffix"]
    special = {x["content"]: x["id"] for x in content.get("added_tokens", [])}
    tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
    spelled = list(tokens)
    for token, i in ids.items():
        tokens[i] = token
        if token not in special:
            body = token.removesuffix(suffix)
            spelled[i] = "".join(chr(letters[c]) for c in body) + END * (body != token)
    for token, i in special.items():
        tokens[i] = token
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(tokens, spelled, np.array([[ids[a], ids[b], ids[a + b]] for a, b in pairs]), special, pattern)


class Merges:
    """Finds the ids of words: guesses them, tests the guess and merges the rest exactly."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, made = vocabulary.merges.T
        size = len(vocabulary.tokens)
        #: The place in the order of merges at which a token is made (-1: a single byte), and its two halves.
        self.made_at, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.made_at[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        pairs = left << _SHIFT | right
        self.merge_of = {pair: (order, new) for order, (pair, new) in enumerate(zip(pairs.tolist(), made.tolist(), strict=True))}
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.single = {text: i for i, text in enumerate(vocabulary.spelled) if text and self.made_at[i] < 0}
        self.length = np.array([len(text) for text in vocabulary.spelled])
        self.new = made
        self.inner, self.final = (np.array([self.single.get(chr(b) + end, -1) for b in range(257)]) for end in ("", END))

        # A token is fit for a guess if its own text would end up as that token.
        whole = self.apart(left, right, np.arange(len(made)))
        fit = np.array([bool(text) for text in vocabulary.spelled])
        for a, b, new, alone in zip(left.tolist(), right.tolist(), made.tolist(), whole.tolist(), strict=True):
            fit[new] = alone and fit[a] and fit[b]
        self.longest = ahocorasick.Automaton()
        for i in np.flatnonzero(fit).tolist():
            self.longest.add_word(vocabulary.spelled[i], i)
        self.longest.make_automaton()

    def merge_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which merge joins each two tokens; NEVER if none does."""
        pair = left << _SHIFT | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], NEVER)

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """For each two neighbouring tokens: whether no merge joins parts of both before the merge numbered `until`.

        The history of both is played backwards. Whichever was made last is undone, which shows
        the two parts that met at the border before. They would have merged if their merge comes
        before either of them went into a larger part; of equal merges, the leftmost goes first.
        """
        result = np.ones(len(left), bool)
        rows, left_until, right_until = np.arange(len(left)), until, until
        while len(rows):
            merge = self.merge_order(left, right)
            joined = (merge < left_until) & (merge <= right_until)
            result[rows[joined]] = False
            a, b = self.made_at[left], self.made_at[right]
            undo_left = a > b
            left_until, right_until = np.where(undo_left, a, left_until), np.where(undo_left, right_until, b)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
            on = ~joined & (np.maximum(a, b) >= 0)
            rows, left, right, left_until, right_until = (x[on] for x in (rows, left, right, left_until, right_until))
        return result

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest tokens from left to right: all ids, where each word's ids start, and which words are proven."""
        text = "".join(words)
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(text)), np.int64).reshape(-1, 2)
        ends, ids = found[:, 0] + 1, found[:, 1]
        stops = np.cumsum([len(word) for word in words])
        starts = np.searchsorted(ends, np.concatenate([[0], stops]), "right")
        word = np.searchsorted(stops, ends)
        covered = np.bincount(word, self.length[ids], len(words))
        proven = covered == np.diff(stops, prepend=0)
        border = np.flatnonzero(word[1:] == word[:-1])
        pairs, where = np.unique(ids[border] << _SHIFT | ids[border + 1], return_inverse=True)
        apart = self.apart(pairs >> _SHIFT, pairs & ((1 << _SHIFT) - 1), np.full(len(pairs), NEVER))
        proven[word[border[~apart[where]]]] = False
        return ids, starts, proven

    def merge_together(self, words: list[str]) -> list[bytes]:
        """The packed ids of short words after all their merges; in each step every word makes its earliest one.

        Among equal merges the leftmost goes first. The slot of a word's end holds no symbol, so
        nothing merges across words.
        """
        letters = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        stops = np.cumsum([len(word) for word in words])
        starts = np.concatenate([[0], stops[:-1]])
        symbols = self.inner[letters]
        symbols[stops - 2] = self.final[letters[stops - 2]]
        size = len(symbols)
        places = np.arange(size)
        after, before = (places + 1) % size, (places - 1) % size

        def offers(at: np.ndarray) -> np.ndarray:
            left, right = symbols[at], symbols[after[at]]
            return np.where((left < 0) | (right < 0), NEVER, self.merge_order(left, right)) * size + at

        offered = offers(places)
        while True:
            best = np.minimum.reduceat(offered, starts)
            best = best[best < NEVER * size]
            if not len(best):
                break
            at = best % size
            gone = after[at]
            symbols[at], symbols[gone] = self.new[best // size], -1
            offered[gone] = NEVER * size
            after[at] = after[gone]
            before[after[at]] = at
            for changed in (at, before[at]):
                offered[changed] = offers(changed)
        left = symbols >= 0
        packed, cuts = symbols[left].astype("<i4").tobytes(), (4 * np.cumsum(left)[stops - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)]

    def merge(self, word: str) -> list[int]:
        """The same for one word of any length, with its possible merges in a queue."""
        symbols = [self.single[c] for c in word[:-2]] + [self.single[word[-2:]]]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(symbols) and (merge := self.merge_of.get(symbols[at] << _SHIFT | symbols[after[at]])):
                heapq.heappush(queue, (merge[0], at, merge[1]))

        for at in range(len(symbols) - 1):
            offer(at)
        while queue:
            order, at, new = heapq.heappop(queue)
            gone = after[at]
            if symbols[at] < 0 or gone >= len(symbols) or self.merge_of.get(symbols[at] << _SHIFT | symbols[gone]) != (order, new):
                continue
            symbols[at], symbols[gone], after[at] = new, -1, after[gone]
            if after[at] < len(symbols):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in symbols if i >= 0]

    def encode(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        spelled = [word.encode("utf-8", "replace").decode("latin-1") + END for word in words]
        ids, starts, proven = self.guess(spelled)
        packed, starts = ids.astype("<i4").tobytes(), (4 * starts).tolist()
        result = [packed[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        failed = np.flatnonzero(~proven).tolist()
        short = [i for i in failed if len(spelled[i]) <= SHORT_WORD]
        if short:
            for i, own in zip(short, self.merge_together([spelled[i] for i in short]), strict=True):
                result[i] = own
        for i in failed:
            if len(spelled[i]) > SHORT_WORD:
                result[i] = np.array(self.merge(spelled[i]), "<i4").tobytes()
        return result


class Encoder:
    """Encodes texts, remembering the ids of words and of stretches without white space."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges, self.special = Merges(vocabulary), vocabulary.special
        self.words = regex.compile(vocabulary.pattern).findall
        # str.split takes four control characters for white space that the vocabularies do not.
        self.controls, self.visible = regex.compile("[\x1c-\x1f]").search, regex.compile(r"\S+").findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")" if special else r"(?!)")
        self.tokens = np.array(vocabulary.tokens, object)
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def recall(self, texts: set[str]) -> set[str]:
        """Bring what older memory knows of the texts back; returns those never met."""
        new = texts - self.known.keys()
        back = new & self.old.keys()
        self.known.update((text, self.old[text]) for text in back)
        return new - back

    def learn(self, stretches: set[str]) -> None:
        if len(self.known) + len(stretches) > KNOWN_WORDS:
            self.known, self.old = {}, self.known
        cut = {stretch: self.words(stretch) for stretch in self.recall(stretches)}
        words = list(self.recall(set(chain.from_iterable(cut.values()))))
        if words:
            self.known.update(zip(words, self.merges.encode(words), strict=True))
        ids = self.known.__getitem__
        self.known.update([(stretch, b"".join(map(ids, own))) for stretch, own in cut.items()])

    def parts(self, text: str) -> list[list[str] | int]:
        """A text's stretches in standard form, and the ids of special strings between them."""
        parts: list[list[str] | int] = []
        for part in self.find_special.split(text):
            if part in self.special:
                parts.append(self.special[part])
            elif part:
                # Each letter is put into lower case by itself: a capital sigma never turns into a final one.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                parts.append(self.visible(plain) if self.controls(plain) else plain.split())
        return parts

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for block in blocks(texts):
            cut = [self.parts(text) for text in block]
            self.learn({stretch for parts in cut for part in parts if isinstance(part, list) for stretch in part})
            ids = self.known.__getitem__
            for parts in cut:
                yield b"".join(p.to_bytes(4, "little") if isinstance(p, int) else b"".join(map(ids, p)) for p in parts)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=1)
def _encoder(shared: Broadcast) -> Encoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(shared.value)


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "tokens", decoded: bool = False) -> DataFrame:
    """Add each text's token ids, an array of int; a null or empty text has none.

    With `decoded`, the new column is a struct of the ids and the text that they decode to. A
    special token's string inside a text is that token. A column named like `into` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids array<int>, decoded string>" if decoded else "array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in batches:
            packed = list(encoder.encode([t or "" for t in batch.to_pylist()]))
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
            ids = np.frombuffer(b"".join(packed), "<i4")
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            if decoded:
                texts = [encoder.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                column = pa.StructArray.from_arrays([column, pa.array(texts, pa.string())], ["ids", "decoded"])
            yield column

    return in_small_batches(df).withColumn(into, tokens(F.col(text)))


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the tokens that each row's ids stand for, joined by one space; null ids stand for nothing.

    Tokens keep their mark of a word's end, so words can be put together again. An unknown id
    fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def spelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared)
        for batch in batches:
            yield pa.array((encoder.decode(np.array(x or [], int)) for x in batch.to_pylist()), pa.string())

    return in_small_batches(df).withColumn(into, spelled(F.col(ids)))
