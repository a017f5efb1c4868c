"""Text scores from a byte model (prediction by partial matching) and from word frequencies.

Texts are scored as their words, A-Z as a-z, one space between them and an end. Each byte is
predicted from the longest known context of up to ORDER bytes. If the context never saw the
byte, the model escapes to a shorter one, where symbols that the longer context did see no
longer count. Each distinct symbol that a context saw gives up a part of one count to escapes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import in_small_batches, split_words, text_blocks
from eventmart.session import work_dir

ORDER = 5
#: What each distinct symbol of a context leaves to escapes.
DISCOUNT = 0.3
#: So many bytes with their contexts at most, the most frequent ones, are priced in every task; the others are looked up.
COMMON = 1 << 21
#: Every task may hold all contexts shorter than this: there are few, however long the texts are.
SHORT = 3
#: Counts that are looked up together; it bounds the memory of the arrays.
LOOKUP_ROWS = 200_000
#: Words that make up one part in WORD_SHARE of all training words, at most that many, are sent to every task.
WORD_SHARE = 1 << 19
#: Stands before and after every text; UTF-8 never has it.
EDGE = b"\xff"
#: Stands for the end of a text among the word hashes.
END = np.uint64(1)
BYTES, WORDS = 0, 1


def byte_codes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ORDER bytes before it as one number, and where each text's numbers begin."""
    texts = [b" ".join(text.lower().split()) for text in block]
    data = np.frombuffer(EDGE * ORDER + b"".join(text + EDGE + EDGE * ORDER for text in texts), np.uint8).astype(np.uint64)
    codes = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= data[ORDER - back : len(data) - back] << np.uint64(8 * back)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    own = np.ones(len(codes), bool)
    begins = np.concatenate([[0], np.cumsum(sizes + ORDER)])
    own[(begins[1:, None] - 1 - np.arange(ORDER)).ravel()] = False
    return codes[own], np.concatenate([[0], np.cumsum(sizes)])


def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the sums of their counts."""
    values, inverse = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return values, np.bincount(inverse, np.concatenate([p[1] for p in parts]), len(values)).astype(np.int64)


def count_corpus(df: DataFrame, text: str) -> DataFrame:
    """How often each byte with its context and each word occurs in all texts: kind, code, n."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[list, list] = ([], [])
            for _, block in text_blocks(batch.column(0).to_pylist()):
                found[BYTES].append(np.unique(byte_codes(block)[0], return_counts=True))
                found[WORDS].append(np.unique(split_words(block).hashes, return_counts=True))
                found[WORDS].append((np.array([END]), np.array([len(block)])))
            for kind, parts in enumerate(found):
                if parts:
                    codes, n = counted(parts)
                    columns = [pa.array(np.full(len(n), kind, np.int8)), pa.array(codes.view(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["kind", "code", "n"])

    return in_small_batches(df).select(text).mapInArrow(rows, "kind byte, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


class Index:
    """Finds 64-bit keys in an array of distinct ones: the position of each, or -1."""

    def __init__(self, keys: np.ndarray):
        self.bits = np.uint64(64 - max(1, int(len(keys)).bit_length() + 1))
        slots = self._slot(keys)
        self.order = np.argsort(slots, kind="stable")
        self.keys = np.append(keys[self.order], np.uint64(0))
        self.begin = np.searchsorted(slots[self.order], np.arange((1 << int(64 - self.bits)) + 1)).astype(np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int32)
        slot = self._slot(keys)
        at, end = self.begin[slot], self.begin[slot + 1]
        hit = (self.keys[at] == keys) & (at < end)
        found[hit] = at[hit]
        left = np.flatnonzero(~hit & (at + 1 < end))
        at, end, keys = at[left] + 1, end[left], keys[left]
        while len(left):
            hit = self.keys[at] == keys
            found[left[hit]] = at[hit]
            on = ~hit & (at + 1 < end)
            left, at, end, keys = left[on], at[on] + 1, end[on], keys[on]
        known = found >= 0
        found[known] = self.order[found[known]]
        return found


class Level(NamedTuple):
    """Contexts of one length. Denominators and escapes are for a fresh start in the context and for one
    after an escape into the next shorter context, where this context's symbols are excluded."""

    symbols: Index
    counts: np.ndarray
    contexts: Index
    total: np.ndarray
    escape: np.ndarray
    shorter_total: np.ndarray
    shorter_escape: np.ndarray


class ByteModel:
    """The context trie, one level for each context length, and the cost of bytes in it."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]]):
        """tables: codes and counts of bytes with 0, 1, ... ORDER bytes of context."""
        self.levels: list[Level] = []
        self.alphabet = len(tables[0][0])
        below = None
        for codes, counts in tables:
            order = np.argsort(codes)
            codes, counts = codes[order], counts[order] - DISCOUNT
            contexts, start = np.unique(codes >> np.uint64(8), return_index=True)
            distinct = DISCOUNT * np.diff(np.append(start, len(codes)))
            sums = np.add.reduceat(counts, start) if len(codes) else counts
            total, escape = sums + distinct, np.log10(distinct / (sums + distinct))
            shorter_total = shorter_escape = np.zeros(len(contexts))
            if below is not None and len(codes):
                level, mask, sums_below, distinct_below = below
                parent = level.contexts.find(contexts & (mask >> np.uint64(8)))
                excluded = np.add.reduceat(level.counts[level.symbols.find(codes & mask)], start)
                more = distinct_below[parent] - distinct
                shorter_total = sums_below[parent] - excluded + more
                with np.errstate(divide="ignore", invalid="ignore"):
                    shorter_escape = np.where(more > 0, np.log10(more / shorter_total), 0.0)
            level = Level(Index(codes), counts, Index(contexts), total, escape, shorter_total, shorter_escape)
            self.levels.append(level)
            below = level, np.uint64((1 << 8 * len(self.levels)) - 1), sums, distinct
        top = self.levels[-1]
        codes = np.empty(len(top.counts), np.uint64)
        codes[top.symbols.order] = top.symbols.keys[:-1]
        self.direct = np.log10(top.counts / top.total[top.contexts.find(codes >> np.uint64(8))])

    def cost(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after its context."""
        at = self.levels[-1].symbols.find(codes)
        found = self.direct[at] if len(self.direct) else np.zeros(len(codes))
        rest = np.flatnonzero(at < 0)
        codes, sums = codes[rest], np.zeros(len(rest))
        longer = np.full(len(rest), -1, np.int32)
        for j in range(ORDER, -1, -1):
            level, above = self.levels[j], self.levels[min(j + 1, ORDER)]
            own = codes & np.uint64((1 << 8 * (j + 1)) - 1)
            symbol, context = level.symbols.find(own), level.contexts.find(own >> np.uint64(8))
            escaped = longer >= 0
            if not len(level.counts):
                continue
            total = np.where(escaped, above.shorter_total[longer] if len(above.total) else 1.0, level.total[context])
            seen = symbol >= 0
            found[rest[seen]] = sums[seen] + np.log10(level.counts[symbol[seen]] / total[seen])
            escape = np.where(escaped, above.shorter_escape[longer] if len(above.total) else 0.0, np.where(context >= 0, level.escape[context], 0.0))
            on = ~seen
            rest, codes, sums, longer = rest[on], codes[on], sums[on] + escape[on], context[on]
        found[rest] = sums - np.log10(256 - min(self.alphabet, 255))
        return found


def level_tables(codes: np.ndarray, n: np.ndarray, lengths: range = range(ORDER + 1)) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of bytes with contexts of these lengths, from those with ORDER bytes of context."""
    return [counted([(codes & np.uint64((1 << 8 * (j + 1)) - 1), n)]) for j in lengths]


class Model(NamedTuple):
    """What is learned from a corpus: counts with SHORT contexts, costs of common bytes in their contexts,
    counts of frequent words, the path of all counts, and totals."""

    short: list[tuple[np.ndarray, np.ndarray]]
    common: tuple[np.ndarray, np.ndarray]
    frequent: tuple[np.ndarray, np.ndarray]
    counts: str
    tokens: int
    distinct: int


def _collected(df: DataFrame, code: str, n: str) -> tuple[np.ndarray, np.ndarray]:
    table = df.select(code, n).toArrow()
    return table[code].to_numpy().astype(np.int64).view(np.uint64), table[n].to_numpy()


def _common(contexts: DataFrame) -> DataFrame:
    """The most frequent bytes with their contexts, COMMON at most, and what they cost: code, cost."""
    size = F.floor(16 * F.log2("n"))
    least, held = None, 0
    for row in sorted(contexts.groupBy(size.alias("size")).agg(F.count("n").alias("codes")).collect(), reverse=True):
        held += row["codes"]
        if held > COMMON:
            break
        least = row["size"]
    context = F.shiftright("code", 8).alias("context")
    totals = contexts.groupBy(context).agg(F.sum("n").alias("total"))
    chosen = contexts.where(size >= F.lit(least)).select("code", "n", context)
    return chosen.join(totals, "context").select("code", F.log10((F.col("n") - DISCOUNT) / F.col("total")).alias("cost"))


def fit(df: DataFrame, text: str = "text") -> Model:
    """Count all texts, and collect what every task needs: short contexts, common bytes and frequent words."""
    spark = df.sparkSession
    path = work_dir(spark, "corpus-counts")
    count_corpus(df, text).write.partitionBy("kind").parquet(path)
    counts = spark.read.schema("code long, n long, kind int").parquet(path)
    totals = {row["kind"]: row for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("code").alias("distinct")).collect()}
    if not totals:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return Model([none] * SHORT, none, none, path, 0, 0)
    contexts = counts.where(F.col("kind") == BYTES)
    short = contexts.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("code")).agg(F.sum("n").alias("n"))
    frequent = counts.where((F.col("kind") == WORDS) & (F.col("n") * WORD_SHARE >= totals[WORDS]["n"]))
    return Model(
        level_tables(*_collected(short, "code", "n"), range(SHORT)),
        _collected(_common(contexts), "code", "cost"),
        _collected(frequent, "code", "n"),
        path,
        totals[WORDS]["n"],
        totals[WORDS]["distinct"],
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of rows sorted by group, about LOOKUP_ROWS at a time; no group is split."""
    parts, held, enough = [], 0, LOOKUP_ROWS
    for batch in batches:
        parts.append([batch.column(i).to_numpy() for i in range(3)])
        held += batch.num_rows
        if held >= enough:
            group, codes, n = (np.concatenate(p) for p in zip(*parts, strict=True))
            cut = int(np.searchsorted(group, group[-1]))
            yield codes[:cut].view(np.uint64), n[:cut]
            parts, held = [[group[cut:], codes[cut:], n[cut:]]], held - cut
            enough = LOOKUP_ROWS + 2 * held
    if parts:
        _, codes, n = (np.concatenate(p) for p in zip(*parts, strict=True))
        yield codes.view(np.uint64), n


def byte_costs(contexts: DataFrame, asked: DataFrame, short: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """log10 of the probability of each asked byte after its context: code, cost.

    Bytes whose contexts end in the same SHORT bytes meet in one task, with all counts of the
    longer contexts that they can escape from. Counts of shorter ones are sent to every task.
    """
    shared = asked.sparkSession.sparkContext.broadcast(short)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _whole_groups(batches):
            known = n > 0
            if not known.all():
                model = ByteModel(shared.value + level_tables(codes[known], n[known], range(SHORT, ORDER + 1)))
                wanted = codes[~known]
                yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(model.cost(wanted))], ["code", "cost"])

    group = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("group")
    both = contexts.select(group, "code", "n").union(asked.select(group, "code", F.lit(0).cast("long")))
    return both.repartition("group").sortWithinPartitions("group").mapInArrow(rows, "code long, cost double")


@lru_cache(maxsize=1)
def _scorer(shared: Broadcast) -> tuple[Index, np.ndarray, Index, np.ndarray]:
    """The model as one Python worker's tasks use it."""
    model = shared.value
    return Index(model.common[0]), np.append(model.common[1], 0.0), Index(model.frequent[0]), np.append(model.frequent[1], 0)


def _tallied(texts: int, found: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """For each text, lists of its distinct codes of each kind: kinds, codes, times. found: texts and codes by kind."""
    kind = np.repeat(np.arange(len(found), dtype=np.int8), [len(f[0]) for f in found])
    text, code = (np.concatenate(p) for p in zip(*found, strict=True))
    order = np.lexsort((code, kind, text))
    kind, text, code = kind[order], text[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (kind[1:] != kind[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    lists = pa.array(np.searchsorted(text[first], np.arange(texts + 1)).astype(np.int32))
    times = np.diff(np.append(first, len(code))).astype(np.int32)
    return [pa.ListArray.from_arrays(lists, pa.array(v)) for v in (kind[first], code[first].view(np.int64), times)]


def score(df: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_tokens, n_known, base_score, score.

    Tokens are the words and one end. n_known counts those that training texts have, and
    base_score is the log10 probability of all of them by their smoothed frequencies. score is
    the byte model's log10 probability of the same text. A null, empty or blank text is just
    an end. Rows that repeat a key and text come out once. Other columns are not read.

    Frequent words, and common bytes with their contexts, are scored where the text is. The
    others' counts may be many, so those words and bytes are sent to their counts.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)
    scale = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, prices, frequent, counts = _scorer(shared)
        for batch in batches:
            for first, block in text_blocks(batch.column(2).to_pylist()):
                codes, begins = byte_codes(block)
                priced = common.find(codes)
                scores = np.add.reduceat(prices[priced], begins[:-1])
                words = split_words(block)
                hashes = np.insert(words.hashes, words.offsets[1:], END)
                offsets = words.offsets + np.arange(len(words.offsets))
                at = frequent.find(hashes)
                often = at >= 0
                costs = np.where(often, np.log10(counts[at] + 0.5) - scale, 0.0)
                left = [(np.flatnonzero(priced < 0), codes, begins), (np.flatnonzero(~often), hashes, offsets)]
                rare = [(np.searchsorted(ends, places, "right") - 1, values[places]) for places, values, ends in left]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(block)),
                        batch.column(1).slice(first, len(block)),
                        pa.array(np.diff(offsets)),
                        pa.array(np.add.reduceat(often.astype(np.int64), offsets[:-1])),
                        pa.array(np.add.reduceat(costs, offsets[:-1])),
                        pa.array(scores),
                        *_tallied(len(block), rare),
                    ],
                    ["key", "digest", "n_tokens", "n_known", "base", "score", "kinds", "rare", "times"],
                )

    kind = df.schema[key].dataType.simpleString()
    scored = in_small_batches(df).select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), text).mapInArrow(
        rows,
        f"key {kind}, digest long, n_tokens long, n_known long, base double, score double, kinds array<byte>, rare array<long>, times array<int>",
    )
    path = work_dir(spark, "scores")
    scored.write.parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)
    at = F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "rare")).alias("i", "code")
    own = [F.when(F.col("i") == 0, F.col(c)).alias(c) for c in ("n_tokens", "n_known", "base", "score")]
    lists = [F.when(F.col("i") > 0, F.get(c, F.col("i") - 1)).alias(name) for c, name in (("kinds", "kind"), ("times", "times"))]
    parts = scored.select("key", "digest", "n_tokens", "n_known", "base", "score", "kinds", "times", at).select("key", "digest", *own, "code", *lists)
    counts = spark.read.schema("code long, n long, kind int").parquet(model.counts)
    asked = parts.where(F.col("kind") == BYTES).select("code").distinct()
    costs = byte_costs(counts.where(F.col("kind") == BYTES), asked, model.short)
    words = counts.where(F.col("kind") == WORDS).select(F.lit(WORDS).cast("byte").alias("kind"), "code", "n", F.lit(None).cast("double").alias("cost"))
    known = words.union(costs.select(F.lit(BYTES).cast("byte"), "code", F.lit(None).cast("long"), "cost"))
    joined = parts.join(known, ["kind", "code"], "left")
    word = F.col("kind") == WORDS
    rare = F.when(word, F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - scale))
    copies = F.count("score")
    return joined.groupBy("key", "digest").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))) / copies, F.lit(0))).cast("long").alias("n_known"),
        (F.max("base") + F.coalesce(F.sum(rare) / copies, F.lit(0.0))).alias("base_score"),
        (F.max("score") + F.coalesce(F.sum(F.col("times") * F.col("cost")) / copies, F.lit(0.0))).alias("score"),
    ).withColumnRenamed("key", key).drop("digest")
