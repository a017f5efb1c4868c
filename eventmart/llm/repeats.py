"""Passages of a text that repeat with a fixed period, such as looping lines, menus or tables.

A run is a stretch of words in which words `period` apart are equal, at least four periods long,
that cannot be extended. Periods are searched one octave at a time: texts are cut into overlapping
tiles whose length grows with the octave. Each tile is solved by itself, with Z-functions from
fixed borders inside it. What tiles find of the same period of a document is then stitched
together, so a very long text is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.words import in_small_batches, mix, split_words, text_blocks

#: A run has at least this many periods, and this many words.
PERIODS = 4
SHORTEST = 6
#: Tiles advance by at least this many words.
TILE_WORDS = 2048
#: Tiles that are handed on together.
TILES = 500

TILE_TYPE = "octave long, start long, words binary, borders binary"
RUN_TYPE = "array<struct<start: long, period: long, length: long>>"


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal the first words."""
    size = len(words)
    result = [0] * size
    begin = end = 0
    for i in range(1, size):
        same = min(end - i, result[i - begin]) if i < end else 0
        while i + same < size and words[same] == words[i + same]:
            same += 1
        if i + same > end:
            begin, end = i, i + same
        result[i] = same
    return result


def stretches(words: list[int], border: int, octave: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of what repeats at once after the border, with periods from `octave` to below twice that.

    Only smallest periods count: a multiple of one that holds just as long is left out.
    """
    near, far = max(0, border - 2 * octave), border + 6 * octave
    ahead = z_function(words[border:far])
    # Read backwards, to see how far the words before the border equal those before a later place.
    before = words[near:border][::-1]
    back = z_function([*before, -1, *words[near : border + 2 * octave][::-1]])
    least = next((p for p in range(1, min(octave, len(ahead))) if p + ahead[p] >= 2 * octave), 0)
    for period in range(octave, min(2 * octave, len(ahead))):
        if ahead[period] < period or (least and period % least == 0 and least + ahead[least] >= 2 * period):
            continue
        place = len(back) - (border - near + period)
        earlier = back[place] if place > len(before) else 0
        yield period, border - min(earlier, len(before)), border + period + ahead[period]


def borders_of(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each octave, the borders after which a stretch may repeat at once.

    `hashes` has a word's hash at each place. A border is a multiple of twice the octave. A stretch
    with its period in the octave repeats there only if as many words as the octave are equal to
    those one period later, which one hash for each place shows. Borders after which a shorter
    period goes on through four octaves are left out: all that repeats there repeats with that.
    """
    octave, grams = 1, hashes
    least = np.zeros(-(-len(hashes) // 2), np.int64)
    while PERIODS * octave <= longest:
        count = len(grams) // (2 * octave)
        table = grams[: count * 2 * octave].reshape(count, 2 * octave)
        same = table[:, octave:] == table[:, :1]
        hit = same.any(axis=1)
        longer = mix(grams[:-octave] * np.uint64(0x9E3779B97F4A7C15) + grams[octave:])
        at, least = np.arange(count) * 2 * octave, least[:count]
        end = np.minimum(at + 2 * octave, len(longer) - 1)
        known = (least > 0) & (at + 2 * octave < len(longer))
        known &= (longer[np.minimum(at + least, len(longer) - 1)] == longer[np.minimum(at, len(longer) - 1)]) & (longer[end - least] == longer[end])
        least = np.where(known, least, np.where(hit, octave + same.argmax(axis=1), 0))
        yield octave, at[hit & ~known]
        octave, grams, least = 2 * octave, longer, least[::2]


def tiles_of(texts: list[str | None]) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """Tiles that may hold runs: the text's index, octave, first word, a number for each distinct word, and borders from that word on."""
    for first, block in text_blocks(texts):
        words = split_words(block, keep_case=True)
        sizes = np.diff(words.offsets)
        # A hash of its own after each text keeps stretches from going on into the next one; so do those at the end.
        longest = int(sizes.max())
        gaps = mix(np.arange(1, len(block) + 2 * longest + 3, dtype=np.uint64))
        hashes = np.concatenate([np.insert(words.hashes, words.offsets[1:], gaps[: len(block)]), gaps[len(block) :]])
        begins = words.offsets[:-1] + np.arange(len(block))
        for octave, borders in borders_of(hashes, longest):
            text = np.searchsorted(begins, borders, "right") - 1
            stride = max(2 * octave, TILE_WORDS)
            tile = (borders - begins[text]) // stride
            cuts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(tile, prepend=-1) != 0))
            for own in np.split(borders, cuts[1:]) if len(cuts) else []:
                i = int(np.searchsorted(begins, own[0], "right")) - 1
                low = max(begins[i], own[0] - 2 * octave)
                high = min(begins[i] + sizes[i], own[-1] + 6 * octave)
                if high - low >= PERIODS * octave:
                    codes = np.unique(hashes[low:high], return_inverse=True)[1].astype(np.int32)
                    yield first + i, octave, int(low - begins[i]), codes.tobytes(), (own - low).astype(np.int64).tobytes()


def solve(octave: int, start: int, words: bytes, borders: bytes) -> list[tuple[int, int, int]]:
    """Period, start and end of the stretches of one tile; those that overlap by a period are one."""
    numbers = np.frombuffer(words, np.int32).tolist()
    found: dict[int, list[tuple[int, int]]] = {}
    for border in np.frombuffer(borders, np.int64).tolist():
        for period, begin, end in stretches(numbers, border, octave):
            own = found.setdefault(period, [])
            if own and begin <= own[-1][1] - period:
                begin, end = min(begin, own[-1][0]), max(end, own.pop()[1])
            own.append((begin, end))
    return [(period, start + begin, start + end) for period, own in found.items() for begin, end in own]


def find_runs(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The runs of each text that has any: key, version (a hash of the text), runs (by start, then period).

    Words are runs of bytes other than ASCII white space, numbered from 0; case counts. Rows
    of equal key and text are one. A null text has no words.
    """
    version = F.xxhash64(F.col(text))
    docs = in_small_batches(df.select(F.col(key).alias("key"), version.alias("version"), F.col(text).alias("text")))
    key_type = docs.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = tiles_of(batch["text"].to_pylist())
            while part := [tile for _, tile in zip(range(TILES), tiles)]:
                rows, *columns = zip(*part, strict=True)
                own = batch.select(["key", "version"]).take(pa.array(rows))
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*own.columns, *arrays], ["key", "version", "octave", "start", "words", "borders"])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["octave", "start", "words", "borders"]
        for batch in batches:
            found = [solve(*tile) for tile in zip(*(batch[name].to_pylist() for name in names), strict=True)]
            rows = [i for i, own in enumerate(found) for _ in own]
            numbers = np.array([stretch for own in found for stretch in own], np.int64).reshape(-1, 3)
            own = batch.select(["key", "version"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, numbers.T.copy())], ["key", "version", "period", "start", "end"])

    tiles = docs.mapInArrow(cut, f"key {key_type}, version long, {TILE_TYPE}").repartition("key", "version", "octave", "start")
    pieces = tiles.mapInArrow(solved, f"key {key_type}, version long, period long, start long, end long")

    same = Window.partitionBy("key", "version", "period").orderBy("start", "end")
    reach = F.max("end").over(same.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reach - F.col("period"), 0).otherwise(1)
    numbered = pieces.withColumn("begins", begins).withColumn("run", F.sum("begins").over(same.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("key", "version", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    runs = runs.where((F.col("length") >= SHORTEST) & (F.col("length") >= PERIODS * F.col("period")))
    ordered = F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    return runs.groupBy("key", "version").agg(ordered).withColumnRenamed("key", key)


def collapse(text: str | None, runs: list[dict] | None) -> bytes:
    """A text's words joined by one space, without what repeats the first period of a run."""
    words = (text or "").encode("utf-8", "replace").split()
    if runs:
        keep = np.ones(len(words), bool)
        for run in runs:
            keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def collapse_runs(df: DataFrame, text: str = "text", key: str = "doc_id", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add each text's runs and the text without their repetitions.

    A text without runs has an empty list and keeps its words; a null text becomes empty. Texts
    and runs meet in a sorted join, in the same way at every size. Columns named like the new ones
    are replaced; null and repeated keys are allowed.
    """
    found = find_runs(df, text, key).select(F.col(key).alias("_key"), F.col("version").alias("_version"), F.col("runs").alias("_runs")).hint("merge")
    matched = df.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(F.col(text)) == F.col("_version")), "left")

    @F.arrow_udf("string")
    def shortened(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, own in batches:
            yield pa.array([collapse(*row).decode() for row in zip(texts.to_pylist(), own.to_pylist(), strict=True)], pa.string())

    short = matched.withColumn("_short", shortened(F.col(text), F.col("_runs")))
    kept = [F.col(c) for c in df.columns if c not in (runs, collapsed)]
    return short.select(*kept, F.coalesce("_runs", F.array().cast(RUN_TYPE)).alias(runs), F.col("_short").alias(collapsed))
