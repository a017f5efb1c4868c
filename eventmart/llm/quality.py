"""A quality classifier: naive Bayes ratios of n-gram indicators under a support vector machine.

A text's n-grams are its words and runs of up to three word forms. A form tells how a word is
written (capitals, the sign it ends in, only signs) and whether it repeats the word before.
Each n-gram that a text has counts once, scaled by the log ratio of its frequencies in good
and bad texts; a linear hinge-loss model is fitted on top and its margins are calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.linear import Rows, calibrate, fit_hinge, fit_in_task, lists_of, probability
from eventmart.llm.words import Words, in_small_batches, mix, sequence_hashes, split_words, text_blocks

#: Labelled texts that the classifier is fitted on, at most.
SAMPLE = 10_000
#: n-grams are hashed into this many features.
FEATURES = 1 << 18
FORM_RUN = 3


def word_forms(words: Words) -> np.ndarray:
    """A number for how each word is written."""
    data, starts, ends, hashes = words.data, words.starts, words.ends, words.hashes
    if not len(starts):
        return np.zeros(0, np.uint64)
    upper = np.add.reduceat(((data >= 65) & (data <= 90)).astype(np.int32), starts)
    lower = np.add.reduceat(((data >= 97) & (data <= 122)).astype(np.int32), starts)
    last = data[ends - 1]
    letter = (last >= 128) | ((last | 32) >= 97) & ((last | 32) <= 122)
    digit = (last >= 48) & (last <= 57)
    same = np.append(False, hashes[1:] == hashes[:-1])
    same[words.offsets[:-1][words.offsets[:-1] < len(same)]] = False
    sign = np.where(letter, 0, np.where(digit, 1, last)).astype(np.uint64)
    shout, bare = (upper > 1) & (lower == 0), (upper == 0) & (lower == 0)
    return sign | shout.astype(np.uint64) << np.uint64(8) | bare.astype(np.uint64) << np.uint64(9) | same.astype(np.uint64) << np.uint64(10)


def features(block: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct features of each text, sorted."""
    words = split_words(block, keep_case=True)
    forms = mix(word_forms(words) + np.uint64(1))
    grams = [words.hashes, *(sequence_hashes(forms, n) for n in range(1, FORM_RUN + 1))]
    grams = [(g % np.uint64(FEATURES)).astype(np.int32) for g in grams]
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        yield np.unique(np.concatenate([grams[0][a:b], *(grams[n][a : max(a, b - n + 1)] for n in range(1, FORM_RUN + 1))]))


class Model(NamedTuple):
    """Weights of all features, the intercept last, and the calibration of margins."""

    weights: np.ndarray
    slope: float
    offset: float


def train(offsets: np.ndarray, at: np.ndarray, good: np.ndarray) -> Model:
    """Fit on four fifths of the examples and calibrate on the others.

    Example i has the features at[offsets[i]:offsets[i + 1]]. Examples of one class only, or
    none, give every text the same score.
    """
    if good.all() or not good.any():
        return Model(np.zeros(FEATURES + 1, np.float32), 0.0, 3.0 if good.all() else -3.0)
    held = np.arange(len(good)) % 5 == 4
    fit = np.flatnonzero(~held) if good[~held].any() and not good[~held].all() else np.arange(len(good))
    counts = np.ones((2, FEATURES))
    for k in fit.tolist():
        counts[int(good[k]), at[offsets[k] : offsets[k + 1]]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sizes = np.diff(offsets)
    values = (ratio[at] / np.repeat(np.maximum(sizes, 1) ** 0.5, sizes)).astype(np.float32)
    weights = fit_hinge(Rows(offsets, at, values), fit, good[fit], FEATURES)
    weights[:-1] *= ratio
    check = np.flatnonzero(held) if held.any() else fit
    slope, offset = calibrate(np.array([margin(weights, at[offsets[k] : offsets[k + 1]]) for k in check.tolist()]), good[check])
    return Model(weights.astype(np.float32), slope, offset)


def margin(weights: np.ndarray, row: np.ndarray) -> float:
    return float(weights[row].sum() / max(1.0, len(row)) ** 0.5 + weights[-1])


def fit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Model:
    """Learn from at most `sample` labelled rows, picked by a hash of their key. Null labels teach nothing."""
    picked = labels.where(F.col(label).isNotNull()).select(F.col(key), (F.col(label) == 1).alias("good"))
    picked = picked.orderBy(F.xxhash64(key), key).limit(sample)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(0).to_pylist()):
                lists = pa.array(list(features(block)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([lists, *(batch.column(i).slice(first, len(block)) for i in (1, 2))], ["row", "good", "place"])

    examples = in_small_batches(df).select(key, text).join(F.broadcast(picked), key).select(text, "good", F.xxhash64(key).alias("place"))
    found = examples.mapInArrow(rows, "row array<int>, good boolean, place long")
    return fit_in_task(found, lambda table: train(*lists_of(table["row"]), np.array(table["good"].to_pylist(), bool)), "place")


def score(df: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that each text is good; null and empty texts get that of a text without n-grams.

    A column named like `into` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, slope, offset = shared.value
        for batch in batches:
            margins = [margin(weights, row) for _, block in text_blocks(batch.to_pylist()) for row in features(block)]
            yield pa.array(probability(np.array(margins, np.float64), slope, offset))

    return in_small_batches(df).withColumn(into, scores(F.col(text)))
