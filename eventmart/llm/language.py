"""Language identification in two steps: the family first, then the language within it.

Both steps vote between pairs of classes, each pair with its own linear support vector machine
over the byte trigrams of a text. Languages of one family never meet those of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.linear import Rows, fit_hinge, fit_in_task, lists_of
from eventmart.llm.words import in_small_batches, text_blocks

#: Languages by family; one that is not listed makes a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
#: Texts of each language that the models are fitted on, about.
SAMPLE = 600
FEATURE_BITS = 18
#: Shares of trigrams are small; scaled like this, the models' margins are about 1.
SCALE = 30.0


def trigrams(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every place in the texts, and where each text's places begin. A-Z count as a-z."""
    data = np.frombuffer(b"".join(text.lower() + b"   " for text in block) + b"  ", np.uint8).astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    begins = np.cumsum([0, *(len(text) + 3 for text in block)])
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)).astype(np.int32), begins


def features(block: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    places, begins = trigrams(block)
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        found, counts = np.unique(places[a:b], return_counts=True)
        yield found, SCALE * counts / (b - a)


class Vote(NamedTuple):
    """A model between two classes: positive margins speak for the first."""

    first: str
    second: str
    weights: np.ndarray


class Model(NamedTuple):
    families: dict[str, list[str]]
    between: list[Vote]
    within: dict[str, list[Vote]]


def votes(rows: Rows, own: np.ndarray, classes: np.ndarray) -> list[Vote]:
    """A model for each pair of classes that the rows `own` have."""
    found = []
    for first, second in combinations(sorted(set(classes[own])), 2):
        both = own[(classes[own] == first) | (classes[own] == second)]
        weights = fit_hinge(rows, both, classes[both] == first, 1 << FEATURE_BITS, cost=10.0)
        found.append(Vote(first, second, weights.astype(np.float32)))
    return found


def train(rows: Rows, languages: list[str]) -> Model:
    family = {language: name for name, members in FAMILIES.items() for language in members}
    of = np.array([family.get(x, x) for x in languages], object)
    languages = np.array(languages, object)
    families = {name: sorted(set(languages[of == name])) for name in sorted(set(of))}
    within = {name: votes(rows, np.flatnonzero(of == name), languages) for name in families}
    return Model(families, votes(rows, np.arange(len(of)), of), within)


def fit(df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE) -> Model:
    """Learn from about `sample` texts of each language, picked by a hash of their key. Null languages and texts teach nothing."""
    known = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(key, text, language)
    counts = {row[0]: row[1] for row in known.groupBy(language).count().collect()}
    if not counts:
        return Model({}, [], {})
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, sample / n))))
    picked = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < 1_000_000 * share[F.col(language)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(0).to_pylist()):
                found = list(features(block))
                columns = [pa.array([r[0] for r in found], pa.list_(pa.int32())), pa.array([r[1] for r in found], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(batch.column(i).slice(first, len(block)) for i in (1, 2))], ["at", "share", "language", "place"]
                )

    examples = in_small_batches(picked).select(text, language, F.xxhash64(key).alias("place"))
    found = examples.mapInArrow(rows, "at array<int>, share array<double>, language string, place long")
    return fit_in_task(found, lambda table: train(Rows(*lists_of(table["at"]), lists_of(table["share"])[1]), table["language"].to_pylist()), "place")


def _winner(classes: list[str], pairs: list[Vote], margins: dict[int, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The class with most votes, the larger sum of margins if equal, and how surely it won its closest vote."""
    if len(classes) < 2:
        return np.zeros(n, np.int64), np.ones(n)
    totals, closest = np.zeros((len(classes), n)), np.full((len(classes), n), np.inf)
    for vote in pairs:
        margin = margins[id(vote)]
        for name, own in ((vote.first, margin), (vote.second, -margin)):
            k = classes.index(name)
            totals[k] += (own > 0) + np.tanh(own) / (4 * len(classes))
            closest[k] = np.minimum(closest[k], own)
    best = totals.argmax(0)
    return best, 1 / (1 + np.exp(-4 * np.clip(closest[best, np.arange(n)], -7, 7)))


def predict(df: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct of each text's language and the score, 0 to 1, of that choice.

    A text that is null or has no letter is `und` with score 0; so is every text if no language
    was learned. A column named like `into` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name string, score double>")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        letter = regex.compile(r"\p{L}").search
        families = list(model.families)
        for batch in batches:
            texts = batch.to_pylist()
            names, scores = [], []
            for first, block in text_blocks(texts):
                places, begins = trigrams(block)
                sizes, n = np.diff(begins), len(block)
                margins = {
                    id(vote): SCALE * np.add.reduceat(vote.weights[places], begins[:-1], dtype=np.float64) / sizes + float(vote.weights[-1])
                    for vote in [*model.between, *(v for own in model.within.values() for v in own)]
                }
                family, sure = _winner(families, model.between, margins, n)
                choices = [_winner(model.families[name], model.within[name], margins, n) for name in families]
                for i in range(n):
                    if families and letter(texts[first + i] or ""):
                        best, own = choices[family[i]]
                        names.append(model.families[families[family[i]]][best[i]])
                        scores.append(float(sure[i] * own[i]))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["name", "score"])

    return in_small_batches(df).withColumn(into, languages(F.col(text)))
