"""Near-duplicate vectors by p-stable hashing and exact cosines.

Vectors are scaled to length 1, so a cosine is a distance. Each table projects them on a few
random directions, shifts and cuts the projections into steps, and puts vectors with equal
steps into one bucket. Vectors at a small distance share a bucket in some table almost surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import checkpointed, connected_components

SIMILARITY = 0.98
STEP = 1.6
#: Probabilities to share a step: of two vectors at the distance 0.2 (cosine 0.98), and of unrelated ones, at right angles.
NEAR, UNRELATED = 0.9, 0.407
#: Two near vectors miss each other in all tables with this probability.
MISSED = 1e-5


def usable(vectors: list[list[float | None] | None]) -> np.ndarray:
    """Which vectors have a direction: not null, only finite components, not zero."""
    return np.array([v is not None and None not in v and 0 < np.abs(np.array(v, np.float64)).max(initial=0) < np.inf for v in vectors], bool)


def unit(vectors: list[list[float]]) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    rows = np.array(vectors, np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def tables_for(count: int) -> tuple[int, int]:
    """How many tables, of how many directions each, `count` vectors need.

    More directions keep the number of unrelated vectors in a vector's bucket at about one; more
    tables make up for the near ones that this parts.
    """
    directions = max(8, math.ceil(math.log(max(count, 1)) / -math.log(UNRELATED)))
    return math.ceil(math.log(MISSED) / math.log(1 - NEAR**directions)), directions


def bucket_keys(rows: np.ndarray, tables: int, directions: int) -> np.ndarray:
    """One key a table for each unit vector."""
    random = np.random.Generator(np.random.PCG64(7))
    shifts = random.uniform(0, STEP, tables * directions)
    weights = random.integers(1, 2**62, (tables, directions), dtype=np.int64) * 2 + 1
    steps = np.floor((rows @ random.standard_normal((rows.shape[1], tables * directions)) + shifts) / STEP).astype(np.int64)
    return (steps.reshape(len(rows), tables, directions) * weights).sum(2)


def _hashed(classes: DataFrame) -> DataFrame:
    """Each vector's buckets; none where it has no direction."""
    tables, directions = tables_for(classes.count())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            sizes = np.array([len(v or ()) for v in vectors])
            sizes[~usable(vectors)] = 0
            for size in set(sizes.tolist()) - {0}:
                own = np.flatnonzero(sizes == size)
                keys = bucket_keys(unit([vectors[k] for k in own]), tables, directions)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(np.full(len(own), size)), lists], ["class", "label", "size", "buckets"])

    kinds = [classes.schema[c].dataType.simpleString() for c in ("class", "label")]
    return classes.select("class", "label", "vector").mapInArrow(rows, f"class {kinds[0]}, label {kinds[1]}, size long, buckets array<long>")


def _cosines(pairs: DataFrame) -> DataFrame:
    """The exact cosine of the vectors va and vb of each pair."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2), batch.column(3)
            cosine = np.empty(len(batch))
            sizes = np.diff(a.offsets.to_numpy())
            for size in set(sizes.tolist()):
                own = np.flatnonzero(sizes == size)
                cosine[own] = (unit(a.take(own).to_pylist()) * unit(b.take(own).to_pylist())).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine)], ["a", "b", "cosine"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "va", "vb").mapInArrow(rows, f"a {kind}, b {kind}, cosine double")


def near_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", similarity: float = SIMILARITY
) -> DataFrame:
    """One row for each vector: key, n_links, component_id, kept.

    Vectors are linked if their labels are equal and not null and their cosine is at least
    `similarity` (0.98 or more). n_links counts a vector's direct links, component_id is the
    smallest key that links reach, and kept marks the vector that bears it. Vectors that are
    null, zero or have a null or non-finite component are linked with nothing, and neither are
    vectors of different lengths. Rows that repeat a key, vector and label come out once.

    Equal vectors of one label form a class first. Only classes are hashed and compared, and
    counted with their number of vectors.
    """
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label")).distinct()
    rows = rows.withColumn("digest", F.xxhash64("vector", F.size("vector")))
    classes = checkpointed(
        rows.where("label is not null and vector is not null").groupBy("label", "vector", "digest").agg(F.min("key").alias("class"), F.count("key").alias("copies"))
    )
    hashed = checkpointed(_hashed(classes))
    places = hashed.select("class", "label", "size", F.posexplode("buckets").alias("table", "bucket"))
    bucket = ["label", "size", "table", "bucket"]
    pairs = places.withColumnRenamed("class", "a").join(places.withColumnRenamed("class", "b"), bucket).where("a < b").select("a", "b").distinct()
    vectors = classes.select("class", "vector")
    both = pairs.join(vectors.toDF("a", "va"), "a").join(vectors.toDF("b", "vb"), "b")
    links = checkpointed(_cosines(both).where(F.col("cosine") >= similarity).select("a", "b"))

    copies = classes.select("class", "copies")
    linked = links.union(links.select("b", "a")).toDF("class", "other").join(copies.toDF("other", "copies"), "other")
    degrees = linked.groupBy("class").agg(F.sum("copies").alias("others"))
    own = (
        classes.join(hashed.select("class"), "class").join(degrees, "class", "left")
        .join(connected_components(links).withColumnRenamed("node", "class"), "class", "left")
        .select("label", "vector", "digest", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    )
    return rows.join(own, ["label", "vector", "digest"], "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        (F.coalesce("component_id", "key") == F.col("key")).alias("kept"),
    )
