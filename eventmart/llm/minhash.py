"""Near-duplicate documents by MinHash signatures, banding and exact confirmation.

Each document's set of word shingles is reduced to many minima of universal hashes. Documents
that agree in all minima of one band become candidates. A bit of every minimum is kept as a
signature that estimates similarity, and pairs that pass are confirmed on their full sets.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.words import in_small_batches, shingle_sets, split_words, text_blocks
from eventmart.operators.components import checkpointed, connected_components
from eventmart.session import work_dir

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent of the union that two sets share at least
#: Two sets that share three quarters miss all bands with a probability of 0.0001.
BANDS, ROWS = 64, 7
#: Bits in which signatures of linked documents may differ: half of 1 - 0.75, plus four standard deviations.
SIGNATURE_BITS = BANDS * ROWS
MOST_BITS = int(SIGNATURE_BITS * 0.125 + 4 * (SIGNATURE_BITS * 0.125 * 0.875) ** 0.5)
#: Bits in which most signatures of linked documents differ at most: those of sets that share just enough.
LIKELY_BITS = SIGNATURE_BITS // 8
#: Members of a bucket that all others are compared with: at first, then in every further round.
CENTRES, MORE_CENTRES = 4, 8
#: A round that finds fewer links is the last. Members meet hundreds of others in a round, so a group that
#: is still apart then is small, and comparing it completely takes fewer pairs than there are members.
FEW_LINKS = 500
#: Shingles are ordered by how many fall into the same one of so many bins.
BINS = 1 << 18
#: Shingles hashed together; it bounds the memory of the arrays.
BLOCK_SHINGLES = 50_000

_random = np.random.Generator(np.random.PCG64(4))
_FACTORS = _random.integers(0, 2**31, SIGNATURE_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, SIGNATURE_BITS, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over each non-empty set: one row a set."""
    found = np.empty((len(sets), SIGNATURE_BITS), np.uint32)
    begin = 0
    while begin < len(sets):
        end, held = begin + 1, len(sets[begin])
        while end < len(sets) and held + len(sets[end]) <= BLOCK_SHINGLES:
            held += len(sets[end])
            end += 1
        values = np.concatenate(sets[begin:end]).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[begin : end - 1])])
        for k in range(SIGNATURE_BITS):
            found[begin:end, k] = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
        begin = end
    return found


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band; equal keys of a band mean equal minima."""
    weights = np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, SIGNATURE_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (minima.astype(np.uint64) * weights).reshape(len(minima), BANDS, ROWS).sum(2)
    return (keys ^ (keys >> np.uint64(31))).view(np.int64)


def signature_words(minima: np.ndarray) -> np.ndarray:
    """One mixed bit of every minimum, packed into 64-bit words."""
    bits = (minima * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)


def _lists(rows: np.ndarray, of: np.ndarray) -> pa.Array:
    """An array of lists: row i for the i-th true entry of `of`, null for the others."""
    offsets = np.concatenate([[0], np.cumsum(of * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1)))


def sketch(df: DataFrame, key: str, text: str) -> DataFrame:
    """A small row for each document: key, n_shingles, digest of the set, band keys, signature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, block in text_blocks(texts):
                sets = list(shingle_sets(split_words(block), SHINGLE_WORDS))
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                filled = sizes > 0
                minima = signatures([s for s in sets if len(s)])
                digests = np.array([(s.sum(), (s * (s | np.uint64(1))).sum()) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(block)),
                        pa.array(sizes),
                        pa.array(digests[:, 0]),
                        pa.array(digests[:, 1]),
                        _lists(band_keys(minima), filled),
                        _lists(signature_words(minima), filled),
                    ],
                    ["key", "n_shingles", "digest_a", "digest_b", "bands", "signature"],
                )

    kind = df.schema[key].dataType.simpleString()
    return in_small_batches(df).select(key, text).mapInArrow(
        rows, f"key {kind}, n_shingles long, digest_a long, digest_b long, bands array<long>, signature array<long>"
    )


def shingles(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each document's full set of shingle hashes: key, shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(1).to_pylist()):
                sets = list(shingle_sets(split_words(block), SHINGLE_WORDS))
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64)
                lists = pa.ListArray.from_arrays(offsets, pa.array(values))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(block)), lists], ["key", "shingles"])

    return in_small_batches(df).select(key, text).mapInArrow(rows, f"key {df.schema[key].dataType.simpleString()}, shingles array<long>")


def _saved(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write a table into the shared folder, in a new place or in `path`, and read it back."""
    path = path or work_dir(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _thinned(links: DataFrame) -> DataFrame:
    """As few links as connect the same: each member's to its smallest centre, and what that shares members with."""
    each = links.groupBy("b").agg(F.array_sort(F.collect_set("a")).alias("centres"))
    hub = F.col("centres")[0]
    others = F.transform(F.slice("centres", 2, F.size("centres")), lambda centre: F.struct(hub.alias("a"), centre.alias("b")))
    return each.select(F.explode(F.concat(F.array(F.struct(hub.alias("a"), F.col("b"))), others)).alias("l")).select("l.a", "l.b").distinct()


def bits_apart(a: str, b: str) -> Column:
    """In how many bits two signatures differ."""
    return sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(SIGNATURE_BITS // 64)), F.lit(0))


def _open(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members with their present component, from those buckets that hold more than one."""
    placed = members.drop("component").join(components.withColumnRenamed("node", "key"), "key", "left")
    placed = placed.select("key", "signature", "bucket", F.coalesce("component", "key").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed, "bucket", "left_semi")


def _pairs(members: DataFrame, centres: int, order: list[Column]) -> DataFrame:
    """Distinct pairs of a centre of a bucket (a) and a member of another component that is likely similar (b), with their bits apart.

    The members first in a random order are the centres; `order` is what it depends on.
    """
    member = F.struct("key", "signature", "component")
    picks = [F.min_by(member, F.xxhash64("key", F.lit(i), *order)) for i in range(centres)]
    chosen = members.groupBy("bucket").agg(F.array_distinct(F.array(*picks)).alias("centres"))
    pairs = members.join(chosen, "bucket").select(member.alias("member"), F.explode("centres").alias("centre"))
    apart = F.col("member.component") != F.col("centre.component")
    bits = bits_apart("member.signature", "centre.signature").alias("bits")
    return pairs.where(apart).select(F.col("centre.key").alias("a"), F.col("member.key").alias("b"), bits).where(F.col("bits") <= LIKELY_BITS).distinct()


def _two_each(pairs: DataFrame) -> DataFrame:
    """Two pairs of each member: with its nearest centre, and with the first in an order that all members share.

    In a large group a member meets other centres in each bucket. The nearest is the likeliest link, and
    the shared one joins many members at once; what these leave apart is left to later steps.
    """
    picks = F.array_distinct(F.array(F.min_by("a", F.struct("bits", "a")), F.min_by("a", F.xxhash64("a"))))
    return pairs.groupBy("b").agg(picks.alias("centres")).select(F.explode("centres").alias("a"), "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs whose full sets share enough. Only the sets of these pairs are moved."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = sets.join(used, "key", "left_semi")
    both = pairs.join(sets.toDF("a", "xa"), "a").join(sets.toDF("b", "xb"), "b")
    common = F.size(F.array_intersect("xa", "xb"))
    return both.where(100 * common >= similarity * (F.size("xa") + F.size("xb") - common)).select("a", "b")


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: int, place: str, step: int, choose: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Links among those pairs that no earlier step compared, or those that `choose` takes of them.

    Each step's pairs are kept below `place`.
    """
    if step:
        compared = pairs.sparkSession.read.schema(pairs.select("a", "b").schema).parquet(place)
        pairs = pairs.join(compared.select("a", "b").union(compared.select("b", "a")), ["a", "b"], "left_anti")
    pairs = choose(pairs) if choose else pairs
    pairs = _saved(pairs, "pairs", os.path.join(place, f"step={step}"))
    return checkpointed(_thinned(_confirmed(pairs, sets, similarity)))


def _rarest(sets: DataFrame, similarity: int) -> DataFrame:
    """Each set's rarest shingles, as many as it takes to share one with every similar set: key, component, n, place, shingle."""
    shingle = F.explode("shingles").alias("shingle")
    sizes = sets.select(shingle).groupBy(F.col("shingle").bitwiseAND(F.lit(BINS - 1)).alias("bin")).agg(F.count("shingle").alias("n")).toArrow()
    common = np.zeros(BINS, np.int64)
    common[sizes["bin"].to_numpy()] = sizes["n"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(common)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = []
            for values in batch.column(2):
                values = values.values.to_numpy()
                order = np.lexsort((values, shared.value[values & (BINS - 1)]))
                first.append(values[order[: len(values) + 1 + -similarity * len(values) // 100]])
            sizes = pa.array([len(v) for v in batch.column(2)], pa.int64())
            lists = pa.array(np.cumsum([0, *map(len, first)]).astype(np.int32))
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *first]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), sizes, pa.ListArray.from_arrays(lists, values)], ["key", "component", "n", "rarest"]
            )

    kind = sets.schema["key"].dataType.simpleString()
    found = in_small_batches(sets).select("key", "component", "shingles").mapInArrow(rows, f"key {kind}, component {kind}, n long, rarest array<long>")
    return found.select("key", "component", "n", F.posexplode("rarest").alias("place", "shingle"))


def _all_pairs(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Every pair of members of different components whose sets can be similar, by the rare shingles they share.

    Similar sets share a shingle among the rarest of both. The smaller set needs fewer of them,
    and what follows the first shared one must be long enough for all that they have in common.
    """
    nodes = members.select("key", "component", "signature").distinct()
    rarest = _saved(_rarest(sets.join(nodes.select("key", "component"), "key"), similarity), "rarest")
    mixed = rarest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rarest = rarest.join(mixed.select("shingle"), "shingle", "left_semi")
    small = rarest.where((100 + similarity) * (F.col("n") - F.col("place")) >= 2 * similarity * F.col("n"))
    a, b = small.toDF("shingle", "a", "ca", "na", "pa"), rarest.toDF("shingle", "b", "cb", "nb", "pb")
    order = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    common = F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb"))
    fits = (100 + similarity) * common >= similarity * (F.col("na") + F.col("nb"))
    pairs = a.join(b, "shingle").where((F.col("ca") != F.col("cb")) & order & fits).select("a", "b").distinct()
    signed = nodes.select("key", "signature")
    both = pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
    return both.where(bits_apart("sa", "sb") <= MOST_BITS).select("a", "b")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """One row for each document: key, n_shingles, component_id, kept.

    A document's set holds its distinct shingles of five words, or its whole sequence where it
    has fewer; words are split at ASCII white space, with A-Z as a-z. Two documents are linked
    if their sets share at least `similarity` per cent (75 or more) of their union. component_id is
    the smallest key that links reach, and kept marks the document that bears it. Null, empty
    and blank texts have no shingles and are linked with nothing. Keys identify documents and are
    not null; rows that repeat a key and text come out once. Other columns are not read.

    Documents with equal sets form one class first, so a group of copies costs one candidate. In
    a bucket, members first meet a few members picked at random, and each is compared with two of all
    that it meets, so the pairs grow with the documents and not with a group's square. Rounds with new
    picks, between components only, follow until one finds few links. Members of buckets that still
    hold several components are then compared completely.
    """
    sketches = _saved(sketch(df, key, text).distinct(), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = _saved(sketches.where("n_shingles > 0").groupBy(*digest).agg(F.min("key").alias("class")), "classes")
    firsts = sketches.join(classes.select(F.col("class").alias("key")), "key", "left_semi")
    banded = firsts.select("key", F.posexplode("bands").alias("band", "hash")).select("key", F.xxhash64("band", "hash").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    shared = banded.select("*", F.min("key").over(bucket).alias("low"), F.max("key").over(bucket).alias("high")).where("low < high")
    placed = shared.join(firsts.select("key", "signature"), "key")
    # Two places in turn hold the open buckets, so that rounds do not add up on disk.
    places = [work_dir(df.sparkSession, "buckets") for _ in range(2)]
    members = _saved(placed.select("key", "signature", "bucket", F.col("key").alias("component")), "buckets", places[0])
    wanted = _saved(members.select("key").distinct(), "wanted")
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(wanted, "key", "left_semi")
    sets = _saved(shingles(texts, "key", "text"), "shingles")

    # One order for all buckets: those of a large group share their centres, so its pairs are few.
    pairs = work_dir(df.sparkSession, "pairs")
    links = _links(_pairs(members, CENTRES, []), sets, similarity, pairs, 0, _two_each)
    seed, few = 1, False
    while True:
        components = checkpointed(connected_components(links))
        members = _saved(_open(members, components), "buckets", places[seed % 2])
        if few:
            break
        near = _pairs(members, MORE_CENTRES, [F.col("bucket"), F.lit(seed)])
        found = _links(near, sets, similarity, pairs, seed, _two_each)
        few = found.count() < FEW_LINKS
        links = components.select(F.col("component").alias("a"), F.col("node").alias("b")).union(found)
        seed += 1
    found = _links(_all_pairs(members, sets, similarity), sets, similarity, pairs, seed)
    if not found.isEmpty():
        components = checkpointed(connected_components(links.union(found)))

    named = classes.join(components.withColumnRenamed("node", "class"), "class", "left").select(
        *digest, F.coalesce("component", "class").alias("component_id")
    )
    return sketches.join(named, digest, "left").select(
        F.col("key").alias(key),
        "n_shingles",
        F.coalesce("component_id", "key").alias("component_id"),
        (F.coalesce("component_id", "key") == F.col("key")).alias("kept"),
    )
