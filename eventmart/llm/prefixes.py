"""The tree of all conversation beginnings, and what sharing them saves.

Conversations that begin with the same turns can share the work that a model did on them. Every
distinct beginning is a node. Conversations are sorted by their turns and cut into shards, so that
the members of a node lie side by side. Only beginnings of a shard's first conversation can have
members in several shards. These few, the skeleton, are known to all tasks. Each task finishes
all other nodes of its shard in one pass, and hands in its part of the skeleton's figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import checkpoint_root, work_dir

#: Largest size of the skeleton; there are fewer shards if long conversations would exceed it.
SKELETON_BYTES = 64_000_000
#: What a turn takes in the skeleton.
TURN_BYTES = 200
#: Ids that are hashed, and rows that are handed to Spark, at a time.
CHUNK = 10_000

#: A finished node, or a part of the skeleton node number `node`: its figures in a shard, or (`part`) some of its ends.
FOUND = pa.schema(
    [(name, pa.int64()) for name in ("node", "shard", "part", "parent_node", "conv_id", "depth", "parent_conv_id")]
    + [(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens", "size")]
    + [("ends", pa.string())]
)


class Node:
    """A beginning whose members are being read."""

    __slots__ = ("number", "step", "size", "begin", "least", "children", "leaves", "saved", "ends", "parts", "digest", "rows")

    def __init__(self, number: int | None, step: bytes, size: int, begin: int):
        self.number, self.step, self.size, self.begin = number, step, size, begin
        self.least: int | None = None
        self.children = self.leaves = self.saved = self.parts = 0
        self.ends: list[int] = []
        self.digest = None
        self.rows: list[dict] = []


class Shard:
    """Reads the sorted conversations of a shard and finishes each node after its last member."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int], number: int):
        self.skeleton, self.number, self.count = skeleton, number, 0
        self.open = [Node(0, b"", 0, 0)]
        self.out: list[dict] = []

    def add(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        shared, most = 0, min(len(path), len(self.open) - 1)
        while shared < most and path[shared] == self.open[shared + 1].step:
            shared += 1
        while len(self.open) > shared + 1:
            self.close()
        for step, size in zip(path[shared:], sizes[shared:], strict=True):
            above = self.open[-1].number
            number = None if above is None else self.skeleton.get((above, step))
            self.open.append(Node(number, step, size, self.count))
        node = self.open[-1]
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        node.ends.append(conv_id)
        if len(node.ends) >= CHUNK:
            self.hash_ends(node)
        self.count += 1

    def hash_ends(self, node: Node) -> None:
        """Digest the ids read so far; those of a skeleton node are handed on, as other shards may have more."""
        text = ",".join(map(str, node.ends))
        node.ends = []
        if node.number is not None:
            if text:
                self.out.append({"node": node.number, "shard": self.number, "part": node.parts, "ends": text})
                node.parts += 1
        elif node.digest is None:
            node.digest = hashlib.sha256(text.encode())
        elif text:
            node.digest.update(b"," + text.encode())

    def close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        self.hash_ends(node)
        convs = self.count - node.begin
        row = {"conv_id": node.least, "depth": depth, "n_convs": convs, "n_children": node.children}
        above = self.open[-1] if self.open else None
        if above is not None:
            above.least = node.least if above.least is None else min(above.least, node.least)
        if node.number is not None:
            row |= {"node": node.number, "n_leaves": node.leaves, "saved_tokens": node.saved, "size": node.size}
            self.out.append(row)
            return
        row["n_leaves"] = node.leaves or 1
        row["saved_tokens"] = node.saved + (convs - 1) * node.size
        row["ends"] = node.digest.hexdigest()
        above.children += 1
        above.leaves += row["n_leaves"]
        above.saved += row["saved_tokens"]
        for child in node.rows:
            child["parent_conv_id"] = node.least
        self.out += node.rows
        if above.number is None:
            above.rows.append(row)
        else:
            row["parent_node"] = above.number
            self.out.append(row)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: a digest of each turn, in order, and the length of each text."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    step = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct("turn", step.alias("step"), F.length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.step").alias("path"), F.col("t.size").alias("sizes"))


def skeleton_of(heads: list[list[bytes]]) -> tuple[dict[tuple[int, bytes], int], list[int]]:
    """Number all beginnings of some conversations, the empty one 0; each node by its parent and last turn, and all parents."""
    numbers: dict[tuple[int, bytes], int] = {}
    parents = [-1]
    for path in heads:
        node = 0
        for step in path:
            key = (node, step)
            if key not in numbers:
                numbers[key] = len(parents)
                parents.append(node)
            node = numbers[key]
    return numbers, parents


def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ends, whose parts come in order; no more than a batch of them is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for number, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if number == node:
                digest.update(b"," + text.encode())
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = number, hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["node", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """All distinct beginnings of conversations, from the empty one on, each with its figures.

    `turns` has conv_id, turn, role and text. A conversation's turns are taken by `turn`, null
    first; equal ones in a fixed order. A null role or text is empty. `conversations` may name
    more conv_ids, which have no turns. Rows without conv_id are left out; without any
    conversation there is no node. Other columns are ignored.

    conv_id: the smallest member, the conversations that begin so. depth: turns. parent_conv_id:
    that of the beginning without the last turn. n_convs: members. n_children: longer beginnings
    by one turn. n_leaves: beginnings below, itself included, that no conversation continues.
    saved_tokens: characters that need no second reading, summed over all beginnings below.
    ends_sha256: digest of the ids of those members that have no more turns.

    One conversation's digests are held at a time, and the nodes below a skeleton node of a shard.
    """
    spark = turns.sparkSession
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
    wanted = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = max(1, min(wanted, SKELETON_BYTES // (TURN_BYTES * longest)))
    checkpoint_root(spark)
    ranged = paths(turns, conversations).repartitionByRange(count, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranged = ranged.withColumn("shard", F.spark_partition_id()).checkpoint()
    heads = ranged.groupBy("shard").agg(F.min("path").alias("path")).orderBy("shard").collect()
    numbers, parents = skeleton_of([[bytes(step) for step in head.path] for head in heads[1:]])
    shared = spark.sparkContext.broadcast(numbers)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("conv_id", "path", "sizes")]
            if shard is None and batch.num_rows:
                shard = Shard(shared.value, batch["shard"][0].as_py())
            for row in zip(*columns, strict=True):
                shard.add(*row)
                if len(shard.out) >= CHUNK:
                    yield pa.RecordBatch.from_pylist(shard.out, FOUND)
                    shard.out = []
        if shard is not None:
            while shard.open:
                shard.close()
            for i in range(0, len(shard.out), CHUNK):
                yield pa.RecordBatch.from_pylist(shard.out[i : i + CHUNK], FOUND)

    place = work_dir(spark, "prefixes")
    types = ", ".join(f"{field.name} {'string' if field.name == 'ends' else 'long'}" for field in FOUND)
    ranged.mapInArrow(finish, types).write.parquet(place)
    found = spark.read.schema(types).parquet(place)

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = found.where("node is not null and part is null").groupBy("node")
    figures = {row.node: row.asDict() for row in parts.agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"), *sums).collect()}
    for node in sorted(figures, reverse=True):
        own, above = figures[node], figures.get(parents[node])
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own.pop("size")
        own["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += own["n_leaves"]
            above["saved_tokens"] += own["saved_tokens"]

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    table = pa.Table.from_pylist(list(figures.values()), pa.schema([(name, pa.int64()) for name in ["node", *names]]))
    skeleton = spark.createDataFrame(table)
    pieces = found.where("part is not null").select("node", "shard", "part", "ends")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "shard", "part")
    digests = pieces.mapInArrow(digest_parts, "node long, ends_sha256 string")
    top = skeleton.join(digests, "node", "left").select(*names, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))

    above = skeleton.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above"))
    rest = found.where("node is null").join(F.broadcast(above), "parent_node", "left")
    rest = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).withColumnRenamed("ends", "ends_sha256")
    return top.unionByName(rest.select(top.columns))
