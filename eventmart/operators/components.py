"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration with a reliable checkpoint in spark.checkpoint.dir."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link to another one: columns node, component.

    component is the smallest node that links reach. Links have no direction; repeated links,
    links of a node to itself and links with a null end change nothing.

    Large-star steps tie each node's larger neighbours to its smallest one, small-star steps
    its smaller neighbours. Alternating, they flatten every component into a star after a number
    of rounds that grows with the logarithm of its size, and never add links. A node with very
    many neighbours is no group of its own: minima combine before the shuffle, and adaptive
    execution splits the join behind it. Each round is checkpointed.
    """
    linked = links.where(F.col(a) != F.col(b))
    edges = checkpointed(linked.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(
            F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e")
        )
        edges = checkpointed(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct())
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
