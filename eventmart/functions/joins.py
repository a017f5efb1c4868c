"""Joins of tables in which a few keys have very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key and side that are joined together.
BLOCK_ROWS = 2000


def join_spread(left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner join of distinct rows on `key`, in which one key's matches are shared out over many tasks.

    A frequent key's rows are split into blocks on either side, by a hash of the row, and each pair
    of blocks meets on its own. Rows are copied once per block of the other side, so the copies stay
    few against the matches. Only frequent keys are broadcast, at most one for each `block_rows` rows.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        counted = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
        return counted.filter(F.col(name) > 1)

    frequent = F.broadcast(blocks(left, "_left_blocks").join(blocks(right, "_right_blocks"), key, "full"))

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        def count(side: str) -> Column:
            return F.coalesce(f"_{side}_blocks", F.lit(1))

        block = F.pmod(F.xxhash64(*rows.columns), count(own)).cast("int").alias(f"_{own}")
        copies = F.explode(F.sequence(F.lit(0), count(other) - 1)).alias(f"_{other}")
        return rows.join(frequent, key, "left").select(*rows.columns, block, copies)

    joined = placed(left, "left", "right").join(placed(right, "right", "left"), [key, "_left", "_right"])
    return joined.drop("_left", "_right")
