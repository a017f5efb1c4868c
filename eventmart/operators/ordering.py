"""Whole-table ranks and running sums that never gather a large group into one task.

A window without PARTITION BY, or partitioned by a key holding a third of all rows, sorts
everything in one task. These helpers split the work instead:

* ``global_rank`` ranks the distinct sort values weighted by their row counts: it
  range-partitions them, sums counts inside each partition and adds the row counts of the
  partitions before it, then joins the ranks back to the rows.
* ``running_sum`` computes the running total inside (key, bucket) slices and adds the
  totals of the key's earlier buckets, taken from a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, order: list[tuple[str, bool]], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """The SQL RANK of each distinct value of the ``order`` columns over the rows of ``df``:
    1 + the number of rows whose value sorts strictly before it.

    ``order`` lists (column, ascending) pairs; nulls sort first. Returns the value columns,
    prefixed ``_v_``, and ``name``. The distinct values are weighted by their row counts, so a
    value held by a third of all rows is one weighted row. They are range-partitioned, ranked
    by a running sum inside each partition and offset by the row counts of the partitions
    before it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c, _ in order]
    sort = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_first() for c, asc in order]
    values = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    ranged = values.repartitionByRange(n, *sort).withColumn("_part", F.spark_partition_id())
    before_in_part = F.sum("_rows").over(
        Window.partitionBy("_part").orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_before", F.coalesce(before_in_part, F.lit(0)))
    sizes = ranged.groupBy("_part").agg(F.sum("_rows").alias("_size"))
    # One row per partition: a few thousand rows at most, so the offsets are broadcast.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    return local.join(F.broadcast(offsets), "_part").select(
        *[F.col(c).alias(f"_v_{c}") for c in cols],
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias(name),
    )


def attach_ranks(df: DataFrame, ranks: DataFrame, columns: list[str]) -> DataFrame:
    """Join value ranks back to the rows, matching nulls to nulls."""
    condition = None
    for c in columns:
        match = F.col(c).eqNullSafe(F.col(f"_v_{c}"))
        condition = match if condition is None else condition & match
    return df.join(ranks, condition).drop(*[f"_v_{c}" for c in columns])


def global_rank(
    df: DataFrame,
    order: list[tuple[str, bool]],
    name: str = "rank",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1 + the number of rows that sort strictly before the row (SQL RANK),
    and, when ``total`` is given, a column of that name holding the number of rows."""
    out = attach_ranks(df, value_ranks(df, order, name, partitions), [c for c, _ in order])
    if total:
        out = out.withColumn(total, df.agg(F.count(F.lit(1))).scalar())
    return out


def running_sum(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[Column],
    value: str,
    name: str = "running",
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the key's rows up to and including this row.

    ``bucket`` must grow with ``order`` (for example the hour of the ordering timestamp).
    """
    with_bucket = df.withColumn("_bucket", bucket)
    slice_window = (
        Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    local = with_bucket.withColumn("_local", F.sum(value).over(slice_window))
    per_bucket = with_bucket.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = per_bucket.withColumn(
        "_before",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*keys, "_bucket", "_before")
    joined = local.join(before, [*keys, "_bucket"])
    return joined.withColumn(name, F.col("_before") + F.col("_local")).drop("_bucket", "_local", "_before")
