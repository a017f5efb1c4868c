"""Physical layouts of history tables: by event day, clustered by lookup keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.schemas import DAY_PARTITION_COLUMNS

AS_OF_REACH = dt.timedelta(days=7)


def event_date(kind: str) -> Column:
    """The event day of a record: order_date for orders, the UTC date of timestamp otherwise."""
    source = DAY_PARTITION_COLUMNS[kind]
    return F.col(source) if kind == "order" else F.to_date(source)


def write_by_day(df: DataFrame, kind: str, path: str) -> None:
    """Write a table partitioned by event_date; rows without a date go to the null partition.

    Rows are rebalanced by event day before the write: each day is written by few tasks,
    giving few files per day, while adaptive execution splits a day holding a large share
    of the rows over several tasks instead of one.
    """
    dated = df.withColumn("event_date", event_date(kind))
    dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def read_day_range(df_by_day: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of a day-partitioned table whose event_date lies in [first, last]; the predicate is
    on the partition column, so other days' folders are never opened."""
    return df_by_day.filter(F.col("event_date").between(F.lit(first), F.lit(last))).drop("event_date")


def write_clustered(df: DataFrame, keys: list[str], path: str, files: int | None = None) -> None:
    """Rewrite a table with equal keys together: range-partitioned on the keys and sorted
    within each file, nulls first.

    A hash of the whole row is the last range key, so a key held by a large share of the
    rows spreads over several adjacent files instead of one; every file stays sorted. Without
    `files`, adaptive execution merges small neighbouring ranges, so their number follows the table's size.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ranged = df.withColumn("_spread", spread).repartitionByRange(*([files] if files else []), *order, F.col("_spread"))
    ranged.sortWithinPartitions(*order, "_spread").drop("_spread").write.mode("overwrite").parquet(path)


def files_sorted(df: DataFrame, keys: list[str]) -> Column:
    """Per table: true when every file's rows are in key order (nulls first).

    Reads each file's rows in their stored order and compares each row's keys with the
    previous row of the same file.
    """
    tagged = df.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        F.struct(*[F.col(k) for k in keys]).alias("_key"),
    )
    prev = F.lag("_key").over(Window.partitionBy("_file").orderBy("_pos"))
    checked = tagged.withColumn("_bad", F.coalesce(prev > F.col("_key"), F.lit(False)))
    return checked


def read_as_of(orders: DataFrame, as_of: dt.datetime, now: dt.datetime) -> DataFrame:
    """Rows loaded at or before ``as_of``; an instant more than seven days before ``now`` is
    refused, as the history keeps a seven-day reach."""
    if as_of < now - AS_OF_REACH:
        raise ValueError(f"as-of instant {as_of.isoformat()} is more than 7 days before {now.isoformat()}")
    return orders.filter(F.col("load_timestamp") <= F.lit(as_of))
