"""Refilling lost table rows from the JSON archive.

The archive holds every record that a load wrote, with its generated ids and lineage. What a table
lacks is found by id, so rows that survived are never doubled, and identical items of one order,
which have ids of their own, all return. Restored rows go to the folder of the load that they came
with: writing that load again replaces them like its other rows.

A crash loses nothing, as surviving files are never touched, and the next run adds only what is
still missing. The archive keeps what was erased from the tables, so erase again after restoring.
Columns added to a table since it was created are not archived and return as null.
Load ids must be plain names, without characters that Spark escapes in folder names.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.operators.layout import event_date
from eventmart.operators.merges import Places, write_entry
from eventmart.schemas import CLUSTER_KEYS, DAY_PARTITION_COLUMNS, RECORD_KINDS, table_columns

# The generated id that tells the records of one load apart. A message has one header or movement.
RECORD_IDS = {
    "order": "batch_id",
    "item": "item_id",
    "shipping_address": "shipping_address_id",
    "inventory": "batch_id",
    "user_activity": "user_activity_id",
}


def missing_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Archived records of a kind that its table lacks, with their load_id."""
    keys = ["load_id", RECORD_IDS[kind]]
    archived = sinks.typed_archive(spark, root, kind).select(*table_columns(kind), "load_id")
    return archived.join(sinks.read_target(spark, root, kind).select(*keys), keys, "left_anti")


def restore_table(spark: SparkSession, root: str, kind: str) -> None:
    """Add to one table what the archive holds and the table lacks."""
    missing = missing_records(spark, root, kind).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lacking = {row[0] for row in missing.select("load_id").distinct().collect()}
        if not lacking:
            return
        places = Places(spark, root)
        merged = sorted(lacking & set(places.merged(kind)))
        _append(missing.filter(~F.col("load_id").isin(merged)), root, kind)
        # A merged load gets a folder of its own again, with what is left of it. Readers move there
        # when the log says so.
        for load in merged:
            left = sinks.read_target(spark, root, kind).filter(F.col("load_id") == load)
            rows = left.unionByName(missing.filter(F.col("load_id") == load), allowMissingColumns=True)
            sinks.overwrite_records(rows.drop("load_id", "event_date"), root, kind, load)
        if merged:
            write_entry(spark, root, places, [(kind, load, None) for load in merged])
    finally:
        missing.unpersist()


def _append(rows: DataFrame, root: str, kind: str) -> None:
    parts = ["load_id"]
    if kind in DAY_PARTITION_COLUMNS:
        rows, parts = rows.withColumn("event_date", event_date(kind)), ["load_id", "event_date"]
    packed = rows.hint("rebalance", *parts).sortWithinPartitions(*parts, *CLUSTER_KEYS[kind])
    packed.write.mode("append").partitionBy(*parts).parquet(sinks.table_dir(root, kind))


def restore_tables(spark: SparkSession, root: str) -> None:
    """Refill all record tables of a warehouse from its archive. Restoring again adds nothing."""
    sinks.create_tables(spark, root)
    for kind in RECORD_KINDS:
        restore_table(spark, root, kind)
    sinks.show_loads(spark, root)
