"""Merging the small files of many loads, without changing what readers see.

Merged rows go to a new folder (a run) beside the loads' own folders. A log then says, in one
small file that appears at once, from which run each load is read from now on. Before that file
exists, readers see the loads' own files, afterwards only the merged ones, so a crash at any step
neither loses nor doubles a row. A load that is written again gets a log entry that leads back to
its own folder. The loads' old files are left in place; no reader opens them any more.

    merged/<kind>/run=<run>/[event_date=<day>/]     rows of several loads, with their load in merged_load
    merges/load_id=<entry>/                         kind, merged_load, run (null: the load's own folder)
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventmart.functions.tables import rows_table
from eventmart.schemas import CLUSTER_KEYS, DAY_PARTITION_COLUMNS

LOG_SCHEMA = StructType([StructField(name, StringType()) for name in ("kind", "merged_load", "run")])


def log_dir(root: str) -> str:
    return os.path.join(root, "merges")


def merged_dir(root: str, kind: str) -> str:
    return os.path.join(root, "merged", kind)


class Places:
    """Where each load of a warehouse is read from, as its log says."""

    def __init__(self, spark: SparkSession, root: str):
        log = spark.read.schema(StructType([*LOG_SCHEMA.fields, StructField("load_id", StringType())])).parquet(log_dir(root))
        # Listing the log's files shows whether anything was ever merged, without a job.
        rows = log.collect() if log.inputFiles() else []
        self.now: dict[tuple[str, str], str | None] = {}
        self.held: dict[tuple[str, str], set[str]] = {}
        for row in sorted(rows, key=lambda row: int(row["load_id"])):
            self.now[row["kind"], row["merged_load"]] = row["run"]
            if row["run"] is not None:
                self.held.setdefault((row["kind"], row["run"]), set()).add(row["merged_load"])
        self.entries = max((int(row["load_id"]) for row in rows), default=0)

    def merged(self, kind: str) -> list[str]:
        """Loads whose rows of a kind are read from a run."""
        return [load for (own, load), run in self.now.items() if own == kind and run is not None]

    def runs(self, kind: str) -> dict[str, list[str]]:
        """Runs in use, each with the loads whose rows in it no longer count."""
        used = {run for (own, _), run in self.now.items() if own == kind and run is not None}
        return {run: [load for load in self.held[kind, run] if self.now[kind, load] != run] for run in sorted(used)}


def write_entry(spark: SparkSession, root: str, places: Places, rows: Iterable[tuple[str, str, str | None]]) -> None:
    """Commit log rows (kind, load, run) together, as one file."""
    entry = os.path.join(log_dir(root), f"load_id={places.entries + 1}")
    rows_table(spark, LOG_SCHEMA, rows).coalesce(1).write.mode("overwrite").parquet(entry)


def table_parts(live: DataFrame, root: str, kind: str, places: Places) -> list[DataFrame]:
    """A record table as it counts now: loads with files of their own, and merged ones if there are any."""
    runs = places.runs(kind)
    if not runs:
        return [live]
    fields = [f for f in live.schema.fields if f.name not in ("load_id", "event_date")]
    parts = [f for f in live.schema.fields if f.name == "event_date"]
    stored = StructType([*fields, StructField("merged_load", StringType()), StructField("run", StringType()), *parts])
    rows = live.sparkSession.read.schema(stored).parquet(merged_dir(root, kind)).filter(F.col("run").isin(list(runs)))
    for run, gone in runs.items():
        if gone:
            rows = rows.filter(~((F.col("run") == run) & F.col("merged_load").isin(gone)))
    return [live.filter(~F.col("load_id").isin(places.merged(kind))), rows.drop("run").withColumnRenamed("merged_load", "load_id")]


def merge_loads(live: DataFrame, root: str, kind: str, places: Places, before_commit=None) -> None:
    """Merge the files of all loads that have files of their own, by event day where the table has one.

    One merge runs at a time, and not while one of these loads is written again. Nothing is done
    for fewer than two loads.
    """
    spark = live.sparkSession
    rows = table_parts(live, root, kind, places)[0]
    if len(rows.select("load_id").distinct().limit(2).collect()) < 2:
        return
    run = uuid.uuid4().hex
    days = ["event_date"] if kind in DAY_PARTITION_COLUMNS else []
    packed = rows.withColumnRenamed("load_id", "merged_load").hint("rebalance", *days).sortWithinPartitions(*days, *CLUSTER_KEYS[kind])
    writer = packed.write.partitionBy(*days) if days else packed.write
    place = os.path.join(merged_dir(root, kind), f"run={run}")
    writer.parquet(place)
    loads = [row[0] for row in spark.read.parquet(place).select("merged_load").distinct().collect()]
    if before_commit is not None:
        before_commit(kind)
    write_entry(spark, root, places, [(kind, load, run) for load in loads])
