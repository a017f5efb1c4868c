"""Writing a load: five record tables, the JSON archive, rejects and the outcome tally.

Every output is partitioned by ``load_id`` and each load replaces its own partitions, so
writing the same load again (a replayed micro-batch, a re-run backfill) replaces exactly its
own earlier output and never touches other loads. The record ids are derived from message
ids, so a replay rewrites identical rows.

Warehouse layout under a root folder::

    tables/<kind>/load_id=<id>/part-*.parquet       items and addresses, registered schemas
    tables/<kind>/load_id=<id>/event_date=<day>/    orders, inventory and activity, by event day
    archive/record_type=<kind>/year=YYYY/month=MM/day=DD/hour=HH/minute=mm/load_id=<id>/
                                                     JSON Lines, one record per line, gzip
    rejects/load_id=<id>/                            message_id, reason, data
    outcomes/load_id=<id>/                           messages per outcome
    loads/load_id=<id>/                              the load time, kept for re-runs
    merged/, merges/                                 files shared by several loads (see merges.py)
    columns/                                         columns added to record tables, and their payload keys
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from eventmart.functions.tables import empty_table, rows_table
from eventmart.operators.layout import event_date
from eventmart.operators.merges import LOG_SCHEMA, Places, log_dir, merge_loads, table_parts, write_entry
from eventmart.operators.records import EXTRACTORS, JSON_OPTIONS, optional_text, record_structs, table_rows
from eventmart.operators.validate import OUTCOMES, count_labels, rejects
from eventmart.schemas import (
    BRIDGE_SCHEMA,
    CLUSTER_KEYS,
    DAY_PARTITION_COLUMNS,
    RECORD_KINDS,
    REJECT_SCHEMA,
    TABLE_SCHEMAS,
    table_columns,
    table_schema,
)
from eventmart.session import session_setting

#: Messages of a load whose records one task writes, at least, where they are written without a shuffle.
TASK_MESSAGES = 50_000
ARCHIVE_PARTITIONS = ["record_type", "year", "month", "day", "hour", "minute", "load_id"]
LOAD_TIME_SCHEMA = StructType([StructField("load_time", StringType()), StructField("load_id", StringType())])
COLUMN_SCHEMA = StructType([StructField(name, StringType()) for name in ("kind", "name", "key")])
OUTCOME_SCHEMA = StructType([StructField("outcome", StringType()), StructField("messages", LongType())])


def _with_load(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("load_id", StringType())])


def record_schema(spark: SparkSession, root: str, kind: str) -> StructType:
    """A warehouse's columns of a record table: the registered ones, then those added since."""
    return StructType(table_schema(kind).fields + [StructField(name, StringType()) for name in added_columns(spark, root).get(kind, {})])


def _stored(spark: SparkSession, root: str, kind: str) -> StructType:
    """A record table's columns, then those it is partitioned by."""
    day = [StructField("event_date", DateType())] if kind in DAY_PARTITION_COLUMNS else []
    return StructType(_with_load(record_schema(spark, root, kind)).fields + day)


def added_columns(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """Columns added to record tables: the payload key of each name, per kind."""
    log = spark.read.schema(_with_load(COLUMN_SCHEMA)).parquet(os.path.join(root, "columns"))
    found: dict[str, dict[str, str]] = {}
    # Listing files costs no job; most warehouses have no added columns.
    for row in sorted(log.collect() if log.inputFiles() else []):
        found.setdefault(row["kind"], {})[row["name"]] = row["key"]
    return found


def add_column(spark: SparkSession, root: str, kind: str, name: str, key: str) -> None:
    """Add an optional text column to a record table, filled by later loads from `key` of the payload
    (such as ``shipping_address.postcode``). See `records.optional_text` for the values.

    No file is rewritten: rows loaded before read as null until their load is written again. Adding
    the column again changes nothing. The archive's records stay without it.
    """
    if name in [*table_columns(kind), "load_id", "event_date"]:
        raise ValueError(f"Table {kind} has a column {name} of its own")
    optional_text(key)
    create_tables(spark, root, [kind])
    entry = rows_table(spark, COLUMN_SCHEMA, [(kind, name, key)])
    entry.write.mode("overwrite").parquet(os.path.join(root, "columns", f"load_id={kind}.{name}"))
    for database in databases_of(spark, root):
        if name not in spark.table(f"`{database}`.`{kind}`").columns:
            spark.sql(f"ALTER TABLE `{database}`.`{kind}` ADD COLUMNS (`{name}` string)")


def table_dir(root: str, kind: str) -> str:
    return os.path.join(root, "tables", kind)


def check_targets(targets: Iterable[str]) -> list[str]:
    """Validate target names before anything is written; an unknown name is an error."""
    names = list(targets)
    for name in names:
        table_schema(name)
    return names


def overwrite_load(rows: DataFrame, path: str, load_id: str) -> None:
    """Replace everything that load ``load_id`` wrote to the table at ``path``, also when it
    now has no rows. Rows are rebalanced first, so adaptive execution writes files of its
    advisory size, however the input was partitioned."""
    rows.hint("rebalance").write.mode("overwrite").parquet(os.path.join(path, f"load_id={load_id}"))


def packed(stamped: DataFrame) -> DataFrame:
    """The messages of a load in fewer tasks if it is small, without moving them between tasks."""
    return stamped.coalesce(1 + stamped.count() // TASK_MESSAGES)


def overwrite_records(rows: DataFrame, root: str, kind: str, load_id: str, in_place: bool = False) -> None:
    """Replace the records of one kind that load ``load_id`` wrote, laid out by event day where
    the kind has one, and sorted by the kind's lookup keys within each file.

    With ``in_place``, rows of kinds without a day are written by the tasks that hold them. Ids fill
    most of a record; zstd keeps them in little more than half the space that Spark's default takes.
    """
    path, keys = os.path.join(table_dir(root, kind), f"load_id={load_id}"), CLUSTER_KEYS[kind]
    if kind not in DAY_PARTITION_COLUMNS:
        placed = rows if in_place else rows.hint("rebalance")
        placed.sortWithinPartitions(*keys).write.mode("overwrite").option("compression", "zstd").parquet(path)
        return
    dated = rows.withColumn("event_date", event_date(kind)).hint("rebalance", "event_date")
    writer = dated.sortWithinPartitions("event_date", *keys).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("compression", "zstd").partitionBy("event_date").parquet(path)


def create_tables(spark: SparkSession, root: str, targets: Iterable[str] = RECORD_KINDS) -> None:
    """Create missing record tables (and the rejects and outcome tables) with the registered
    column order and types. Existing tables and their rows are left alone."""
    layouts = [(table_dir(root, k), TABLE_SCHEMAS[k]) for k in check_targets(targets)]
    layouts += [(os.path.join(root, "rejects"), REJECT_SCHEMA), (os.path.join(root, "outcomes"), OUTCOME_SCHEMA)]
    layouts += [(os.path.join(root, "loads"), StructType(LOAD_TIME_SCHEMA.fields[:1]))]
    layouts += [(log_dir(root), LOG_SCHEMA), (os.path.join(root, "columns"), COLUMN_SCHEMA)]
    layouts += [(os.path.join(root, "databases"), StructType([StructField("name", StringType())]))]
    for path, schema in layouts:
        empty_table(spark, _with_load(schema)).write.mode("append").partitionBy("load_id").parquet(path)


def _ddl_columns(schema: StructType) -> str:
    cols = []
    for f in schema.fields:
        default = " DEFAULT current_timestamp()" if f.name == "load_timestamp" else ""
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{default}")
    return ", ".join(cols)


def register_tables(spark: SparkSession, root: str, database: str = "eventmart") -> list[str]:
    """Register the warehouse folders as catalog tables of ``database`` so they can be queried
    with SQL: the five record tables, rejects and the outcome tally, and the
    user_customer_bridge table. A load_timestamp omitted on insert defaults to the current
    time. Registering again keeps tables and rows. Later loads of the warehouse are visible by name
    in this session's catalog. Returns the qualified table names."""
    create_tables(spark, root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    layouts = [(k, table_dir(root, k), _stored(spark, root, k)) for k in RECORD_KINDS]
    layouts += [("rejects", os.path.join(root, "rejects"), _with_load(REJECT_SCHEMA))]
    layouts += [("outcomes", os.path.join(root, "outcomes"), _with_load(OUTCOME_SCHEMA))]
    names = []
    for name, path, schema in layouts:
        qualified = f"`{database}`.`{name}`"
        parts = ", ".join(c for c in ("load_id", "event_date") if c in schema.names)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns(schema)}) "
            f"USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'"
        )
        names.append(qualified)
    known = spark.range(1).select(F.lit(database).alias("name"))
    known.write.mode("overwrite").parquet(os.path.join(root, "databases", f"load_id={database}"))
    show_loads(spark, root)
    bridge = f"`{database}`.`user_customer_bridge`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {bridge} ({_ddl_columns(StructType(BRIDGE_SCHEMA.fields[:3]))}) "
        f"USING parquet LOCATION '{os.path.join(root, 'user_customer_bridge')}'"
    )
    names.append(bridge)
    return names


def _own_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.schema(_stored(spark, root, kind)).parquet(table_dir(root, kind))


def read_target(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """A record table with its registered and added columns, load_id and, where it is laid out by event
    day, event_date; filters on these two skip the other folders."""
    parts = table_parts(_own_files(spark, root, kind), root, kind, Places(spark, root))
    return reduce(DataFrame.unionByName, parts)


def compact_tables(spark: SparkSession, root: str, before_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Merge the small files of each record table's loads; returns rows, and data files with rows before and after.

    `before_commit(kind)` is called when a table's merged files are written but not yet read.
    """
    def files() -> DataFrame:
        held = _count_files(_record_readers(spark, root), [])
        return rows_table(spark, held.schema, held.collect())

    before = files()
    for kind in RECORD_KINDS:
        merge_loads(_own_files(spark, root, kind), root, kind, Places(spark, root), before_commit)
    after = files().select("target", "rows", F.col("files").alias("files_after"))
    kinds = rows_table(spark, StructType([StructField("target", StringType())]), [(kind,) for kind in RECORD_KINDS])
    both = kinds.join(after, "target", "left").join(before.select("target", F.col("files").alias("files_before")), "target", "left")
    return both.select("target", "rows", "files_before", "files_after").fillna(0)


def databases_of(spark: SparkSession, root: str) -> list[str]:
    """Databases of this session's catalog in which the warehouse's tables are registered."""
    names = spark.read.schema("name string, load_id string").parquet(os.path.join(root, "databases"))
    # Listing files costs no job; most warehouses are registered nowhere.
    found = names.distinct().collect() if names.inputFiles() else []
    return [row["name"] for row in found if spark.catalog.databaseExists(row["name"])]


def show_loads(spark: SparkSession, root: str) -> None:
    """Make what was loaded since visible to readers by table name."""
    for database in databases_of(spark, root):
        for name in [*RECORD_KINDS, "rejects", "outcomes"]:
            spark.sql(f"MSCK REPAIR TABLE `{database}`.`{name}` SYNC PARTITIONS")
            spark.catalog.refreshTable(f"`{database}`.`{name}`")


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_with_load(REJECT_SCHEMA)).parquet(os.path.join(root, "rejects"))


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_with_load(OUTCOME_SCHEMA)).parquet(os.path.join(root, "outcomes"))


def archive_rows(stamped: DataFrame, targets: Iterable[str] = RECORD_KINDS) -> DataFrame:
    """Archive lines for the records of accepted messages: each record as JSON with keys in
    alphabetical order, nulls kept, times with microseconds and offset, placed by record
    kind and load minute. All records of a message are built in one pass over it."""
    records = record_structs(stamped, sorted_keys=True)
    names = list(targets)
    if set(names) != set(RECORD_KINDS):
        records = records.filter(F.col("record_type").isin(names))
    stamp = F.col("load_timestamp")
    return records.select(
        F.col("record").alias("body"),
        "record_type",
        F.date_format(stamp, "yyyy").alias("year"),
        F.date_format(stamp, "MM").alias("month"),
        F.date_format(stamp, "dd").alias("day"),
        F.date_format(stamp, "HH").alias("hour"),
        F.date_format(stamp, "mm").alias("minute"),
    )


def write_archive(stamped: DataFrame, root: str, load_id: str, targets: Iterable[str] = RECORD_KINDS) -> None:
    """Write the archive lines of one load; every record is kept, whatever its second.

    The lines are far longer than the messages that they come from, so they are compressed, and
    written where the messages are, in fewer tasks if the load is small, not moved between tasks.
    A task keeps one file open for each kind, so it neither sorts the lines nor spills them to disk.
    """
    path = os.path.join(root, "archive")
    earlier = []
    if has_load(stamped.sparkSession, root, load_id):
        old = read_archive(stamped.sparkSession, root).filter(F.col("load_id") == load_id)
        earlier = old.select(*ARCHIVE_PARTITIONS).distinct().collect()
    rows = archive_rows(packed(stamped), targets).withColumn("load_id", F.lit(load_id))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
    # Spark turns to sorting as soon as a task has this many files open, hence one more than there are kinds.
    with session_setting(stamped.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(len(RECORD_KINDS) + 1)):
        writer.partitionBy(*ARCHIVE_PARTITIONS).text(path)
    # One load has one load minute, so an earlier run left at most one folder for each kind.
    for folder in earlier:
        if read_target(stamped.sparkSession, root, folder["record_type"]).filter(F.col("load_id") == load_id).isEmpty():
            place = os.path.join(path, *(f"{c}={folder[c]}" for c in ARCHIVE_PARTITIONS))
            rows.select("body").limit(0).write.mode("overwrite").text(place)


def write_records(stamped: DataFrame, root: str, load_id: str, targets: Iterable[str], after_write=None) -> None:
    """Write the records of each named kind to its table, by column name."""
    added = added_columns(stamped.sparkSession, root)
    few_tasks = packed(stamped)
    for kind in check_targets(targets):
        extra = added.get(kind, {})
        source = stamped if kind in DAY_PARTITION_COLUMNS else few_tasks
        found = EXTRACTORS[kind](source.withColumns({name: optional_text(key) for name, key in extra.items()}), keep=list(extra))
        overwrite_records(table_rows(found, kind, list(extra)), root, kind, load_id, in_place=True)
        places = Places(stamped.sparkSession, root)
        if load_id in places.merged(kind):
            write_entry(stamped.sparkSession, root, places, [(kind, load_id, None)])
        if after_write is not None:
            after_write(kind)


def outcome_tally(classified: DataFrame) -> DataFrame:
    """Messages per outcome for one load, all outcomes present."""
    return count_labels(classified, "outcome", OUTCOMES)


def write_load(
    classified: DataFrame,
    stamped: DataFrame,
    root: str,
    load_id: str,
    targets: Iterable[str] = RECORD_KINDS,
    after_write: Callable[[str], None] | None = None,
) -> None:
    """Write one load: record tables, archive, rejects and outcome tally.

    ``classified`` holds every distinct message of the load with its outcome, ``stamped``
    the accepted ones with lineage. Callers persist them first: the five tables, the archive
    and the tallies all read the same parsed messages.
    """
    names = check_targets(targets)
    write_records(stamped, root, load_id, names, after_write)
    write_archive(stamped, root, load_id, names)
    if after_write is not None:
        after_write("archive")
    overwrite_load(rejects(classified), os.path.join(root, "rejects"), load_id)
    if after_write is not None:
        after_write("rejects")
    overwrite_load(outcome_tally(classified), os.path.join(root, "outcomes"), load_id)


def has_load(spark: SparkSession, root: str, load_id: str) -> bool:
    """Whether a load of this id was written to its end before."""
    return not read_outcomes(spark, root).filter(F.col("load_id") == load_id).isEmpty()


def load_time_of(spark: SparkSession, root: str, load_id: str, load_time: dt.datetime) -> dt.datetime:
    """The load time of ``load_id``: that of its first run, or ``load_time``, which is then kept for later runs."""
    loads = os.path.join(root, "loads")
    instant = F.lit(load_time.astimezone(dt.timezone.utc).isoformat()).alias("load_time")
    known = spark.read.schema(LOAD_TIME_SCHEMA).parquet(loads).filter(F.col("load_id") == load_id).first()
    if known is None:
        spark.range(1).select(instant).write.mode("overwrite").parquet(os.path.join(loads, f"load_id={load_id}"))
        return load_time
    return dt.datetime.fromisoformat(known["load_time"])


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive lines with their partition values as text (month 02 stays '02')."""
    schema = "value string, " + ", ".join(f"{c} string" for c in ARCHIVE_PARTITIONS)
    return spark.read.format("text").schema(schema).load(os.path.join(root, "archive"))


def typed_archive(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Archived records of one kind parsed back to the kind's table columns and types, with
    the archive partition values."""
    lines = read_archive(spark, root).filter(F.col("record_type") == kind)
    parsed = lines.withColumn("r", F.from_json("value", table_schema(kind), JSON_OPTIONS))
    return parsed.select(*ARCHIVE_PARTITIONS, "value", *[F.col(f"r.{c}").alias(c) for c in table_columns(kind)])


def record_json(kind: str) -> "F.Column":
    """Canonical JSON text of a record's table columns in table order."""
    return F.to_json(F.struct(*[F.col(c) for c in table_columns(kind)]), JSON_OPTIONS)


def record_digest(kind: str) -> "F.Column":
    """SHA-256 of `record_json`: equal for records with equal columns, in 32 bytes."""
    return F.unhex(F.sha2(record_json(kind), 256))


def _record_readers(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    places = Places(spark, root)
    return [(kind, part) for kind in RECORD_KINDS for part in table_parts(_own_files(spark, root, kind), root, kind, places)]


def _count_files(readers: list[tuple[str, DataFrame]], keys: list[str]) -> DataFrame:
    """Files, bytes and rows per target and keys, over the files that hold rows."""
    parts = []
    for target, df in readers:
        per_file = df.groupBy(*keys, F.col("_metadata.file_path").alias("file")).agg(
            F.max("_metadata.file_size").alias("bytes"), F.count(F.lit(1)).alias("rows")
        )
        parts.append(per_file.select(F.lit(target).alias("target"), *keys, "bytes", "rows"))
    files = reduce(DataFrame.unionByName, parts)
    return files.groupBy("target", *keys).agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))


def load_files(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and rows per (target, load_id) of a warehouse: the record tables, the
    archive, rejects and the outcome tally. Read from the files' own metadata, so frequent
    small loads show up as many small files. A merged file counts for each of its loads."""
    others = [("archive", read_archive(spark, root)), ("rejects", read_rejects(spark, root)), ("outcomes", read_outcomes(spark, root))]
    return _count_files(_record_readers(spark, root) + others, ["load_id"]).select("target", "load_id", "files", "bytes", "rows")
