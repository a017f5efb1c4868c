"""Loading jobs: backfill, table loads, the archive and its read-back, reconciliation,
appending to history and merging current order state.

Each job writes under a fresh folder in the session's checkpoint root (see
``eventmart.session.work_dir``) unless it is given a warehouse root, and returns what it
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventmart.functions.tables import rows_table
from eventmart.operators import sinks
from eventmart.operators.messages import dedupe_messages
from eventmart.operators.records import LoadTime, stamp_lineage, table_rows
from eventmart.operators.validate import accepted, classify_messages, fail_on_rejects, for_loading
from eventmart.plans.common import DEFAULT_LOAD_TIME, history, messages
from eventmart.schemas import CLUSTER_KEYS, DAY_PARTITION_COLUMNS, LINEAGE_FIELDS, RECORD_KINDS, table_columns
from eventmart.session import prepare_session, work_dir
from eventmart.sources.messages import read_payload_files

TARGETS = RECORD_KINDS + ["rejects", "dropped"]


def load_messages(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    load_id: str,
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
    targets: Iterable[str] = RECORD_KINDS,
    after_write: Callable[[str], None] | None = None,
    distinct: bool = False,
    strict: bool = False,
) -> None:
    """Load a bounded set of raw messages as load ``load_id``: dedupe, classify, stamp and
    write every output. Writing the same load_id again replaces its earlier output and keeps
    the load time of its first run.

    With ``strict`` the load fails on the first message it cannot turn into records,
    instead of setting it aside in the rejects table.
    """
    prepare_session(spark)
    names = sinks.check_targets(targets)
    sinks.create_tables(spark, root, names)
    unique = raw if distinct else dedupe_messages(raw)
    classified = for_loading(classify_messages(unique))
    if strict:
        classified = fail_on_rejects(classified)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stamped = stamp_lineage(accepted(classified), sinks.load_time_of(spark, root, load_id, load_time))
        sinks.write_load(classified, stamped, root, load_id, names, after_write)
        sinks.show_loads(spark, root)
    finally:
        classified.unpersist()


def append_records(spark: SparkSession, raw: DataFrame, root: str, load_id: str, load_time: LoadTime) -> None:
    """Append the records of raw messages to the five tables as load ``load_id``, without archive
    and rejects. The load time may differ by message, such as its publish time; writing the same
    load_id again replaces its earlier rows."""
    prepare_session(spark)
    sinks.create_tables(spark, root)
    parsed = for_loading(classify_messages(dedupe_messages(raw))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_records(stamp_lineage(accepted(parsed), load_time), root, load_id, RECORD_KINDS)
        sinks.show_loads(spark, root)
    finally:
        parsed.unpersist()


def load_report(spark: SparkSession, root: str, targets: Iterable[str] = TARGETS, load_id: str | None = None) -> DataFrame:
    """Rows present per target, of one load or of all: records per table, rejected and dropped messages."""
    own = F.lit(True) if load_id is None else F.col("load_id") == load_id
    parts = []
    for target in targets:
        if target in RECORD_KINDS:
            counted = sinks.read_target(spark, root, target).filter(own).agg(F.count(F.lit(1)).alias("rows"))
        elif target == "rejects":
            counted = sinks.read_rejects(spark, root).filter(own).agg(F.count(F.lit(1)).alias("rows"))
        elif target == "archive":
            counted = sinks.read_archive(spark, root).filter(own).agg(F.count(F.lit(1)).alias("rows"))
        else:
            counted = (
                sinks.read_outcomes(spark, root)
                .filter(own & (F.col("outcome") == "dropped"))
                .agg(F.coalesce(F.sum("messages"), F.lit(0)).alias("rows"))
            )
        parts.append(counted.select(F.lit(target).alias("target"), F.col("rows").cast("bigint")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def backfill_events_to_tables(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    load_id: str = "backfill",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Batch load of the stored messages through the same transform and sinks as the stream;
    returns rows written per target."""
    root = root or work_dir(spark, "backfill")
    load_messages(spark, messages(spark, tables_dir), root, load_id, load_time)
    return load_report(spark, root, load_id=load_id)


def counts_now(spark: SparkSession, root: str, targets: list[str]) -> DataFrame:
    """Rows per table (rows_before), counted at once, before a write changes the tables."""
    schema = StructType([StructField("target", StringType()), StructField("rows_before", LongType())])
    return rows_table(spark, schema, [(r["target"], r["rows"]) for r in load_report(spark, root, targets).collect()])


def load_payload_files(
    spark: SparkSession, path: str, root: str, load_id: str, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load text files of bare payloads, one a line, into the tables, archive and rejects; returns
    rows written per target. The same files under the same load_id replace their rows with equal ones."""
    prepare_session(spark)
    load_messages(spark, read_payload_files(spark, path), root, load_id, load_time, distinct=True)
    return load_report(spark, root, load_id=load_id)


def load_tables(
    spark: SparkSession,
    tables_dir: str,
    targets: Iterable[str] = RECORD_KINDS,
    root: str | None = None,
    load_id: str = "load",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append the records of the stored messages to the named tables, creating missing tables;
    an unknown name fails before anything is written. Reports rows added and rows present."""
    names = sinks.check_targets(targets)
    root = root or work_dir(spark, "tables")
    sinks.create_tables(spark, root, names)
    before = counts_now(spark, root, names)
    load_messages(spark, messages(spark, tables_dir), root, load_id, load_time, names)
    after = load_report(spark, root, names).join(before, "target")
    return after.select("target", (F.col("rows") - F.col("rows_before")).alias("rows_added"), F.col("rows").alias("rows_total"))


def create_tables(spark: SparkSession, tables_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Register a warehouse's tables by name, load the stored messages in two loads, and describe
    each table as found by name: columns, day and cluster columns, rows."""
    root = root or work_dir(spark, "warehouse")
    database = database or f"eventmart_{uuid.uuid4().hex[:12]}"
    sinks.register_tables(spark, root, database)
    half = F.pmod(F.xxhash64("message_id"), F.lit(2))
    for part in (0, 1):
        load_messages(spark, messages(spark, tables_dir).filter(half == part), root, f"part-{part}")
    rows = []
    for name in [*RECORD_KINDS, "user_customer_bridge"]:
        table = spark.table(f"`{database}`.`{name}`")
        columns = ", ".join(f"{c} {t}" for c, t in table.dtypes if c not in ("load_id", "event_date"))
        described = [F.lit(name).alias("table_name"), F.lit(columns).alias("column_list")]
        described.append(F.lit(DAY_PARTITION_COLUMNS.get(name)).cast("string").alias("day_column"))
        described.append(F.lit(", ".join(CLUSTER_KEYS[name])).alias("cluster_columns"))
        rows.append(table.agg(F.count(F.lit(1)).alias("rows")).select(*described, "rows"))
    return reduce(DataFrame.unionByName, rows)


def archive_records(
    spark: SparkSession, tables_dir: str, root: str | None = None, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Archive every record of the stored messages and read the archive back."""
    root = root or work_dir(spark, "archive")
    load_messages(spark, messages(spark, tables_dir), root, "archive", load_time)
    lines = sinks.read_archive(spark, root)
    return lines.select(
        "record_type",
        "year",
        "month",
        "day",
        "hour",
        "minute",
        F.get_json_object("value", "$.batch_id").alias("batch_id"),
        F.col("value").alias("body"),
    )


def read_archive_back(
    spark: SparkSession,
    tables_dir: str,
    kinds: Iterable[str] = RECORD_KINDS,
    first_minute: dt.datetime | None = None,
    last_minute: dt.datetime | None = None,
    root: str | None = None,
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Archived records of some kinds within an inclusive range of load minutes, each with its
    table's typed columns; columns that a kind lacks are null. Without a range, the minute of
    the load is read."""
    if root is None:
        root = work_dir(spark, "archive")
        load_messages(spark, messages(spark, tables_dir), root, "archive", load_time)
    first_minute = first_minute or load_time
    last_minute = last_minute or load_time
    parts = [read_archive_range(spark, root, kind, first_minute, last_minute) for kind in sinks.check_targets(kinds)]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    lineage = [field.name for field in LINEAGE_FIELDS]
    return found.select(*[c for c in found.columns if c not in lineage], *lineage)


def read_archive_range(
    spark: SparkSession, root: str, kind: str, first_minute: dt.datetime, last_minute: dt.datetime
) -> DataFrame:
    """Typed records of one kind, with their record_type, from archive partitions between two load
    minutes, inclusive. The bounds compare the partition values as text, so only matching folders
    are read."""
    prepare_session(spark)
    minute = F.concat("year", "month", "day", "hour", "minute")
    low, high = (m.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M") for m in (first_minute, last_minute))
    typed = sinks.typed_archive(spark, root, kind).filter(minute.between(low, high))
    return typed.select("record_type", *table_columns(kind))


def reconcile_archive_with_tables(
    spark: SparkSession, tables_dir: str, root: str | None = None, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Per record kind: rows in the table and in the archive, and records found in only one,
    matching records on all columns as multisets."""
    if root is None:
        root = work_dir(spark, "reconcile")
        load_messages(spark, messages(spark, tables_dir), root, "reconcile", load_time)
    return reconcile(spark, root)


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for kind in RECORD_KINDS:
        table = sinks.read_target(spark, root, kind).select(sinks.record_digest(kind).alias("j"))
        archive = sinks.typed_archive(spark, root, kind).select(sinks.record_digest(kind).alias("j"))
        t = table.groupBy("j").agg(F.count(F.lit(1)).alias("t"))
        a = archive.groupBy("j").agg(F.count(F.lit(1)).alias("a"))
        both = t.join(a, "j", "full").select(F.coalesce("t", F.lit(0)).alias("t"), F.coalesce("a", F.lit(0)).alias("a"))
        parts.append(
            both.agg(
                F.sum("t").alias("table_rows"),
                F.sum("a").alias("archive_rows"),
                F.sum(F.greatest(F.col("t") - F.col("a"), F.lit(0))).alias("only_in_table"),
                F.sum(F.greatest(F.col("a") - F.col("t"), F.lit(0))).alias("only_in_archive"),
            ).select(F.lit(kind).alias("record_type"), *[
                F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("table_rows", "archive_rows", "only_in_table", "only_in_archive")
            ])
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def import_history(
    spark: SparkSession, tables_dir: str, root: str, load_id: str = "history", kinds: Iterable[str] = RECORD_KINDS
) -> None:
    """Bring stored history tables into a warehouse as one load, rows unchanged (repeats and
    dirty values included), so later loads append beside them."""
    sinks.create_tables(spark, root)
    for kind in kinds:
        rows = table_rows(history(spark, tables_dir, f"loaded_{kind}"), kind)
        sinks.overwrite_records(rows, root, kind, load_id)


def append_new_load_to_history(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    load_id: str = "append",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append the records of the stored messages to a warehouse holding the loaded history;
    reports rows before, added and after per table. Loading the same load_id again adds 0."""
    if root is None:
        root = work_dir(spark, "history")
        import_history(spark, tables_dir, root)
    before = counts_now(spark, root, RECORD_KINDS)
    load_messages(spark, messages(spark, tables_dir), root, load_id, load_time)
    after = load_report(spark, root, RECORD_KINDS).withColumnRenamed("rows", "rows_after")
    joined = before.join(after, "target")
    return joined.select(
        "target", "rows_before", (F.col("rows_after") - F.col("rows_before")).alias("rows_added"), "rows_after"
    )


def load_files_report(
    spark: SparkSession, tables_dir: str, root: str | None = None, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Load the stored messages, then report files, bytes and rows written per target."""
    if root is None:
        root = work_dir(spark, "files")
        load_messages(spark, messages(spark, tables_dir), root, "files", load_time)
    return sinks.load_files(spark, root)


def add_table_column(
    spark: SparkSession, tables_dir: str, root: str | None = None, load_id: str = "append", load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Give the address table a postcode column, append the addresses of the stored messages with it,
    and count the table's addresses per postcode.

    Without `root`, a new warehouse is filled with the address history first; its rows have no postcode.
    """
    kind = "shipping_address"
    if root is None:
        root = work_dir(spark, "postcodes")
        import_history(spark, tables_dir, root, kinds=[kind])
    sinks.add_column(spark, root, kind, "postcode", f"{kind}.postcode")
    load_messages(spark, messages(spark, tables_dir), root, load_id, load_time, [kind])
    return sinks.read_target(spark, root, kind).groupBy("postcode").agg(F.count(F.lit(1)).alias("addresses"))
