"""Streaming jobs over the stored topic, run to completion with an available-now trigger."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from eventmart.operators.messages import dedupe_messages
from eventmart.operators.records import extract_inventory, extract_orders
from eventmart.plans.common import DEFAULT_LOAD_TIME
from eventmart.plans.loads import load_report
from eventmart.schemas import MESSAGE_SCHEMA, RECORD_KINDS
from eventmart.session import prepare_session, work_dir
from eventmart.sources.messages import read_event_stream as read_event_stream_source
from eventmart.sources.tables import table_path
from eventmart.streaming import views
from eventmart.streaming.ingest import checkpoint_dir, load_id_for, new_messages, start_event_load


class InjectedStop(RuntimeError):
    """Raised on purpose to stop a stream between two writes."""


def stream_events_to_tables(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    stream_name: str = "events",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Stream the stored topic into the record tables, archive and rejects; rows per target."""
    prepare_session(spark)
    root = root or work_dir(spark, "stream")
    stream = read_event_stream_source(spark, table_path(tables_dir, "event_messages"))
    query = start_event_load(
        spark, stream, root, checkpoint_dir(root), stream_name, load_time, available_now=True
    )
    query.awaitTermination()
    return load_report(spark, root)


def restart_stream_after_failure(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    stop_after: str = "item",
    stream_name: str = "events",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Stop the stream right after it writes ``stop_after`` in its first micro-batch, restart
    it from its checkpoint, and report the rows present per target afterwards."""
    prepare_session(spark)
    root = root or work_dir(spark, "restart")
    path = table_path(tables_dir, "event_messages")

    def stop(epoch_id: int, target: str) -> None:
        if target == stop_after:
            raise InjectedStop(f"stopped after writing {target} in micro-batch {epoch_id}")

    first = start_event_load(
        spark, read_event_stream_source(spark, path), root, checkpoint_dir(root), stream_name, load_time,
        available_now=True, after_write=stop,
    )
    try:
        first.awaitTermination()
    except StreamingQueryException:
        pass
    second = start_event_load(
        spark, read_event_stream_source(spark, path), root, checkpoint_dir(root), stream_name, load_time, available_now=True
    )
    second.awaitTermination()
    return load_report(spark, root, RECORD_KINDS + ["rejects", "archive"])


def _run(query) -> None:
    query.awaitTermination()


def read_event_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored topic unchanged into Parquet files and read back the final result."""
    prepare_session(spark)
    root = root or work_dir(spark, "raw-stream")
    stream = read_event_stream_source(spark, table_path(tables_dir, "event_messages"))
    out = os.path.join(root, "messages")
    _run(
        stream.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", checkpoint_dir(root)).trigger(availableNow=True).start()
    )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def stream_dedupe_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic, letting each message_id pass once; read back what passed."""
    prepare_session(spark)
    root = root or work_dir(spark, "dedupe-stream")
    stream = read_event_stream_source(spark, table_path(tables_dir, "event_messages"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = new_messages(batch, os.path.join(root, "message_ids"), load_id_for("messages", epoch_id))
        views.write_epoch(fresh.select("message_id", "publish_time", "data"), root, "messages", epoch_id)

    _run(
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir(root)).trigger(availableNow=True).start()
    )
    return spark.read.parquet(views.epoch_dir(root, "messages")).drop("epoch")


def _records_of(
    spark: SparkSession, stream: DataFrame, root: str, extract: Callable[..., DataFrame], kind: str
) -> DataFrame:
    """Run a message stream to completion and read back its records of one kind. Each micro-batch
    writes only the messages that it touched, so a crash while writing loses nothing."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        views.write_epoch(views.record_changes(batch, extract, kind), root, "changes", epoch_id)

    _run(
        dedupe_messages(stream).writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir(root)).trigger(availableNow=True).start()
    )
    return views.current_records(spark.read.parquet(views.epoch_dir(root, "changes")))


def stock_levels_of(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Stock per product and warehouse after all messages that a stream has delivered so far."""
    return views.stock_levels(_records_of(spark, stream, root, extract_inventory, "inventory"))


def order_status_of(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Status of every order after all messages that a stream has delivered so far."""
    return views.latest_order_status(_records_of(spark, stream, root, extract_orders, "order"))


def stream_stock_levels(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running stock per product and warehouse from the streamed inventory messages."""
    prepare_session(spark)
    messages = read_event_stream_source(spark, table_path(tables_dir, "event_messages"))
    return stock_levels_of(spark, messages, root or work_dir(spark, "stock-stream"))


def stream_latest_order_status(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current status of every order from the streamed order messages."""
    prepare_session(spark)
    messages = read_event_stream_source(spark, table_path(tables_dir, "event_messages"))
    return order_status_of(spark, messages, root or work_dir(spark, "orders-stream"))


def stream_activity_counts_windowed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Activities per 10-minute window and type from the stream, late events (over an hour
    behind the latest seen) left out; the sum of every micro-batch's counts."""
    prepare_session(spark)
    root = root or work_dir(spark, "window-stream")
    stream = read_event_stream_source(spark, table_path(tables_dir, "event_messages"))
    return windowed_counts_of(spark, stream, root)


def windowed_counts_of(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run the windowed activity counts over a message stream to completion and read back
    the counts summed over its micro-batches."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = new_messages(batch, os.path.join(root, "message_ids"), load_id_for("windows", epoch_id))
        acts = views.activity_times(fresh).persist()
        seen_path = views.epoch_dir(root, "seen")
        seen = None
        if epoch_id > 0:
            seen = spark.read.parquet(seen_path).filter(F.col("epoch") == epoch_id - 1)
        counts, seen_after = views.windowed_activity_counts(acts, seen)
        views.write_epoch(counts, root, "counts", epoch_id)
        views.write_epoch(seen_after, root, "seen", epoch_id)
        acts.unpersist()

    _run(
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir(root)).trigger(availableNow=True).start()
    )
    counts = spark.read.parquet(views.epoch_dir(root, "counts"))
    return counts.groupBy("window_start", "activity_type").agg(F.sum("activities").cast("bigint").alias("activities"))
