"""The streaming event load.

Each micro-batch is one load, whose id is the stream name and the epoch. It leaves out messages
that earlier micro-batches had, however late they are delivered again and whatever publish time
the copy bears: a ledger keeps the ids of all messages in buckets by a hash of the id, and a
micro-batch reads only the ids in buckets that its own fall into. A micro-batch replayed after a crash carries the
same messages, epoch and load time and ignores its own entries, so it overwrites its own partial
output with identical rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from eventmart.functions.tables import empty_table
from eventmart.operators import sinks
from eventmart.operators.messages import dedupe_messages
from eventmart.operators.records import load_time_column, stamp_lineage
from eventmart.operators.validate import accepted, classify_messages, fail_on_rejects, for_loading
from eventmart.schemas import RECORD_KINDS
from eventmart.session import prepare_session

LEDGER_SCHEMA = StructType(
    [StructField("message_id", StringType()), StructField("bucket", IntegerType()), StructField("load_id", StringType())]
)
#: Parts of the ledger; a ledger keeps the number that it began with.
BUCKETS = 16


def new_messages(batch: DataFrame, ledger: str, load_id: str) -> DataFrame:
    """The distinct messages of a micro-batch that no other load had, entered into the ledger."""
    spark = batch.sparkSession
    constant = tuple(c for c in ("load_timestamp",) if c in batch.columns)
    bucket = F.pmod(F.xxhash64("message_id"), F.lit(BUCKETS)).cast("int")
    found = dedupe_messages(batch, constant).withColumn("bucket", bucket)
    buckets = [row[0] for row in found.select("bucket").distinct().collect()]
    empty_table(spark, LEDGER_SCHEMA).write.mode("append").partitionBy("bucket", "load_id").parquet(ledger)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    known = known.filter(F.col("bucket").isin(buckets) & (F.col("load_id") != load_id)).select("message_id")
    fresh = found.join(known, "message_id", "left_anti")
    entries = fresh.select("message_id", "bucket", F.lit(load_id).alias("load_id"))
    entries.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket", "load_id"
    ).parquet(ledger)
    return fresh.drop("bucket")


def load_id_for(stream_name: str, epoch_id: int) -> str:
    return f"{stream_name}-{epoch_id:010d}"


def start_event_load(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    stream_name: str,
    load_time: dt.datetime | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    after_write: Callable[[int, str], None] | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Start the stream-to-tables load.

    ``load_time`` fixes the load instant of every record; without it each micro-batch takes
    its trigger time, which Spark keeps in the offset log so a replay reuses it.
    ``after_write(epoch_id, target)`` is called after each output of a micro-batch is written.
    With ``strict`` the stream stops on the first message it cannot turn into records.
    """
    prepare_session(spark)
    sinks.create_tables(spark, root)
    stamp = load_time_column(load_time) if load_time is not None else F.current_timestamp()
    prepared = stream.withColumn("load_timestamp", stamp)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        load_id = load_id_for(stream_name, epoch_id)
        classified = for_loading(classify_messages(new_messages(batch, os.path.join(root, "message_ids"), load_id)))
        if strict:
            classified = fail_on_rejects(classified)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Counting fills the cache; a micro-batch without new messages writes nothing.
            if classified.count() == 0:
                return
            stamped = stamp_lineage(accepted(classified), load_time or dt.datetime.now(dt.timezone.utc))
            hook = (lambda target: after_write(epoch_id, target)) if after_write else None
            sinks.write_load(classified, stamped, root, load_id, RECORD_KINDS, hook)
            sinks.show_loads(spark, root)
        finally:
            classified.unpersist()

    writer = prepared.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.queryName(stream_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def checkpoint_dir(root: str) -> str:
    return os.path.join(root, "_checkpoint")
