"""Reading the message topic.

A message row is ``message_id, publish_time, ordering_key, delivery_attempt, data`` with the
payload as raw bytes. The same columns come from a bounded read (backfill, tests) and from an
unbounded read (the live load). Any streaming DataFrame of that shape, for example one built
from Spark's Kafka source, can be passed to the streaming jobs instead.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields])


def read_event_batch(spark: SparkSession, path: str) -> DataFrame:
    """All messages stored at ``path`` (Parquet), unchanged; repeated deliveries stay repeated."""
    return _conform(spark.read.schema(MESSAGE_SCHEMA).parquet(path))


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as an unbounded stream of the Parquet files arriving at ``path``.

    ``path`` may be a folder that receives new files, or a single file; a single file is
    streamed by watching its folder for that one name.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = os.path.split(path)
    # Spark lists the path, as it may lie in a store that only Spark reads.
    named = spark.read.schema(MESSAGE_SCHEMA).option("pathGlobFilter", name).parquet(path).inputFiles() if name else []
    if len(named) == 1 and unquote(urlsplit(named[0]).path) == urlsplit(path).path:
        return _conform(reader.option("pathGlobFilter", name).parquet(folder))
    return _conform(reader.parquet(path))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Messages from Spark's Kafka source rows (batch or stream).

    The message identity is the record's place in the log (topic, partition, offset), so a
    redelivered record keeps its id; the log timestamp is the publish time and the record key
    the ordering key. Kafka keeps no delivery count, so delivery_attempt is null.
    """
    message_id = F.concat_ws(
        "-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")
    )
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").cast("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.lit(None).cast("int").alias("delivery_attempt"),
        F.col("value").cast("binary").alias("data"),
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Messages from text files that hold one payload a line and no message ids.

    Only a line feed ends a line. Every line is a message of its own, known by its file's name
    and its line number, so equal lines stay apart and reading the files again gives the same
    ids. Large files are read in splits: lines are counted per split first, and a line's number
    is its place in its split plus the lines of the splits before it, wherever the file was cut.
    The other message columns are null.
    """
    split = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*split, F.monotonically_increasing_id().alias("place"), "value")
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place") - F.col("first")
    messages = lines.join(starts, ["file", "split"]).select(
        F.concat_ws(":", "file", number.cast("string")).alias("message_id"), F.col("value").cast("binary").alias("data")
    )
    absent = {f.name: F.lit(None).cast(f.dataType) for f in MESSAGE_SCHEMA.fields if f.name not in messages.columns}
    return messages.withColumns(absent).select(*MESSAGE_COLUMNS)
