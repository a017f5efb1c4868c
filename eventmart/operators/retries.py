"""Loading rejected messages again under laxer rules.

A retry is a load of its own. It first stores how each reject is judged now; everything after that
follows from this stored judgement, so a retry that was stopped at any step is finished by running it
again under the same id. Outputs, in the order in which they are written::

    retries/load_id=<retry>/    the judgement: each reject with its first reason, its reason now, its records
    tables/, archive/           the records of messages that pass now, as load <retry>
    rejects/                    of each load that had rejects, only what is still rejected
    outcomes/load_id=<retry>/   changes of the outcome tally, which sum to 0
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.tables import label_table
from eventmart.operators import sinks
from eventmart.operators.records import stamp_lineage
from eventmart.operators.validate import OUTCOMES, accepted, classify_messages
from eventmart.schemas import RECORD_KINDS, REJECT_SCHEMA, STRUCTURAL_KEYS

JUDGED_TYPES = "message_id string, first_reason string, reason string, records int, outcome string, data binary, rejected_in string"


def judged_dir(root: str, retry_id: str) -> str:
    return os.path.join(root, "retries", f"load_id={retry_id}")


def judge_rejects(rejected: DataFrame, required: dict[str, list[str]] = STRUCTURAL_KEYS) -> DataFrame:
    """Rejects (message_id, reason, data, load_id) with their reason now, null if they pass, and the
    number of records that they yield then."""
    now = classify_messages(rejected.select("message_id", F.col("reason").alias("first_reason"), "data", F.col("load_id").alias("rejected_in")), required)
    items = F.size(F.try_variant_get("ev", "$.items", "array<variant>"))
    records = F.when(F.col("reason").isNotNull(), 0).when(F.col("route") == "order", items + 2).otherwise(1)
    return now.select("message_id", "first_reason", "reason", records.cast("int").alias("records"), "outcome", "data", "rejected_in")


def _is_judged(spark: SparkSession, root: str, retry_id: str) -> bool:
    """Whether a retry has its load time, which it gets once its judgement is stored whole."""
    times = spark.read.schema(sinks.LOAD_TIME_SCHEMA).parquet(os.path.join(root, "loads"))
    return not times.filter(F.col("load_id") == retry_id).isEmpty()


def retry_rejects(
    spark: SparkSession,
    root: str,
    retry_id: str,
    load_time: dt.datetime,
    required: dict[str, list[str]] = STRUCTURAL_KEYS,
    after_write: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load the rejected messages of a warehouse that pass when only the `required` keys are asked for.

    Other absent keys are read as null. Returns one row per message that was rejected when the retry
    began. A finished retry only reports again; rejects that came later need a new `retry_id`.
    `after_write(step)` is called after each output is written.
    """
    done = after_write or (lambda step: None)
    place = judged_dir(root, retry_id)
    if not _is_judged(spark, root, retry_id):
        judge_rejects(sinks.read_rejects(spark, root), required).write.mode("overwrite").parquet(place)
        done("judgement")
    load_time = sinks.load_time_of(spark, root, retry_id, load_time)
    judged = spark.read.schema(JUDGED_TYPES).parquet(place)
    if not sinks.has_load(spark, root, retry_id):
        _write_records(judged, root, retry_id, load_time, required)
        done("records")
        _replace_rejects(judged, root)
        done("rejects")
        sinks.overwrite_load(_tally_changes(judged), os.path.join(root, "outcomes"), retry_id)
        sinks.show_loads(spark, root)
    return judged.dropDuplicates(["message_id"]).select("message_id", "first_reason", "reason", "records")


def _write_records(judged: DataFrame, root: str, retry_id: str, load_time: dt.datetime, required: dict[str, list[str]]) -> None:
    passing = judged.filter(F.col("reason").isNull()).select("message_id", "data").dropDuplicates(["message_id"])
    parsed = classify_messages(passing, required).drop("data").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stamped = stamp_lineage(accepted(parsed), load_time)
        sinks.write_records(stamped, root, retry_id, RECORD_KINDS)
        sinks.write_archive(stamped, root, retry_id)
    finally:
        parsed.unpersist()


def _replace_rejects(judged: DataFrame, root: str) -> None:
    """Leave in the rejects of each judged load only what is still rejected. Later loads keep theirs."""
    path = os.path.join(root, "rejects")
    left = judged.filter(F.col("reason").isNotNull())
    rows = left.select(*REJECT_SCHEMA.names, F.col("rejected_in").alias("load_id"))
    writer = rows.hint("rebalance", "load_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("load_id").parquet(path)
    # A load without any reject left has no rows that would replace its old ones.
    emptied = judged.groupBy("rejected_in").agg(F.count("reason").alias("left")).filter("left = 0")
    for row in emptied.collect():
        sinks.overwrite_load(rows.drop("load_id").limit(0), path, row["rejected_in"])


def _tally_changes(judged: DataFrame) -> DataFrame:
    """Per outcome, messages that the retry moved there, less those that it took away."""
    first = F.struct(F.concat(F.lit("rejected_"), F.col("first_reason")).alias("outcome"), F.lit(-1).alias("n"))
    now = F.struct(F.col("outcome"), F.lit(1).alias("n"))
    moves = judged.select(F.inline(F.array(first, now)))
    zeros = label_table(judged.sparkSession, "outcome", OUTCOMES).withColumn("n", F.lit(0))
    return moves.unionByName(zeros).groupBy("outcome").agg(F.sum("n").cast("bigint").alias("messages"))
