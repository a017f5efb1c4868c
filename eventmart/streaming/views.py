"""Running views kept up to date as messages stream in.

* ``record_changes`` holds what the messages of a micro-batch say now. Copies of a message can
  disagree and arrive in any order; the streaming state keeps the copy that counts, and a better
  one that arrives later takes back the earlier choice. ``current_records`` reads the changes.
* ``stock_levels`` is net stock per product and warehouse, counting each movement
  (inventory_id) once.
* ``latest_order_status`` is each order's latest status.
* ``windowed_activity_counts`` counts activities per 10-minute event-time window; an activity
  is dropped as late when its time is more than an hour before the largest activity time
  seen before it, following arrival (publish) order across and within micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.records import extract_user_activity, stamp_lineage
from eventmart.operators.validate import accepted, classify_messages

LATE_LIMIT = "1 hour"
WINDOW = "10 minutes"


def _accepted_records(messages: DataFrame, kind: str) -> DataFrame:
    """Accepted messages of one kind with lineage; load time is irrelevant to these views."""
    stamped = stamp_lineage(accepted(classify_messages(messages, kind=kind), kind), F.current_timestamp())
    return stamped


def record_changes(batch: DataFrame, extract: Callable[..., DataFrame], kind: str) -> DataFrame:
    """The records of one event kind in a micro-batch of chosen copies (``dedupe_messages`` of the stream).

    A message seen before that has no such record now gets a row with nothing but its id, as an
    earlier copy may have had one.
    """
    classified = classify_messages(batch)
    has_record = F.col("reason").isNull() & F.col("route").eqNullSafe(kind)
    told = classified.filter(has_record | (F.col("deliveries") > 1)).withColumns(
        {"ev": F.when(has_record, F.col("ev")), "publish_time": F.when(has_record, F.col("publish_time")), "route": F.lit(kind)}
    )
    return extract(stamp_lineage(told, F.current_timestamp()), keep=["publish_time"]).hint("rebalance")


def current_records(changes: DataFrame) -> DataFrame:
    """The record of each message after its last change (the one of the largest ``epoch``)."""
    fields = [c for c in changes.columns if c not in ("message_id", "epoch")]
    last = changes.groupBy("message_id").agg(F.max_by(F.struct(*fields), "epoch").alias("_last"))
    return last.select("message_id", "_last.*").filter(F.col("publish_time").isNotNull())


def stock_levels(moves: DataFrame) -> DataFrame:
    """Stock per (product, warehouse): sum of quantity_change and number of movements.

    Of movements that share an inventory_id, the first by publish_time, then message_id counts;
    one without an inventory_id counts per message.
    """
    movement = F.coalesce(F.col("inventory_id"), F.concat(F.lit("message:"), F.col("message_id")))
    first = F.min(F.struct("publish_time", "message_id", "product_id", "warehouse_id", "quantity_change"))
    counted = moves.groupBy(movement.alias("_movement")).agg(first.alias("_first")).select("_first.*")
    return (
        counted.filter(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("quantity_change").alias("stock"), F.count(F.lit(1)).alias("movements"))
    )


def latest_order_status(headers: DataFrame) -> DataFrame:
    """Current status per order: the latest message by publish_time, then message_id, and
    the number of messages."""
    latest = headers.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("publish_time", "message_id", "status", "total_amount", "customer_id")).alias("_w"),
        F.count(F.lit(1)).alias("messages"),
    )
    return latest.select("order_id", "_w.status", "_w.total_amount", "_w.customer_id", "messages")


def activity_times(messages: DataFrame) -> DataFrame:
    """Type, time and publish time of each activity among distinct messages."""
    acts = extract_user_activity(_accepted_records(messages, "user_activity"), keep=["publish_time"])
    return acts.filter(F.col("timestamp").isNotNull()).select("activity_type", "timestamp", "publish_time")


def windowed_activity_counts(acts: DataFrame, seen_before: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Counts per (window_start, activity_type) for the ``activity_times`` of one batch, and the
    largest activity time seen after the batch. Persist ``acts`` first, as it is read several times.

    ``seen_before`` is a one-column frame (``max_seen``) of the largest activity time seen in
    earlier batches. Within the batch the largest time of strictly earlier publish times is
    a running maximum: inside minute slices of publish time, plus the maxima of earlier
    slices taken from a small per-minute summary.
    """
    acts = acts.withColumn("_slice", F.date_trunc("minute", "publish_time")).withColumn("_pub", F.unix_micros("publish_time"))
    in_slice = Window.partitionBy("_slice").orderBy("_pub").rangeBetween(Window.unboundedPreceding, -1)
    local = acts.withColumn("_local_max", F.max("timestamp").over(in_slice))
    slices = acts.groupBy("_slice").agg(F.max("timestamp").alias("_slice_max"))
    # One row per minute of publish time in the batch: a small table, ordered in one task.
    earlier = slices.withColumn(
        "_earlier_max",
        F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_slice", "_earlier_max")
    carried = (
        seen_before.agg(F.max("max_seen")).scalar() if seen_before is not None else F.lit(None).cast("timestamp")
    )
    joined = local.join(earlier, "_slice").withColumn("_carried", carried)
    prior = F.greatest("_carried", "_local_max", "_earlier_max")
    counted = joined.filter(prior.isNull() | (F.col("timestamp") >= prior - F.expr(f"INTERVAL {LATE_LIMIT}")))
    counts = counted.groupBy(F.window("timestamp", WINDOW).start.alias("window_start"), "activity_type").agg(
        F.count(F.lit(1)).alias("activities")
    )
    seen_after = acts.agg(F.greatest(F.max("timestamp"), carried).alias("max_seen"))
    return counts, seen_after


def epoch_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_epoch(df: DataFrame, root: str, name: str, epoch_id: int) -> None:
    """Write one micro-batch's output under its epoch; a replay replaces it."""
    (
        df.withColumn("epoch", F.lit(epoch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(epoch_dir(root, name))
    )

