"""Collapsing redeliveries of the same message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_messages(messages: DataFrame, constant: tuple[str, ...] = ()) -> DataFrame:
    """One row per message_id with its publish_time, ordering_key and data, the number of
    deliveries and the largest non-null delivery attempt.

    A message_id carries the same publish_time, ordering_key and data on every delivery.
    Should copies ever disagree, the earliest publish_time, then the smallest payload, then
    the smallest ordering_key wins, so the choice never depends on task order. Different
    message_ids with identical payloads stay separate. The aggregation is partial on the map
    side, so a message delivered very often does not gather its copies into one task.
    Columns named in ``constant``, equal on all rows, are kept.
    """
    first = F.min(F.struct("publish_time", "data", "ordering_key")).alias("_first")
    grouped = messages.groupBy("message_id").agg(
        first,
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivery_attempt").alias("max_attempt"),
        *(F.max(c).alias(c) for c in constant),
    )
    return grouped.select(
        "message_id",
        "_first.publish_time",
        "_first.ordering_key",
        "_first.data",
        "deliveries",
        "max_attempt",
        *constant,
    )
