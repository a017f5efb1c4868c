"""Jobs over the raw message topic: parsing, routing, validation, lineage and records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import records as rec
from eventmart.operators.drift import payload_drift
from eventmart.operators.messages import dedupe_messages
from eventmart.operators.validate import outcome_counts, parse_payloads, rejects, route_counts
from eventmart.plans.common import DEFAULT_LOAD_TIME, classified, messages, stamped
from eventmart.schemas import REJECT_SCHEMA
from eventmart.session import work_dir


def read_event_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message row, unchanged, repeats kept."""
    return messages(spark, tables_dir)


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message_id with its deliveries and largest delivery attempt."""
    return dedupe_messages(messages(spark, tables_dir)).select(
        "message_id", "publish_time", "ordering_key", "data", "deliveries", "max_attempt"
    )


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct message: whether the payload is malformed, and its event_type."""
    distinct = dedupe_messages(messages(spark, tables_dir))
    return parse_payloads(distinct).select("message_id", "is_malformed", "event_type")


def route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-malformed messages per route: order, inventory, user_activity, dropped."""
    return route_counts(classified(spark, tables_dir))


def reject_invalid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects table: every message the loader cannot turn into records, with its reason."""
    path = work_dir(spark, "rejects")
    rejects(classified(spark, tables_dir)).write.parquet(path)
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types that producers send per event type, with the messages that have them
    and whether the event contract knows them."""
    distinct = dedupe_messages(messages(spark, tables_dir)).select("message_id", "data")
    return payload_drift(parse_payloads(distinct), work_dir(spark, "payload-values"))


def count_message_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per outcome: accepted by kind, rejected by reason, or dropped."""
    return outcome_counts(classified(spark, tables_dir))


def reject_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, rejected and dropped distinct messages per UTC publish hour."""
    c = classified(spark, tables_dir)
    hourly = c.groupBy(F.date_trunc("hour", "publish_time").alias("hour_start")).agg(
        F.count_if(F.col("outcome").startswith("accepted_")).alias("accepted"),
        F.count_if(F.col("outcome").startswith("rejected_")).alias("rejected"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
    )
    total = F.col("accepted") + F.col("rejected") + F.col("dropped")
    return hourly.select(
        "hour_start",
        "accepted",
        "rejected",
        "dropped",
        (F.col("rejected") / total).cast("double").alias("reject_share"),
    )


def stamp_lineage(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Lineage of every accepted message at the given load time."""
    return stamped(spark, tables_dir, load_time).select(
        "message_id", F.col("route").alias("event_type"), "source_file", "batch_id", "load_timestamp"
    )


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated ids of every item, shipping address and user activity record."""
    return rec.assign_surrogate_keys(stamped(spark, tables_dir))


def extract_orders(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return rec.extract_orders(stamped(spark, tables_dir, load_time))


def extract_items(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return rec.extract_items(stamped(spark, tables_dir, load_time))


def extract_shipping_addresses(
    spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    return rec.extract_shipping_addresses(stamped(spark, tables_dir, load_time))


def extract_inventory(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    return rec.extract_inventory(stamped(spark, tables_dir, load_time))


def extract_user_activity(
    spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    return rec.extract_user_activity(stamped(spark, tables_dir, load_time))


def normalize_events(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """All records of all accepted messages as one tagged stream."""
    return rec.normalize_events(stamped(spark, tables_dir, load_time))


def filter_records(
    spark: SparkSession, tables_dir: str, tag: str = "item", load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Normalized records of one kind tag."""
    return rec.filter_records(normalize_events(spark, tables_dir, load_time), tag)


def records_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items and records yielded per accepted message."""
    return rec.records_per_message(stamped(spark, tables_dir))


def units_revenue_by_country_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and item revenue per shipping country and order status, from raw order messages.

    Each item is attributed to its own message's country and status as sent. The items and
    the address come from the same message, so no join is needed: the items are exploded
    next to their header fields and aggregated with a map-side partial sum. A price, or a
    group's revenue, beyond the decimal range makes that group's revenue null.
    """
    orders = stamped(spark, tables_dir)
    items = rec.extract_items(
        orders.withColumns(
            {
                "_country": F.expr("try_variant_get(ev, '$.shipping_address.country', 'string')"),
                "_status": F.expr("try_variant_get(ev, '$.status', 'string')"),
            }
        ),
        keep=["_country", "_status"],
    )
    price = F.col("price").try_cast("decimal(20,2)")
    complete = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    fits = F.count_if(complete & price.isNull()) == 0
    return items.groupBy(F.col("_country").alias("country"), F.col("_status").alias("status")).agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.when(fits, F.try_sum(F.when(complete, F.try_multiply(price, F.col("quantity").cast("decimal(18,0)")))).try_cast("decimal(18,2)"))
        .alias("revenue"),
    )


def rejects_by_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected distinct messages per UTC publish day and reason, with the smallest rejected
    message_id as a sample to look at."""
    c = classified(spark, tables_dir).filter(F.col("reason").isNotNull())
    return c.groupBy(F.to_date("publish_time").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("message_id").alias("sample_message_id")
    )
