"""Turning accepted messages into typed records with lineage.

An order message yields its header, one item per element of ``items`` and its shipping
address; an inventory or user_activity message yields one record. Every record of a message
shares the message's lineage: ``source_file``, ``batch_id`` and ``load_timestamp``.

Generated ids (``batch_id`` and the item, address and activity ids) are hashes of the record
kind, the message_id and the position, so processing the same message again gives the same
ids, while identical payloads under two message_ids or identical items in one order differ.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.ids import uuid_from_parts
from eventmart.functions.lineage import source_file_label
from eventmart.functions.times import parse_event_date, parse_instant
from eventmart.schemas import EVENT_TYPES, TABLE_SCHEMAS, table_columns

LoadTime = dt.datetime | Column

# Timestamps inside record JSON: microseconds and a UTC offset.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"}


def load_time_column(load_time: LoadTime) -> Column:
    """The load instant as a timestamp column; a naive datetime is taken as UTC."""
    if isinstance(load_time, Column):
        return load_time
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    return F.lit(load_time).cast("timestamp")


def batch_id_for(message_id: Column | str) -> Column:
    return uuid_from_parts(F.lit("batch"), message_id)


def record_id_for(kind: str, message_id: Column | str, position: Column | int = 0) -> Column:
    pos = position if isinstance(position, Column) else F.lit(position)
    return uuid_from_parts(F.lit(kind), message_id, pos)


def stamp_lineage(messages: DataFrame, load_time: LoadTime) -> DataFrame:
    """Add source_file, batch_id and load_timestamp to each accepted message.

    A ``load_timestamp`` column already on the messages (set on a stream before its
    micro-batches are handled) is kept; otherwise ``load_time`` supplies it.
    """
    if "load_timestamp" not in messages.columns:
        messages = messages.withColumn("load_timestamp", load_time_column(load_time))
    return messages.withColumns(
        {
            "source_file": source_file_label(F.col("route"), F.col("load_timestamp")),
            "batch_id": batch_id_for("message_id"),
        }
    )


def _get(obj: Column, key: str, dtype: str) -> Column:
    return F.try_variant_get(obj, f"$.{key}", dtype)


def _lineage() -> list[Column]:
    return [F.col("source_file"), F.col("batch_id"), F.col("load_timestamp")]


def _items(ev: Column) -> Column:
    return F.try_variant_get(ev, "$.items", "array<variant>")


# Table columns of each record kind, computed from the parsed event (and for items from one
# array element and its position). Shared by the per-kind extracts and the one-pass fan-out.


def order_fields(ev: Column) -> list[Column]:
    return [
        _get(ev, "order_id", "string").alias("order_id"),
        _get(ev, "customer_id", "string").alias("customer_id"),
        parse_event_date(_get(ev, "order_date", "string")).alias("order_date"),
        _get(ev, "status", "string").alias("status"),
        _get(ev, "total_amount", "double").alias("total_amount"),
    ]


def item_fields(order_id: Column, e: Column, message_id: Column, position: Column) -> list[Column]:
    return [
        record_id_for("item", message_id, position).alias("item_id"),
        _get(e, "product_id", "string").alias("product_id"),
        _get(e, "product_name", "string").alias("product_name"),
        order_id.alias("order_id"),
        _get(e, "quantity", "bigint").alias("quantity"),
        _get(e, "price", "double").alias("price"),
    ]


def address_fields(ev: Column, message_id: Column) -> list[Column]:
    return [
        record_id_for("shipping_address", message_id).alias("shipping_address_id"),
        _get(ev, "order_id", "string").alias("order_id"),
        _get(ev, "shipping_address.street", "string").alias("street"),
        _get(ev, "shipping_address.city", "string").alias("city"),
        _get(ev, "shipping_address.country", "string").alias("country"),
    ]


def inventory_fields(ev: Column) -> list[Column]:
    return [
        _get(ev, "inventory_id", "string").alias("inventory_id"),
        _get(ev, "product_id", "string").alias("product_id"),
        _get(ev, "warehouse_id", "string").alias("warehouse_id"),
        _get(ev, "quantity_change", "bigint").alias("quantity_change"),
        _get(ev, "reason", "string").alias("reason"),
        parse_instant(_get(ev, "timestamp", "string")).alias("timestamp"),
    ]


def activity_fields(ev: Column, message_id: Column) -> list[Column]:
    return [
        record_id_for("user_activity", message_id).alias("user_activity_id"),
        _get(ev, "user_id", "string").alias("user_id"),
        _get(ev, "activity_type", "string").alias("activity_type"),
        _get(ev, "ip_address", "string").alias("ip_address"),
        _get(ev, "user_agent", "string").alias("user_agent"),
        parse_instant(_get(ev, "timestamp", "string")).alias("timestamp"),
        _get(ev, "metadata.session_id", "string").alias("session_id"),
        _get(ev, "metadata.platform", "string").alias("platform"),
    ]


def extract_orders(stamped: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """One order header per accepted order message; total_amount is copied, not recomputed."""
    orders = stamped.filter(F.col("route") == "order")
    return orders.select("message_id", *order_fields(F.col("ev")), *_lineage(), *keep)


def extract_items(stamped: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """One row per element of an order's items array, keyed by its 0-based position.

    An empty array yields nothing; identical elements stay separate rows with distinct ids.
    """
    orders = stamped.filter(F.col("route") == "order")
    order_id = _get(F.col("ev"), "order_id", "string").alias("_order_id")
    exploded = orders.select(
        "message_id", order_id, F.posexplode(_items(F.col("ev"))).alias("position", "e"), *_lineage(), *keep
    )
    fields = item_fields(F.col("_order_id"), F.col("e"), F.col("message_id"), F.col("position"))
    return exploded.select(
        "message_id", F.col("position").cast("int").alias("position"), *fields, *_lineage(), *keep
    )


def extract_shipping_addresses(stamped: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """One address row per accepted order message, exactly as sent, never deduplicated."""
    orders = stamped.filter(F.col("route") == "order")
    return orders.select("message_id", *address_fields(F.col("ev"), F.col("message_id")), *_lineage(), *keep)


def extract_inventory(stamped: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """One signed stock movement per accepted inventory message, keeping its inventory_id."""
    inventory = stamped.filter(F.col("route") == "inventory")
    return inventory.select("message_id", *inventory_fields(F.col("ev")), *_lineage(), *keep)


def extract_user_activity(stamped: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """One activity per accepted user_activity message, with session_id and platform lifted
    out of metadata."""
    activity = stamped.filter(F.col("route") == "user_activity")
    return activity.select("message_id", *activity_fields(F.col("ev"), F.col("message_id")), *_lineage(), *keep)


EXTRACTORS = {
    "order": extract_orders,
    "item": extract_items,
    "shipping_address": extract_shipping_addresses,
    "inventory": extract_inventory,
    "user_activity": extract_user_activity,
}


def extract(stamped: DataFrame, kind: str, keep: list[str] | tuple = ()) -> DataFrame:
    """Records of one kind with message_id (and position for items) before the table columns."""
    if kind not in EXTRACTORS:
        raise ValueError(f"Unknown table: {kind}")
    return EXTRACTORS[kind](stamped, keep)


def table_rows(records: DataFrame, kind: str, added: list[str] | tuple = ()) -> DataFrame:
    """Only the registered table columns, in table order, then the `added` ones."""
    return records.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[kind].fields], *added)


def optional_text(key: str) -> Column:
    """A plain value of the payload as text, by its dotted key: text as sent, the digits of an integer,
    null for anything else and for an absent key."""
    if not re.fullmatch(r"\w+(\.\w+)*", key):
        raise ValueError(f"Not a dotted key: {key}")
    kind = F.expr(f"schema_of_variant(variant_get(ev, '$.{key}'))")
    # Integers beyond 64 bits are held as decimals.
    plain = kind.isin("STRING", "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    return F.when(plain, _get(F.col("ev"), key, "string"))


def assign_surrogate_keys(stamped: DataFrame) -> DataFrame:
    """The generated id of every item, shipping address and user activity record."""
    def entry(kind: str, position: Column) -> Column:
        return F.struct(F.lit(kind).alias("record_type"), position.cast("int").alias("position"))

    # Each message is parsed and exploded once; kinds without generated ids yield nothing.
    items = F.transform(F.coalesce(_items(F.col("ev")), F.array().cast("array<variant>")), lambda _, i: entry("item", i))
    entries = F.when(F.col("route") == "order", F.concat(items, F.array(entry("shipping_address", F.lit(0))))).when(
        F.col("route") == "user_activity", F.array(entry("user_activity", F.lit(0)))
    )
    found = stamped.select("message_id", F.inline(entries))
    record_id = uuid_from_parts("record_type", "message_id", "position").alias("record_id")
    return found.select("record_type", "message_id", "position", record_id)


def record_structs(stamped: DataFrame, sorted_keys: bool = False) -> DataFrame:
    """Every record of every accepted message as (record_type, message_id, seq, batch_id,
    load_timestamp, record).

    Each message is exploded once: an order into its header, the elements of its items array
    and its address, any other message into its one record. The rows carry their own element
    and the finished header and address, never the whole payload, so the work grows with the
    number of items. ``record`` is the JSON object of the record's table columns, in table
    order or, with ``sorted_keys``, alphabetically.
    """
    ev, message_id = F.col("ev"), F.col("message_id")

    def body(kind: str, fields: list[Column]) -> Column:
        columns = fields + _lineage()
        if sorted_keys:
            by_name = dict(zip(table_columns(kind), columns))
            columns = [by_name[name] for name in sorted(by_name)]
        return F.to_json(F.struct(*columns), JSON_OPTIONS)

    is_order = F.col("route") == "order"
    first = (
        F.when(is_order, body("order", order_fields(ev)))
        .when(F.col("route") == "inventory", body("inventory", inventory_fields(ev)))
        .otherwise(body("user_activity", activity_fields(ev, message_id)))
    )
    edge = F.array(F.lit(None).cast("variant"))
    elements = F.when(is_order, F.concat(edge, F.coalesce(_items(ev), F.array().cast("array<variant>")), edge)).otherwise(edge)
    messages = stamped.select(
        "message_id",
        "route",
        *_lineage(),
        _get(ev, "order_id", "string").alias("_order_id"),
        first.alias("_first"),
        F.when(is_order, body("shipping_address", address_fields(ev, message_id))).alias("_last"),
        elements.alias("_elements"),
    ).withColumn("_end", F.size("_elements") - 1)
    kept = [c for c in messages.columns if c != "_elements"]
    rows = messages.select(*kept, F.posexplode("_elements").alias("seq", "_element"))
    item = body("item", item_fields(F.col("_order_id"), F.col("_element"), message_id, F.col("seq") - 1))
    is_first, is_last = F.col("seq") == 0, F.col("seq") == F.col("_end")
    return rows.select(
        F.when(is_first, F.col("route")).when(is_last, "shipping_address").otherwise("item").alias("record_type"),
        "message_id",
        "seq",
        "batch_id",
        "load_timestamp",
        F.when(is_first, F.col("_first")).when(is_last, F.col("_last")).otherwise(item).alias("record"),
    )


def normalize_events(stamped: DataFrame) -> DataFrame:
    """Every record of every accepted message as one tagged stream.

    ``seq`` is the record's place within its message: for an order the header is 0, items
    1..n in array order and the address n+1; other kinds 0. ``record`` is the JSON object of
    the record's table columns. An order with n items yields n + 2 rows.
    """
    return record_structs(stamped)


def filter_records(records: DataFrame, tag: str) -> DataFrame:
    """Normalized records whose record_type equals ``tag`` exactly; an unknown tag keeps none."""
    return records.filter(F.col("record_type") == F.lit(tag))


def records_per_message(stamped: DataFrame) -> DataFrame:
    """Fan-out per accepted message: its items and the records it yields (items + 2 for an
    order, 1 otherwise), computed from the records themselves."""
    records = normalize_events(stamped)
    kind = F.col("record_type")
    per_message = records.groupBy("message_id").agg(
        F.max(F.when(kind.isin(EVENT_TYPES), kind)).alias("event_type"),
        F.count_if(kind == "item").cast("int").alias("items"),
        F.count(F.lit(1)).cast("int").alias("records"),
    )
    return per_message.select("message_id", "event_type", "items", "records")
