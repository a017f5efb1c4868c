"""The registry: record tables, their column types and layout keys, event contracts and domains.

One registry drives table creation, typed writes, audits and the archive reader, so the
column order and types are stated once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE_FIELDS = [
    StructField("source_file", StringType()),
    StructField("batch_id", StringType()),
    StructField("load_timestamp", TimestampType()),
]


def _table(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields] + LINEAGE_FIELDS)


# Record kinds in the order an order message emits them, then the single-record kinds.
RECORD_KINDS = ["order", "item", "shipping_address", "inventory", "user_activity"]

TABLE_SCHEMAS: dict[str, StructType] = {
    "order": _table(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_date", DateType()),
        ("status", StringType()),
        ("total_amount", DoubleType()),
    ),
    "item": _table(
        ("item_id", StringType()),
        ("product_id", StringType()),
        ("product_name", StringType()),
        ("order_id", StringType()),
        ("quantity", LongType()),
        ("price", DoubleType()),
    ),
    "shipping_address": _table(
        ("shipping_address_id", StringType()),
        ("order_id", StringType()),
        ("street", StringType()),
        ("city", StringType()),
        ("country", StringType()),
    ),
    "inventory": _table(
        ("inventory_id", StringType()),
        ("product_id", StringType()),
        ("warehouse_id", StringType()),
        ("quantity_change", LongType()),
        ("reason", StringType()),
        ("timestamp", TimestampType()),
    ),
    "user_activity": _table(
        ("user_activity_id", StringType()),
        ("user_id", StringType()),
        ("activity_type", StringType()),
        ("ip_address", StringType()),
        ("user_agent", StringType()),
        ("timestamp", TimestampType()),
        ("session_id", StringType()),
        ("platform", StringType()),
    ),
}

BRIDGE_SCHEMA = StructType(
    [
        StructField("user_customer_bridge_id", StringType()),
        StructField("user_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("first_linked_at", TimestampType()),
    ]
)

# Stored history tables carry the record table schema under these names.
HISTORY_TABLES = {kind: f"loaded_{kind}" for kind in RECORD_KINDS}

# The first column of each record table is its documented primary key.
PRIMARY_KEYS = {kind: schema.fields[0].name for kind, schema in TABLE_SCHEMAS.items()}

# Lookup keys each table is clustered by.
CLUSTER_KEYS = {
    "order": ["customer_id"],
    "item": ["order_id"],
    "shipping_address": ["order_id"],
    "inventory": ["product_id", "warehouse_id"],
    "user_activity": ["user_id", "session_id"],
    "user_customer_bridge": ["user_id", "customer_id"],
}

# Tables laid out by event day, and the column that gives the day.
DAY_PARTITION_COLUMNS = {"order": "order_date", "inventory": "timestamp", "user_activity": "timestamp"}

# Documented enum domains.
ENUM_DOMAINS = {
    ("order", "status"): ["pending", "processing", "shipped", "delivered"],
    ("inventory", "reason"): ["restock", "sale", "return", "damage"],
    ("user_activity", "activity_type"): ["login", "logout", "view_product", "add_to_cart", "remove_from_cart"],
    ("user_activity", "platform"): ["web", "mobile", "tablet"],
}

# Documented range of a stock movement.
QUANTITY_CHANGE_RANGE = (-100, 100)

# Columns holding UUID text, per table.
UUID_COLUMNS = {
    "order": ["order_id", "customer_id"],
    "item": ["order_id", "product_id"],
    "inventory": ["inventory_id", "product_id", "warehouse_id"],
    "user_activity": ["user_id", "session_id"],
}

# The raw message as read from the topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("publish_time", TimestampType()),
        StructField("ordering_key", StringType()),
        StructField("delivery_attempt", IntegerType()),
        StructField("data", BinaryType()),
    ]
)

# Event kinds the loader accepts, matched exactly and case-sensitively.
EVENT_TYPES = ["order", "inventory", "user_activity"]

# Keys each event object must carry; a present key may hold null.
REQUIRED_KEYS = {
    "order": ["order_id", "customer_id", "order_date", "status", "total_amount", "items", "shipping_address"],
    "item": ["product_id", "product_name", "quantity", "price"],
    "shipping_address": ["street", "city", "country"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "quantity_change", "reason", "timestamp"],
    "user_activity": ["user_id", "activity_type", "ip_address", "user_agent", "timestamp", "metadata"],
    "metadata": ["session_id", "platform"],
}

# Keys without which no record can be built. A retry of rejected messages asks for these only.
STRUCTURAL_KEYS = {
    "order": ["items", "shipping_address"],
    "item": [],
    "shipping_address": [],
    "inventory": [],
    "user_activity": ["metadata"],
    "metadata": [],
}

# Reasons a message is set aside, in the order they are tested.
REJECT_REASONS = ["malformed", "missing_key", "bad_shape", "bad_type"]

REJECT_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("reason", StringType()),
        StructField("data", BinaryType()),
    ]
)


def table_schema(kind: str) -> StructType:
    """Schema of a record table; an unknown name is an error."""
    try:
        return TABLE_SCHEMAS[kind]
    except KeyError:
        raise ValueError(f"Unknown table: {kind}") from None


def table_columns(kind: str) -> list[str]:
    return [f.name for f in table_schema(kind).fields]
