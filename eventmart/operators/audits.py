"""Constraint audits over the loaded history tables. They report and never fix.

The documented rules: each table's first column is its primary key; status, reason,
activity_type and platform have fixed domains; id columns hold lower-case UUID text; a stock
movement changes quantity by -100 to 100; items and addresses belong to a header loaded from
the same message (same order_id and batch_id).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.ids import UUID_PATTERN
from eventmart.schemas import ENUM_DOMAINS, PRIMARY_KEYS, QUANTITY_CHANGE_RANGE, RECORD_KINDS, UUID_COLUMNS

Tables = dict[str, DataFrame]

# Id columns checked for UUID form by the constraint report, per table.
REPORT_UUID_COLUMNS = {
    "order": ["order_id", "customer_id"],
    "item": ["item_id", "product_id", "order_id"],
    "shipping_address": ["shipping_address_id", "order_id"],
    "inventory": ["inventory_id", "product_id", "warehouse_id"],
    "user_activity": ["user_activity_id", "user_id", "session_id"],
}


def history_name(kind: str) -> str:
    return f"loaded_{kind}"


def is_uuid_text(c: Column) -> Column:
    """36 characters of lower-case hex in groups 8-4-4-4-12."""
    return (F.length(c) == 36) & c.rlike(UUID_PATTERN)


def _enum_bad(kind: str) -> Column | None:
    checks = [
        ~F.coalesce(F.col(column).isin(domain), F.lit(False))
        for (table, column), domain in ENUM_DOMAINS.items()
        if table == kind
    ]
    return reduce(lambda a, b: a | b, checks) if checks else None


def audit_constraints(tables: Tables) -> DataFrame:
    """Violations per (table_name, rule): pk_duplicate, enum, uuid and range.

    Every row is counted, repeats included. A rule that does not apply to a table is absent.
    Each table is read once: rows are grouped by primary key with the row-level rule counts
    summed per key (map-side), then the key groups are summed into the report.
    """
    parts = []
    for kind in RECORD_KINDS:
        df = tables[kind]
        name = history_name(kind)
        pk = PRIMARY_KEYS[kind]
        rules = {}
        enum_bad = _enum_bad(kind)
        if enum_bad is not None:
            rules["enum"] = enum_bad
        rules["uuid"] = reduce(
            lambda a, b: a | b,
            [F.col(c).isNotNull() & ~is_uuid_text(F.col(c)) for c in REPORT_UUID_COLUMNS[kind]],
        )
        if kind == "inventory":
            low, high = QUANTITY_CHANGE_RANGE
            rules["range"] = F.col("quantity_change").isNotNull() & ~F.col("quantity_change").between(low, high)
        per_key = df.groupBy(pk).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(rule) for rule, cond in rules.items()]
        )
        totals = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(pk).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias(
                "pk_duplicate"
            ),
            *[F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in rules],
        )
        names = ["pk_duplicate", *rules]
        stack = ", ".join(f"'{rule}', `{rule}`" for rule in names)
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.expr(f"stack({len(names)}, {stack}) as (rule, violations)"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "rule", F.col("violations").cast("bigint"))


def audit_primary_keys(tables: Tables) -> DataFrame:
    """Primary-key values that are null or repeat, with rows and distinct full rows."""
    parts = []
    for kind in RECORD_KINDS:
        df = tables[kind]
        pk = PRIMARY_KEYS[kind]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = distinct_rows.groupBy(pk).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.filter(F.col(pk).isNull() | (F.col("rows") > 1)).select(
                F.lit(history_name(kind)).alias("table_name"),
                F.col(pk).cast("string").alias("key_value"),
                F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def audit_enum_domains(tables: Tables) -> DataFrame:
    """Every value of each enum column with its row count and whether the domain allows it."""
    parts = []
    for (kind, column), domain in ENUM_DOMAINS.items():
        counts = tables[kind].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            counts.select(
                F.lit(f"{history_name(kind)}.{column}").alias("column_name"),
                "value",
                "rows",
                F.coalesce(F.col("value").isin(domain), F.lit(False)).alias("allowed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def audit_uuid_format(tables: Tables) -> DataFrame:
    """Non-null id values that are not lower-case UUID text, with their row counts."""
    parts = []
    for kind, columns in UUID_COLUMNS.items():
        for column in columns:
            values = tables[kind].select(F.col(column).alias("value"))
            bad = values.filter(F.col("value").isNotNull() & ~is_uuid_text(F.col("value")))
            parts.append(
                bad.groupBy("value")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(f"{history_name(kind)}.{column}").alias("column_name"), "value", "rows")
            )
    return reduce(DataFrame.unionByName, parts)


def audit_quantity_range(inventory: DataFrame) -> DataFrame:
    """Stock movements outside -100..100; exact repeated rows appear once."""
    low, high = QUANTITY_CHANGE_RANGE
    out = inventory.filter(F.col("quantity_change").isNotNull() & ~F.col("quantity_change").between(low, high))
    return out.distinct().select("inventory_id", "batch_id", "quantity_change")


def audit_orphan_rows(tables: Tables) -> DataFrame:
    """Item and address rows with no header of the same order_id and batch_id."""
    headers = tables["order"].select("order_id", "batch_id").filter(F.col("order_id").isNotNull()).distinct()
    parts = []
    for kind, id_col in (("item", "item_id"), ("shipping_address", "shipping_address_id")):
        children = tables[kind].select(F.col(id_col).alias("child_id"), "order_id", "batch_id")
        orphans = children.join(headers, ["order_id", "batch_id"], "left_anti")
        parts.append(orphans.select(F.lit(kind).alias("child_table"), "child_id", "order_id", "batch_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def audit_order_totals(tables: Tables) -> DataFrame:
    """Stated total against the sum of the header's items, matched on (order_id, batch_id)."""
    headers = tables["order"].distinct().filter(F.col("batch_id").isNotNull())
    items = tables["item"].distinct()
    per_header = items.groupBy("order_id", "batch_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("line_total"),
        F.count_if(F.col("quantity").isNull() | F.col("price").isNull()).alias("incomplete"),
    )
    joined = headers.join(per_header, ["order_id", "batch_id"], "left")
    computed = (
        F.when(F.col("incomplete") > 0, F.lit(None).cast("double"))
        .when(F.col("line_total").isNull(), F.lit(0.0))
        .otherwise(F.round("line_total", 2))
    )
    return joined.select(
        "batch_id",
        "order_id",
        F.col("total_amount").alias("stated"),
        computed.alias("computed"),
    ).withColumn("difference", F.col("stated") - F.col("computed"))


def audit_duplicate_loads(tables: Tables) -> DataFrame:
    """Total rows, distinct full rows and extra copies per table."""
    parts = []
    for kind in RECORD_KINDS:
        df = tables[kind]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            distinct.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(history_name(kind)).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(tables: Tables) -> DataFrame:
    """Rows and largest lag per (table, lag band) from event time to load time."""
    parts = []
    for kind in ("inventory", "user_activity"):
        df = tables[kind].distinct()
        lag_micros = F.unix_micros("load_timestamp") - F.unix_micros("timestamp")
        band = (
            F.when(F.col("lag").isNull(), "unknown")
            .when(F.col("lag") < 0, "future")
            .when(F.col("lag") < 60_000_000, "under_1m")
            .when(F.col("lag") < 3_600_000_000, "1m_to_1h")
            .when(F.col("lag") < 86_400_000_000, "1h_to_1d")
            .otherwise("over_1d")
        )
        banded = df.select(lag_micros.alias("lag")).withColumn("band", band)
        parts.append(
            banded.groupBy("band").agg(
                F.count(F.lit(1)).alias("rows"),
                F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
            ).select(F.lit(history_name(kind)).alias("table_name"), "band", "rows", "max_lag_seconds")
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) stating what each audit returns, over the history tables
# registered as views under their stored names. Used by the tests to check the jobs.
_UUID_OK = "(length({c}) = 36 AND regexp_full_match({c}, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}'))"


def _uuid_bad_sql(columns: list[str]) -> str:
    return " OR ".join(f"({c} IS NOT NULL AND NOT {_UUID_OK.format(c=c)})" for c in columns)


AUDIT_CONSTRAINTS_SQL = " UNION ALL ".join(
    [
        f"SELECT 'loaded_{k}' AS table_name, 'pk_duplicate' AS rule, "
        f"coalesce(sum(CASE WHEN key IS NULL OR n > 1 THEN n END), 0)::BIGINT AS violations "
        f"FROM (SELECT {pk} AS key, count(*) AS n FROM loaded_{k} GROUP BY 1)"
        for k, pk in [
            ("order", "order_id"),
            ("item", "item_id"),
            ("shipping_address", "shipping_address_id"),
            ("inventory", "inventory_id"),
            ("user_activity", "user_activity_id"),
        ]
    ]
    + [
        "SELECT 'loaded_order', 'enum', count(*) FILTER (WHERE status IS NULL OR status NOT IN "
        "('pending', 'processing', 'shipped', 'delivered')) FROM loaded_order",
        "SELECT 'loaded_inventory', 'enum', count(*) FILTER (WHERE reason IS NULL OR reason NOT IN "
        "('restock', 'sale', 'return', 'damage')) FROM loaded_inventory",
        "SELECT 'loaded_user_activity', 'enum', count(*) FILTER (WHERE activity_type IS NULL OR activity_type NOT IN "
        "('login', 'logout', 'view_product', 'add_to_cart', 'remove_from_cart') OR platform IS NULL OR platform NOT IN "
        "('web', 'mobile', 'tablet')) FROM loaded_user_activity",
        "SELECT 'loaded_inventory', 'range', count(*) FILTER (WHERE quantity_change < -100 OR quantity_change > 100) "
        "FROM loaded_inventory",
    ]
    + [
        f"SELECT 'loaded_{k}', 'uuid', count(*) FILTER (WHERE {_uuid_bad_sql(cols)}) FROM loaded_{k}"
        for k, cols in [
            ("order", ["order_id", "customer_id"]),
            ("item", ["item_id", "product_id", "order_id"]),
            ("shipping_address", ["shipping_address_id", "order_id"]),
            ("inventory", ["inventory_id", "product_id", "warehouse_id"]),
            ("user_activity", ["user_activity_id", "user_id", "session_id"]),
        ]
    ]
)

AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT 'loaded_{k}' AS table_name, {pk} AS key_value, sum(copies)::BIGINT AS rows, "
    f"count(*)::BIGINT AS distinct_rows FROM (SELECT *, count(*) AS copies FROM loaded_{k} GROUP BY ALL) "
    f"GROUP BY {pk} HAVING {pk} IS NULL OR sum(copies) > 1"
    for k, pk in [
        ("order", "order_id"),
        ("item", "item_id"),
        ("shipping_address", "shipping_address_id"),
        ("inventory", "inventory_id"),
        ("user_activity", "user_activity_id"),
    ]
)

AUDIT_ENUM_DOMAINS_SQL = """
SELECT 'loaded_order.status' AS column_name, status AS value, count(*) AS rows,
       coalesce(status IN ('pending', 'processing', 'shipped', 'delivered'), false) AS allowed
FROM loaded_order GROUP BY status
UNION ALL
SELECT 'loaded_inventory.reason', reason, count(*),
       coalesce(reason IN ('restock', 'sale', 'return', 'damage'), false)
FROM loaded_inventory GROUP BY reason
UNION ALL
SELECT 'loaded_user_activity.activity_type', activity_type, count(*),
       coalesce(activity_type IN ('login', 'logout', 'view_product', 'add_to_cart', 'remove_from_cart'), false)
FROM loaded_user_activity GROUP BY activity_type
UNION ALL
SELECT 'loaded_user_activity.platform', platform, count(*),
       coalesce(platform IN ('web', 'mobile', 'tablet'), false)
FROM loaded_user_activity GROUP BY platform
"""

AUDIT_UUID_FORMAT_SQL = " UNION ALL ".join(
    f"SELECT 'loaded_{k}.{c}' AS column_name, {c} AS value, count(*) AS rows FROM loaded_{k} "
    f"WHERE {c} IS NOT NULL AND NOT {_UUID_OK.format(c=c)} GROUP BY {c}"
    for k, c in [
        ("order", "order_id"),
        ("order", "customer_id"),
        ("item", "order_id"),
        ("item", "product_id"),
        ("inventory", "inventory_id"),
        ("inventory", "product_id"),
        ("inventory", "warehouse_id"),
        ("user_activity", "user_id"),
        ("user_activity", "session_id"),
    ]
)

AUDIT_QUANTITY_RANGE_SQL = """
SELECT inventory_id, batch_id, quantity_change
FROM (SELECT DISTINCT * FROM loaded_inventory)
WHERE quantity_change < -100 OR quantity_change > 100
"""

AUDIT_ORPHAN_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'item' AS child_table, item_id AS child_id, order_id, batch_id FROM loaded_item i
  WHERE NOT EXISTS (SELECT 1 FROM loaded_order o WHERE o.order_id = i.order_id AND o.batch_id = i.batch_id)
  UNION ALL
  SELECT 'shipping_address', shipping_address_id, order_id, batch_id FROM loaded_shipping_address a
  WHERE NOT EXISTS (SELECT 1 FROM loaded_order o WHERE o.order_id = a.order_id AND o.batch_id = a.batch_id)
)
"""

AUDIT_ORDER_TOTALS_SQL = """
WITH h AS (SELECT DISTINCT * FROM loaded_order WHERE batch_id IS NOT NULL),
     i AS (SELECT DISTINCT * FROM loaded_item),
     t AS (SELECT order_id, batch_id, sum(quantity * price) AS line_total,
                  count(*) FILTER (WHERE quantity IS NULL OR price IS NULL) AS incomplete
           FROM i GROUP BY order_id, batch_id)
SELECT h.batch_id, h.order_id, h.total_amount AS stated,
       CASE WHEN t.incomplete > 0 THEN NULL WHEN t.line_total IS NULL THEN 0.0
            ELSE round(t.line_total, 2) END AS computed,
       h.total_amount - (CASE WHEN t.incomplete > 0 THEN NULL WHEN t.line_total IS NULL THEN 0.0
            ELSE round(t.line_total, 2) END) AS difference
FROM h LEFT JOIN t ON h.order_id = t.order_id AND h.batch_id = t.batch_id
"""

AUDIT_DUPLICATE_LOADS_SQL = " UNION ALL ".join(
    f"SELECT 'loaded_{k}' AS table_name, (SELECT count(*) FROM loaded_{k}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_{k})) AS distinct_rows, "
    f"(SELECT count(*) FROM loaded_{k}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loaded_{k})) AS extra_copies"
    for k in RECORD_KINDS
)

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT 'loaded_{k}' AS table_name, band, count(*) AS rows,
       floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM (SELECT epoch_us(load_timestamp) - epoch_us("timestamp") AS lag,
             CASE WHEN "timestamp" IS NULL THEN 'unknown'
                  WHEN epoch_us(load_timestamp) - epoch_us("timestamp") < 0 THEN 'future'
                  WHEN epoch_us(load_timestamp) - epoch_us("timestamp") < 60000000 THEN 'under_1m'
                  WHEN epoch_us(load_timestamp) - epoch_us("timestamp") < 3600000000 THEN '1m_to_1h'
                  WHEN epoch_us(load_timestamp) - epoch_us("timestamp") < 86400000000 THEN '1h_to_1d'
                  ELSE 'over_1d' END AS band
      FROM (SELECT DISTINCT * FROM loaded_{k}))
GROUP BY band"""
    for k in ("inventory", "user_activity")
)
