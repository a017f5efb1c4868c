"""Publishing history tables in which the documented constraints hold.

Every distinct row of the history gets one outcome, the first that applies:

* ``superseded``: a header that isn't its order's newest, the items and addresses of such a header, or
  a stock movement whose inventory_id was loaded before;
* ``broken``: no primary key, an id that is no lower-case UUID, a value outside its enum or range;
* ``orphan``: an item or address whose header is missing or broken;
* ``clean``: the rest.

Of rows that are identical, one goes on; the others are counted as ``copy`` and not written.

    <root>/<kind>/outcome=<outcome>/part-*.parquet
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventmart.functions.tables import label_table
from eventmart.operators.audits import REPORT_UUID_COLUMNS, Tables, history_name, is_uuid_text
from eventmart.schemas import ENUM_DOMAINS, PRIMARY_KEYS, QUANTITY_CHANGE_RANGE, RECORD_KINDS, table_schema

OUTCOMES = ["copy", "superseded", "broken", "orphan", "clean"]


def _is_broken(kind: str) -> Column:
    rules = [F.col(PRIMARY_KEYS[kind]).isNull()]
    rules += [F.col(c).isNotNull() & ~is_uuid_text(F.col(c)) for c in REPORT_UUID_COLUMNS[kind]]
    rules += [~F.coalesce(F.col(c).isin(domain), F.lit(False)) for (table, c), domain in ENUM_DOMAINS.items() if table == kind]
    if kind == "inventory":
        rules.append(~F.col("quantity_change").between(*QUANTITY_CHANGE_RANGE))
    return reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for rule in rules])


def _chosen(rows: DataFrame, key: str, newest: bool) -> DataFrame:
    """Flag, as `chosen`, each key's newest or first loaded row. The choice is an aggregate joined
    back, so that a key with very many rows needs no task of its own. Rows without a key aren't chosen."""
    rank = F.struct("load_timestamp", "batch_id", *[c for c in rows.columns if c not in ("load_timestamp", "batch_id")])
    pick = F.max(rank) if newest else F.min(rank)
    best = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("best"))
    return rows.join(best, key, "left").withColumn("chosen", rank.eqNullSafe(F.col("best"))).drop("best")


def judge_rows(kind: str, rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The distinct rows of a history table with their outcome. Items and addresses need the outcomes
    of the headers: columns order_id, batch_id, outcome."""
    rows, broken = rows.distinct(), _is_broken(kind)
    if kind in ("order", "inventory"):
        key = PRIMARY_KEYS[kind]
        chosen = _chosen(rows, key, newest=kind == "order")
        outcome = F.when(F.col(key).isNotNull() & ~F.col("chosen"), "superseded").when(broken, "broken").otherwise("clean")
    elif headers is not None:
        # Should a message ever have two headers, the smallest outcome is that of the one that counts.
        state = headers.filter(F.col("order_id").isNotNull()).groupBy("order_id", "batch_id").agg(F.min("outcome").alias("header"))
        chosen = rows.join(state, ["order_id", "batch_id"], "left")
        outcome = (
            F.when(F.col("header") == "superseded", "superseded")
            .when(broken, "broken")
            .when(F.coalesce(F.col("header"), F.lit("missing")) != "clean", "orphan")
            .otherwise("clean")
        )
    else:
        chosen, outcome = rows, F.when(broken, "broken").otherwise("clean")
    return chosen.select(*rows.columns, outcome.alias("outcome"))


def read_judged(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """All published and set-aside rows of a table, with their outcome."""
    schema = StructType([*table_schema(kind).fields, StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(os.path.join(root, kind))


def read_clean(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """A published table; only its own files are read."""
    return read_judged(spark, root, kind).filter(F.col("outcome") == "clean").drop("outcome")


def publish_clean_tables(tables: Tables, root: str) -> DataFrame:
    """Write the history tables to the new folder `root`, clean rows and others apart; rows per table and outcome.

    `root` must not hold a publication yet, so readers of an earlier one are never disturbed. They
    move on to the new folder when this returns.
    """
    spark = tables["order"].sparkSession
    parts = []
    for kind in RECORD_KINDS:
        needs_headers = kind in ("item", "shipping_address")
        headers = read_judged(spark, root, "order").select("order_id", "batch_id", "outcome") if needs_headers else None
        judged = judge_rows(kind, tables[kind].select(*table_schema(kind).names), headers)
        judged.hint("rebalance", "outcome").write.partitionBy("outcome").parquet(os.path.join(root, kind))
        written = read_judged(spark, root, kind).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
        total = tables[kind].agg(F.count(F.lit(1)).alias("rows"))
        kept = written.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("kept"))
        copies = total.select((F.col("rows") - kept.scalar()).alias("rows")).select(F.lit("copy").alias("outcome"), "rows")
        zeros = label_table(spark, "outcome", OUTCOMES).withColumn("rows", F.lit(0).cast("bigint"))
        counts = written.unionByName(copies).unionByName(zeros).groupBy("outcome").agg(F.sum("rows").alias("rows"))
        parts.append(counts.select(F.lit(history_name(kind)).alias("table_name"), "outcome", "rows"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect): each table's rows judged with windows instead of joined aggregates.
_UUID = "'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$'"
PUBLISH_CLEAN_TABLES_SQL = f"""
WITH o AS (
  SELECT DISTINCT * FROM loaded_order
), oj AS (
  SELECT order_id, batch_id, CASE
    WHEN order_id IS NOT NULL AND row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC) > 1
      THEN 'superseded'
    WHEN order_id IS NULL OR NOT regexp_matches(order_id, {_UUID}) OR NOT regexp_matches(coalesce(customer_id, order_id), {_UUID})
      OR status IS NULL OR status NOT IN ('pending', 'processing', 'shipped', 'delivered') THEN 'broken'
    ELSE 'clean' END AS outcome FROM o
), ij AS (
  SELECT CASE WHEN h.outcome = 'superseded' THEN 'superseded'
    WHEN NOT regexp_matches(i.item_id, {_UUID}) OR NOT regexp_matches(coalesce(i.product_id, i.item_id), {_UUID})
      OR NOT regexp_matches(coalesce(i.order_id, i.item_id), {_UUID}) THEN 'broken'
    WHEN h.outcome IS NULL OR h.outcome = 'broken' THEN 'orphan' ELSE 'clean' END AS outcome
  FROM (SELECT DISTINCT * FROM loaded_item) i LEFT JOIN oj h ON h.order_id = i.order_id AND h.batch_id = i.batch_id
), aj AS (
  SELECT CASE WHEN h.outcome = 'superseded' THEN 'superseded'
    WHEN NOT regexp_matches(a.shipping_address_id, {_UUID})
      OR NOT regexp_matches(coalesce(a.order_id, a.shipping_address_id), {_UUID}) THEN 'broken'
    WHEN h.outcome IS NULL OR h.outcome = 'broken' THEN 'orphan' ELSE 'clean' END AS outcome
  FROM (SELECT DISTINCT * FROM loaded_shipping_address) a
  LEFT JOIN oj h ON h.order_id = a.order_id AND h.batch_id = a.batch_id
), vj AS (
  SELECT CASE
    WHEN inventory_id IS NOT NULL AND row_number() OVER (PARTITION BY inventory_id ORDER BY load_timestamp, batch_id) > 1
      THEN 'superseded'
    WHEN inventory_id IS NULL OR NOT regexp_matches(inventory_id, {_UUID})
      OR NOT regexp_matches(coalesce(product_id, inventory_id), {_UUID})
      OR NOT regexp_matches(coalesce(warehouse_id, inventory_id), {_UUID})
      OR reason IS NULL OR reason NOT IN ('restock', 'sale', 'return', 'damage')
      OR coalesce(quantity_change, 0) NOT BETWEEN -100 AND 100 THEN 'broken'
    ELSE 'clean' END AS outcome FROM (SELECT DISTINCT * FROM loaded_inventory)
), uj AS (
  SELECT CASE WHEN NOT regexp_matches(user_activity_id, {_UUID})
      OR NOT regexp_matches(coalesce(user_id, user_activity_id), {_UUID})
      OR NOT regexp_matches(coalesce(session_id, user_activity_id), {_UUID})
      OR activity_type IS NULL
      OR activity_type NOT IN ('login', 'logout', 'view_product', 'add_to_cart', 'remove_from_cart')
      OR platform IS NULL OR platform NOT IN ('web', 'mobile', 'tablet') THEN 'broken'
    ELSE 'clean' END AS outcome FROM (SELECT DISTINCT * FROM loaded_user_activity)
), judged AS (
  SELECT 'loaded_order' AS table_name, outcome FROM oj
  UNION ALL SELECT 'loaded_item', outcome FROM ij
  UNION ALL SELECT 'loaded_shipping_address', outcome FROM aj
  UNION ALL SELECT 'loaded_inventory', outcome FROM vj
  UNION ALL SELECT 'loaded_user_activity', outcome FROM uj
), totals AS (
  SELECT 'loaded_order' AS table_name, count(*) AS n FROM loaded_order
  UNION ALL SELECT 'loaded_item', count(*) FROM loaded_item
  UNION ALL SELECT 'loaded_shipping_address', count(*) FROM loaded_shipping_address
  UNION ALL SELECT 'loaded_inventory', count(*) FROM loaded_inventory
  UNION ALL SELECT 'loaded_user_activity', count(*) FROM loaded_user_activity
)
SELECT t.table_name, x.outcome, CASE WHEN x.outcome = 'copy'
    THEN t.n - (SELECT count(*) FROM judged j WHERE j.table_name = t.table_name)
    ELSE (SELECT count(*) FROM judged j WHERE j.table_name = t.table_name AND j.outcome = x.outcome) END AS rows
FROM totals t, (SELECT unnest(['copy', 'superseded', 'broken', 'orphan', 'clean']) AS outcome) x
"""
