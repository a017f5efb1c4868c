"""Answering deletion requests: remove customers' data from every file of a warehouse.

A row has the requested customers as owners. Only partitions that hold owned rows are written
again, without them; all other files stay as they are. Orders lead to the other rows and are
cleaned last, so a run that was stopped before can be repeated.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventmart.functions.tables import rows_table
from eventmart.operators import sinks
from eventmart.operators.merges import merged_dir
from eventmart.plans.common import history
from eventmart.plans.loads import import_history
from eventmart.schemas import DAY_PARTITION_COLUMNS, HISTORY_TABLES
from eventmart.session import prepare_session, work_dir

LINKS = "account_links"
LINK_TYPES = "user_id string, customer_id string, linked_at timestamp, link_source string"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def links_dir(root: str) -> str:
    return os.path.join(root, LINKS)


def import_links(spark: SparkSession, tables_dir: str, root: str, load_id: str = "history") -> None:
    """Bring the supplied user-to-customer pairs into a warehouse, rows unchanged."""
    links = history(spark, tables_dir, LINKS)
    sinks.overwrite_load(links.select(*(F.col(name).cast(kind) for name, kind in map(str.split, LINK_TYPES.split(", ")))), links_dir(root), load_id)


def read_links(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{LINK_TYPES}, load_id string").parquet(links_dir(root))


def plain_id(name: str) -> Column:
    return F.lower(F.trim(name))


class Owners:
    """Finds the requested customers that each row of a warehouse belongs to.

    Orders: those that name the customer, and those without customer of the same order_id. Items
    and addresses: those of the same message as such an order or, if their header never arrived,
    of the same order_id. Links: those that name the customer. Activity: of users who are linked
    to the customer and to nobody outside the request. Ids compare trimmed and in lower case.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        self.customers = customers.select(plain_id("customer_id").alias("owner")).filter("owner is not null").distinct()
        orders = sinks.read_target(spark, root, "order").select("order_id", "customer_id", "batch_id")
        named = orders.join(self.customers, plain_id("customer_id") == F.col("owner"))
        self.by_order = self._owners(named, F.col("order_id"))
        headers = named.select("batch_id", "owner").unionByName(
            orders.filter("customer_id is null").join(named.select("order_id", "owner").distinct(), "order_id").select("batch_id", "owner")
        )
        self.by_batch = self._owners(headers, F.col("batch_id"))
        self.batches = orders.select(F.col("batch_id").alias("key")).distinct().withColumn("known", F.lit(True))
        links = read_links(spark, root).select(plain_id("user_id").alias("user"), plain_id("customer_id").alias("customer"))
        asked = links.filter("customer is not null").join(self.customers, F.col("customer") == F.col("owner"), "left")
        alone = asked.groupBy("user").agg(F.collect_set("owner").alias("owners"), F.count_if(F.col("owner").isNull()).alias("others"))
        self.by_user = alone.filter("others = 0").select(F.col("user").alias("key"), "owners")
        self.by_customer = self._owners(self.customers, F.col("owner"))
        # What was asked for must still be found when the first tables are already clean.
        for name in ("customers", "by_order", "by_batch", "by_user", "by_customer"):
            place = work_dir(spark, name)
            getattr(self, name).write.parquet(place)
            setattr(self, name, spark.read.parquet(place))

    @staticmethod
    def _owners(rows: DataFrame, key: Column) -> DataFrame:
        return rows.filter(key.isNotNull()).groupBy(key.alias("key")).agg(F.collect_set("owner").alias("owners"))

    def _look_up(self, rows: DataFrame, key: Column, owners: DataFrame, into: str) -> DataFrame:
        found = owners.select(F.col("key").alias("_key"), F.col(owners.columns[1]).alias(into))
        return rows.join(found, key == F.col("_key"), "left").drop("_key")

    def of(self, rows: DataFrame, table: str) -> DataFrame:
        """The rows with their owners, null for rows that stay."""
        if table == "inventory":
            return rows.withColumn("owners", F.lit(None).cast("array<string>"))
        if table == "user_activity":
            return self._look_up(rows, plain_id("user_id"), self.by_user, "owners")
        if table == LINKS:
            return self._look_up(rows, plain_id("customer_id"), self.by_customer, "owners")
        by_order = self._look_up(rows, F.col("order_id"), self.by_order, "_by_order")
        if table == "order":
            named = self._look_up(by_order, plain_id("customer_id"), self.by_customer, "_named")
            owners = F.when(F.col("customer_id").isNull(), F.col("_by_order")).otherwise(F.col("_named"))
            return named.withColumn("owners", owners).drop("_by_order", "_named")
        both = self._look_up(self._look_up(by_order, F.col("batch_id"), self.by_batch, "_by_batch"), F.col("batch_id"), self.batches, "_known")
        owners = F.when(F.col("_known"), F.col("_by_batch")).otherwise(F.col("_by_order"))
        return both.withColumn("owners", owners).drop("_by_order", "_by_batch", "_known")


def folders_of(spark: SparkSession, root: str, table: str) -> list[tuple[str, DataFrame, list[str]]]:
    """All folders that hold files of a table, merged or not, with their rows and partition columns."""
    if table == LINKS:
        return [(links_dir(root), read_links(spark, root), ["load_id"])]
    days = ["event_date"] if table in DAY_PARTITION_COLUMNS else []
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sinks.record_schema(spark, root, table).fields)
    folders = []
    for place, parts, types in (
        (sinks.table_dir(root, table), ["load_id", *days], "load_id string"),
        (merged_dir(root, table), ["run", *days], "merged_load string, run string"),
    ):
        try:
            rows = spark.read.schema(f"{columns}, {types}{', event_date date' if days else ''}").parquet(place)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # nothing was ever merged
        folders.append((place, rows, parts))
    return folders


def rewrite_partitions(spark: SparkSession, owners: Owners, table: str, place: str, rows: DataFrame, parts: list[str]) -> None:
    """Write the partitions of a folder that hold owned rows again, without these rows."""
    marked = owners.of(rows, table)
    touched = marked.filter("owners is not null").select(parts).distinct().collect()
    if not touched:
        return
    keys = rows_table(spark, StructType([f for f in rows.schema.fields if f.name in parts]), [tuple(row[p] for p in parts) for row in touched])
    same = [F.col(f"r.{part}").eqNullSafe(F.col(f"k.{part}")) for part in parts]
    kept = marked.filter("owners is null").drop("owners").alias("r").join(F.broadcast(keys.alias("k")), same, "left_semi")
    staged = work_dir(spark, "kept")
    kept.write.partitionBy(parts).parquet(staged)
    left = spark.read.schema(rows.schema).parquet(staged)
    left.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(parts).parquet(place)
    full = {tuple(row) for row in left.select(parts).distinct().collect()}
    for row in touched:
        if tuple(row) not in full:
            folder = os.path.join(place, *(f"{part}={NULL_PARTITION if row[part] is None else row[part]}" for part in parts))
            left.drop(*parts).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def erase_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Remove the data of all `customers` (customer_id) from a warehouse and report, per customer and
    table, the rows that went; a row of two requested customers counts for both. A second run erases
    nothing. Loads must not run meanwhile; the raw archive and rejects are not part of it."""
    prepare_session(spark)
    owners = Owners(spark, root, customers)
    tables = {name: sinks.read_target(spark, root, kind) for kind, name in HISTORY_TABLES.items()} | {LINKS: read_links(spark, root)}
    kinds = {name: kind for kind, name in HISTORY_TABLES.items()} | {LINKS: LINKS}
    counts = None
    for name, rows in tables.items():
        each = owners.of(rows, kinds[name]).select(F.explode("owners").alias("customer_id")).groupBy("customer_id").count()
        zero = owners.customers.select(F.col("owner").alias("customer_id"), F.lit(0).cast("long").alias("count"))
        part = each.unionByName(zero).groupBy("customer_id").agg(F.sum("count").alias("rows_erased")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    report = work_dir(spark, "erased")
    counts.select("customer_id", "table_name", "rows_erased").write.parquet(report)

    for kind in ("item", "shipping_address", "user_activity", LINKS, "order"):
        for place, rows, parts in folders_of(spark, root, kind):
            rewrite_partitions(spark, owners, kind, place, rows, parts)
    return spark.read.parquet(report)


def erase_customer_data(spark: SparkSession, tables_dir: str, customers: DataFrame, root: str | None = None) -> DataFrame:
    """Erase customers from the warehouse at `root`, or from a new one filled with the stored history and links."""
    if root is None:
        root = work_dir(spark, "erasure")
        import_history(spark, tables_dir, root)
        import_links(spark, tables_dir, root)
    return erase_customers(spark, root, customers)
