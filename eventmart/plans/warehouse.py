"""Jobs over the loaded history tables: audits, joins, order and stock views, activity reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import audits, changes, inventory, orders, publish
from eventmart.plans.common import history
from eventmart.schemas import RECORD_KINDS
from eventmart.session import work_dir

# Day that recency is measured from, the day of the default load.
REFERENCE_DAY = dt.date(2026, 5, 19)
# A past load instant inside the loaded history.
STOCK_AS_OF = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
# A week inside the loaded history.
CHANGES_SINCE = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
CHANGES_UNTIL = dt.datetime(2026, 4, 27, tzinfo=dt.timezone.utc)


def history_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five loaded history tables by record kind."""
    return {kind: history(spark, tables_dir, f"loaded_{kind}") for kind in RECORD_KINDS}


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per table and rule: duplicate or null keys, enums, UUID form, quantity range."""
    return audits.audit_constraints(history_tables(spark, tables_dir))


def audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key values that repeat or are null, per history table."""
    return audits.audit_primary_keys(history_tables(spark, tables_dir))


def audit_enum_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values found in each enum column, with counts and whether the domain allows them."""
    return audits.audit_enum_domains(history_tables(spark, tables_dir))


def audit_uuid_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id values that are not lower-case UUID text."""
    return audits.audit_uuid_format(history_tables(spark, tables_dir))


def audit_quantity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements outside the documented range."""
    return audits.audit_quantity_range(history(spark, tables_dir, "loaded_inventory"))


def audit_orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item and address rows whose header never arrived."""
    return audits.audit_orphan_rows(history_tables(spark, tables_dir))


def audit_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated order totals against the sum of their items."""
    return audits.audit_order_totals(history_tables(spark, tables_dir))


def audit_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than once by retried inserts, per table."""
    return audits.audit_duplicate_loads(history_tables(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag from event time to load time per table and lag band."""
    return audits.late_arrival_report(history_tables(spark, tables_dir))


def latest_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each order: the header from its most recent load."""
    return orders.latest_order_status(history(spark, tables_dir, "loaded_order"))


def daily_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders, customers and stated value per order day."""
    return orders.daily_order_summary(history(spark, tables_dir, "loaded_order"))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's headers in load order with the previous status."""
    return orders.order_status_history(history(spark, tables_dir, "loaded_order"))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: current orders, first and last order day, total stated value."""
    return orders.customer_lifetime_value(history(spark, tables_dir, "loaded_order"))


def rfm_segments(spark: SparkSession, tables_dir: str, reference_day: dt.date = REFERENCE_DAY) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return orders.rfm_segments(history(spark, tables_dir, "loaded_order"), reference_day)


def repeat_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention by first-order week."""
    return orders.repeat_purchase_cohorts(history(spark, tables_dir, "loaded_order"))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most item revenue."""
    return orders.top_products_by_revenue(history(spark, tables_dir, "loaded_item"))


def join_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers joined to the items of the same message."""
    t = history_tables(spark, tables_dir)
    return orders.join_order_items(t["order"], t["item"])


def join_order_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers joined to the address of the same message."""
    t = history_tables(spark, tables_dir)
    return orders.join_order_address(t["order"], t["shipping_address"])


def stock_level_by_product_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net stock per product and warehouse, each movement counted once."""
    return inventory.stock_level_by_product_warehouse(history(spark, tables_dir, "loaded_inventory"))


def stock_level_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = STOCK_AS_OF) -> DataFrame:
    """Stock per product and warehouse as known at a past load instant."""
    return inventory.stock_level_as_of(history(spark, tables_dir, "loaded_inventory"), as_of)


def negative_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First moment each product's stock in a warehouse went negative."""
    return inventory.negative_stock_alerts(history(spark, tables_dir, "loaded_inventory"))


def join_inventory_to_products_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net stock change against units ordered per product."""
    t = history_tables(spark, tables_dir)
    return inventory.join_inventory_to_products_sold(t["inventory"], t["item"])


def order_items_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and item revenue per order day and product."""
    t = history_tables(spark, tables_dir)
    return orders.order_items_daily_revenue(t["order"], t["item"])


def track_order_changes(
    spark: SparkSession, tables_dir: str, since: dt.datetime = CHANGES_SINCE, until: dt.datetime = CHANGES_UNTIL
) -> DataFrame:
    """Orders that are new or changed between two past instants, with their state at the later one."""
    return changes.order_changes(history(spark, tables_dir, "loaded_order"), since, until)


def publish_clean_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write history tables that keep all documented constraints, and apart from them what breaks
    these; rows per table and outcome."""
    return publish.publish_clean_tables(history_tables(spark, tables_dir), root or work_dir(spark, "published"))
