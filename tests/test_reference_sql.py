"""Jobs over stored tables compared with reference SQL run in DuckDB on the same files."""

import pytest
from compare import diff

from eventmart.operators import activity, audits, basket, bridge, changes, identity, inventory, orders, publish
from eventmart.plans import layout, people, warehouse

CASES = [
    (warehouse.audit_constraints, audits.AUDIT_CONSTRAINTS_SQL),
    (warehouse.audit_primary_keys, audits.AUDIT_PRIMARY_KEYS_SQL),
    (warehouse.audit_enum_domains, audits.AUDIT_ENUM_DOMAINS_SQL),
    (warehouse.audit_uuid_format, audits.AUDIT_UUID_FORMAT_SQL),
    (warehouse.audit_quantity_range, audits.AUDIT_QUANTITY_RANGE_SQL),
    (warehouse.audit_orphan_rows, audits.AUDIT_ORPHAN_ROWS_SQL),
    (warehouse.audit_order_totals, audits.AUDIT_ORDER_TOTALS_SQL),
    (warehouse.audit_duplicate_loads, audits.AUDIT_DUPLICATE_LOADS_SQL),
    (warehouse.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL),
    (warehouse.latest_order_status, orders.LATEST_ORDER_STATUS_SQL),
    (warehouse.daily_order_summary, orders.DAILY_ORDER_SUMMARY_SQL),
    (warehouse.order_status_history, orders.ORDER_STATUS_HISTORY_SQL),
    (warehouse.customer_lifetime_value, orders.CUSTOMER_LIFETIME_VALUE_SQL),
    (warehouse.rfm_segments, orders.RFM_SEGMENTS_SQL),
    (warehouse.repeat_purchase_cohorts, orders.REPEAT_PURCHASE_COHORTS_SQL),
    (warehouse.top_products_by_revenue, orders.TOP_PRODUCTS_BY_REVENUE_SQL),
    (warehouse.join_order_items, orders.JOIN_ORDER_ITEMS_SQL),
    (warehouse.join_order_address, orders.JOIN_ORDER_ADDRESS_SQL),
    (warehouse.order_items_daily_revenue, orders.ORDER_ITEMS_DAILY_REVENUE_SQL),
    (warehouse.stock_level_by_product_warehouse, inventory.STOCK_LEVEL_BY_PRODUCT_WAREHOUSE_SQL),
    (warehouse.stock_level_as_of, inventory.STOCK_LEVEL_AS_OF_SQL),
    (warehouse.negative_stock_alerts, inventory.NEGATIVE_STOCK_ALERTS_SQL),
    (warehouse.join_inventory_to_products_sold, inventory.JOIN_INVENTORY_TO_PRODUCTS_SOLD_SQL),
    (people.user_sessions, activity.USER_SESSIONS_SQL),
    (people.inactivity_sessions, activity.INACTIVITY_SESSIONS_SQL),
    (people.activity_by_platform_daily, activity.ACTIVITY_BY_PLATFORM_DAILY_SQL),
    (people.top_active_users, activity.TOP_ACTIVE_USERS_SQL),
    (people.user_device_profile, activity.USER_DEVICE_PROFILE_SQL),
    (people.join_bridge_orders, bridge.JOIN_BRIDGE_ORDERS_SQL),
    (people.join_bridge_activity, bridge.JOIN_BRIDGE_ACTIVITY_SQL),
    (people.conversion_funnel, bridge.CONVERSION_FUNNEL_SQL),
    (people.cart_abandonment, bridge.CART_ABANDONMENT_SQL),
    (people.session_conversion_by_platform, bridge.SESSION_CONVERSION_BY_PLATFORM_SQL),
    (people.identity_clusters, identity.IDENTITY_CLUSTERS_SQL),
    (people.product_pairs_bought_together, basket.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    (warehouse.track_order_changes, changes.ORDER_CHANGES_SQL),
    (warehouse.publish_clean_tables, publish.PUBLISH_CLEAN_TABLES_SQL),
    (layout.partition_by_day, layout.PARTITION_BY_DAY_SQL),
    (layout.read_date_range, layout.READ_DATE_RANGE_SQL),
    (layout.cluster_by_keys, layout.CLUSTER_BY_KEYS_SQL),
    (layout.read_as_of, layout.READ_AS_OF_SQL),
    (layout.build_user_customer_bridge, bridge.BUILD_USER_CUSTOMER_BRIDGE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    ok, message = diff(job(spark, folder), folder, sql)
    assert ok, message
