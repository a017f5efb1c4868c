"""Jobs about users and customers: activity reports, the bridge, funnels and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import activity, basket, bridge, identity, locations, orders, profiles
from eventmart.plans.common import history


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history(spark, tables_dir, "loaded_user_activity")


def _bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bridge.bridge_pairs(history(spark, tables_dir, "account_links"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, activities, products viewed and platforms per supplied session."""
    return activity.user_sessions(_activity(spark, tables_dir))


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per user split by 30 minutes of inactivity."""
    return activity.inactivity_sessions(_activity(spark, tables_dir))


def activity_by_platform_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities and active users per day, platform and activity type."""
    return activity.activity_by_platform_daily(_activity(spark, tables_dir))


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most active users and their share of activity."""
    return activity.top_active_users(_activity(spark, tables_dir))


def user_device_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct addresses, agents, platforms and sessions per user."""
    return activity.user_device_profile(_activity(spark, tables_dir))


def join_bridge_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders attributed to web users through the bridge."""
    return bridge.join_bridge_orders(_bridge(spark, tables_dir), history(spark, tables_dir, "loaded_order"))


def join_bridge_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User activity attributed to linked customers."""
    return bridge.join_bridge_activity(_bridge(spark, tables_dir), _activity(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, adders and buyers per day."""
    current = orders.latest_order_status(history(spark, tables_dir, "loaded_order"))
    return bridge.conversion_funnel(_activity(spark, tables_dir), _bridge(spark, tables_dir), current)


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with an add to cart and whether a linked order followed within a day."""
    return bridge.cart_abandonment(
        _activity(spark, tables_dir), _bridge(spark, tables_dir), history(spark, tables_dir, "loaded_order")
    )


def session_conversion_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of add-to-cart sessions followed by a linked order, per platform and day."""
    return bridge.session_conversion_by_platform(
        _activity(spark, tables_dir), _bridge(spark, tables_dir), history(spark, tables_dir, "loaded_order")
    )


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected users and customers grouped into identity clusters."""
    return identity.identity_clusters(_bridge(spark, tables_dir))


def product_pairs_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least five orders, with lift."""
    return basket.product_pairs_bought_together(history(spark, tables_dir, "loaded_item"))


def normalize_location_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address counts per canonical city and country."""
    return locations.normalize_location_labels(history(spark, tables_dir, "loaded_shipping_address"))


def build_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, value, delivery countries and online activity per person, across linked accounts."""
    return profiles.customer_profiles(
        _bridge(spark, tables_dir),
        history(spark, tables_dir, "loaded_order"),
        history(spark, tables_dir, "loaded_shipping_address"),
        _activity(spark, tables_dir),
    )
