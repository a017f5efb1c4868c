"""Approximate statistics and model jobs over the loaded history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import approx, models, recommend
from eventmart.plans.common import history
from eventmart.plans.warehouse import REFERENCE_DAY

# Last day of order dates used for the forecast: the end of the loaded history.
FORECAST_AS_OF = dt.date(2026, 5, 4)


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per day and platform."""
    return approx.approx_distinct_users_daily(history(spark, tables_dir, "loaded_user_activity"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price percentiles per product."""
    return approx.approx_price_quantiles(history(spark, tables_dir, "loaded_item"))


def approx_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter products by units ordered."""
    return approx.approx_top_products_by_units(history(spark, tables_dir, "loaded_item"))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer behaviour segments by k-means."""
    return models.customer_segments_kmeans(history(spark, tables_dir, "loaded_order"), REFERENCE_DAY)


def forecast_product_demand(spark: SparkSession, tables_dir: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Next week's units per product from daily sales up to ``as_of``."""
    daily = models.daily_product_units(
        history(spark, tables_dir, "loaded_order"), history(spark, tables_dir, "loaded_item")
    )
    return models.forecast_product_demand(daily, as_of)


def predict_session_add_to_cart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add-to-cart probability per session from its first activities."""
    return models.predict_session_add_to_cart(history(spark, tables_dir, "loaded_user_activity"))


def detect_inventory_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock movements unusual for their product and warehouse."""
    return models.detect_inventory_anomalies(history(spark, tables_dir, "loaded_inventory"))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that each customer hasn't ordered yet, learned from what everyone orders together."""
    return recommend.recommend_products(history(spark, tables_dir, "loaded_order"), history(spark, tables_dir, "loaded_item"))
