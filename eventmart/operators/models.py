"""Models over the loaded history: customer segments, demand forecasts, add-to-cart
prediction and unusual stock movements. All are trained and applied with Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.inventory import movements
from eventmart.operators.orders import current_order_items, customer_lifetime_value

SEGMENTS = 4
SEED = 7


def customer_segments_kmeans(orders: DataFrame, reference_day: dt.date, k: int = SEGMENTS) -> DataFrame:
    """K-means segments of customers on standardized order count, log order value and recency."""
    clv = customer_lifetime_value(orders).filter(F.col("last_order_date").isNotNull())
    features = clv.select(
        "customer_id",
        F.col("orders").cast("double").alias("orders"),
        F.log1p(F.greatest(F.coalesce("total_value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.datediff(F.lit(reference_day), "last_order_date").cast("double").alias("recency_days"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["orders", "log_value", "recency_days"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int"), F.col("orders").cast("bigint"), "log_value", "recency_days"
    )


def daily_product_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units per product and order day, from the items of each order's current header."""
    lines = current_order_items(orders, items).filter(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
    )
    return lines.groupBy("product_id", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))


def forecast_product_demand(
    daily: DataFrame, as_of: dt.date, history_days: int = 28, decay: float = 0.9
) -> DataFrame:
    """Next week's units per product: seven times an exponentially weighted daily mean over
    the last ``history_days`` days up to ``as_of`` (days without sales count as zero). A product
    sold only at other times is forecast to sell nothing."""
    age = F.datediff(F.lit(as_of), F.col("day"))
    recent = age.between(0, history_days - 1)
    weight_sum = sum(decay**a for a in range(history_days))
    per_product = daily.groupBy("product_id").agg(
        F.sum(F.when(recent, F.col("units") * F.pow(F.lit(decay), age)).otherwise(0.0)).alias("_weighted"),
        F.sum(F.when(age.between(0, 6), F.col("units")).otherwise(0)).alias("units_last_7d"),
        F.sum(F.when(recent, F.col("units")).otherwise(0)).alias(f"units_last_{history_days}d"),
    )
    return per_product.select(
        "product_id",
        F.lit(as_of).alias("as_of"),
        F.col("units_last_7d").cast("bigint"),
        F.col(f"units_last_{history_days}d").cast("bigint").alias("units_last_28d"),
        (F.lit(7.0) * F.col("_weighted") / F.lit(weight_sum)).alias("forecast_units_next_week"),
    )


FIRST_ACTIVITIES = 2


def session_features(activity: DataFrame, first: int = FIRST_ACTIVITIES) -> DataFrame:
    """Per session: the types of its first activities, platform and device family of its first
    activity, and as label whether a later activity is an add_to_cart. The label is null for a
    session without later activities. Activities without a time come last.

    The first activities are found with grouped minimums, one per position, rather than a
    window over each session, so a session holding a large share of rows is aggregated
    map-side like any other.
    """
    key = F.struct(
        F.col("timestamp").isNull().alias("_no_time"),
        "timestamp",
        F.col("user_activity_id").isNotNull().alias("_has_id"),
        "user_activity_id",
        "activity_type",
        "platform",
        "user_agent",
    )
    keyed = activity.filter(F.col("session_id").isNotNull()).select("session_id", key.alias("_k")).distinct()
    totals = keyed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_size"),
        F.count_if(F.col("_k.activity_type") == "add_to_cart").alias("_adds"),
        F.min("_k").alias("_p1"),
    )
    early = [F.col("_p1")]
    current = totals
    for position in range(2, first + 1):
        later = keyed.join(current.select("session_id", early[-1].alias("_prev")), "session_id").filter(
            F.col("_k") > F.col("_prev")
        )
        nth = later.groupBy("session_id").agg(F.min("_k").alias(f"_p{position}"))
        current = current.join(nth, "session_id", "left")
        early.append(F.col(f"_p{position}"))

    def early_count(kind: str) -> F.Column:
        return sum(F.when(p.activity_type == kind, 1).otherwise(0) for p in early)

    device = (
        F.when(F.col("_p1.user_agent").contains("tablet"), "tablet")
        .when(F.col("_p1.user_agent").contains("handset"), "handset")
        .when(F.col("_p1.user_agent").startswith("Browser"), "browser")
        .otherwise("other")
    )
    return current.select(
        "session_id",
        early_count("view_product").cast("double").alias("early_views"),
        early_count("login").cast("double").alias("early_logins"),
        early_count("remove_from_cart").cast("double").alias("early_removes"),
        early_count("add_to_cart").cast("double").alias("early_adds"),
        F.coalesce(F.col("_p1.platform"), F.lit("unknown")).alias("platform"),
        device.alias("device"),
        F.when(F.col("_size") > first, (F.col("_adds") > early_count("add_to_cart")).cast("double")).alias("label"),
    )


def is_training(session_id: str) -> F.Column:
    """A stable four-in-five split of sessions by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(session_id)), F.lit(5)) != 0


def predict_session_add_to_cart(activity: DataFrame) -> DataFrame:
    """Logistic regression trained on four in five sessions; probabilities for every session
    with the split it belongs to, so accuracy can be measured on the held-out fifth. Sessions
    that ended within their first activities have no label: they are scored, but teach nothing."""
    data = session_features(activity).withColumn("training", is_training("session_id"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["platform", "device"], outputCols=["platform_ix", "device_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["platform_ix", "device_ix"], outputCols=["platform_vec", "device_vec"]),
            VectorAssembler(
                inputCols=["early_views", "early_logins", "early_removes", "early_adds", "platform_vec", "device_vec"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.filter("training AND label IS NOT NULL"))
    scored = model.transform(data)
    return scored.select(
        "session_id",
        "training",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


ANOMALY_THRESHOLD = 3.5
#: Movements that a group needs before its own median and spread are trusted.
LEAST_PEERS = 5


def typical_changes(moves: DataFrame, least: int = LEAST_PEERS) -> DataFrame:
    """Median and median absolute deviation of quantity changes per product and warehouse.

    A pair with fewer than ``least`` movements takes those of its product over all warehouses;
    where these are too few as well, those of all movements.
    """
    every = F.lit("")
    steps = [(F.col("product_id"), F.col("warehouse_id")), (F.col("product_id"), every), (every, every)]
    peers = F.array(*[F.struct(p.alias("product"), w.alias("warehouse")) for p, w in steps])
    level = ["level", "product", "warehouse"]
    wide = moves.select("quantity_change", F.posexplode(peers).alias("level", "of")).select("quantity_change", "level", "of.*")
    medians = wide.groupBy(*level).agg(
        F.percentile_approx("quantity_change", 0.5, 10_000).alias("median"), F.count(F.lit(1)).alias("movements")
    )
    deviation = F.abs(F.col("quantity_change") - F.col("median"))
    spread = wide.join(medians, level).groupBy(*level, "median", "movements").agg(
        F.percentile_approx(deviation, 0.5, 10_000).alias("mad")
    )
    # Every pair meets its three levels; the narrowest with enough movements wins.
    pairs = moves.select("product_id", "warehouse_id").distinct()
    reach = pairs.select("product_id", "warehouse_id", F.posexplode(peers).alias("level", "of")).select(
        "product_id", "warehouse_id", "level", "of.*"
    )
    enough = (F.col("movements") >= least) | (F.col("level") == 2)
    best = reach.join(spread, level).filter(enough).groupBy("product_id", "warehouse_id").agg(
        F.min(F.struct("level", "median", "mad")).alias("best")
    )
    return best.select("product_id", "warehouse_id", "best.median", "best.mad")


def detect_inventory_anomalies(inventory: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Movements whose quantity change is far from what is typical for their product and
    warehouse: robust z-score 0.6745 * |x - median| / MAD above ``threshold``. Where the MAD is
    zero, any value different from the median is flagged."""
    keys = ["product_id", "warehouse_id"]
    moves = movements(inventory).dropna(subset=[*keys, "quantity_change"])
    deviation = F.abs(F.col("quantity_change") - F.col("median"))
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * deviation / F.col("mad")).when(deviation > 0, float("inf")).otherwise(0.0)
    scored = moves.join(typical_changes(moves), keys).withColumn("score", score)
    return scored.filter(F.col("score") > threshold).select(
        "inventory_id", "batch_id", *keys, "quantity_change", "timestamp",
        F.col("median").cast("bigint"), F.col("mad").cast("bigint"), "score",
    )
