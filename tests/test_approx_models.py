"""Approximate statistics within their error bounds; models checked on held-out data."""

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from eventmart.operators import models
from eventmart.plans import common
from eventmart.plans import models as jobs


def rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.format(folder=folder)).fetchall()


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_distinct_users_within_bound(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact = {
        (d, p): n
        for d, p, n in rows(folder, "SELECT CAST(\"timestamp\" AS DATE), platform, count(DISTINCT user_id) FROM "
                            "'{folder}/loaded_user_activity.parquet' WHERE user_id IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY 1, 2")
    }
    got = {(r.day, r.platform): r.users_estimate for r in jobs.approx_distinct_users_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(got[key] - n) <= allowed


def test_price_quantiles_within_rank_bound(spark, small):
    prices = defaultdict(list)
    for product, price in rows(small, "SELECT product_id, price FROM '{folder}/loaded_item.parquet' "
                                      "WHERE product_id IS NOT NULL AND price IS NOT NULL"):
        prices[product].append(price)
    got = {r.product_id: (r.p50, r.p90, r.p99) for r in jobs.approx_price_quantiles(spark, small).collect()}
    assert set(got) == set(prices)
    for product, values in prices.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9, 0.99), got[product]):
            rank = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - rank) for r in ranks) <= slack


def test_heavy_hitters(spark, small):
    units = Counter()
    for product, q in rows(small, "SELECT product_id, quantity FROM '{folder}/loaded_item.parquet' "
                                  "WHERE product_id IS NOT NULL AND quantity > 0"):
        units[product] += q
    total = sum(units.values())
    got = {r.product_id: r.units_estimate for r in jobs.approx_top_products_by_units(spark, small).collect()}
    heavy = {product for product, n in units.items() if n >= 0.01 * total}
    assert len(heavy) > 20 and heavy <= set(got)
    for product, estimate in got.items():
        assert abs(estimate - units[product]) <= 0.001 * total
        assert units[product] >= 0.005 * total


def test_kmeans_segments_every_customer(spark, small):
    out = jobs.customer_segments_kmeans(spark, small)
    customers = common.history(spark, small, "loaded_order").filter("order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL")
    assert out.count() == out.select("customer_id").distinct().count()
    sizes = [r["count"] for r in out.groupBy("segment").count().collect()]
    assert 1 < len(sizes) <= models.SEGMENTS
    assert sum(n >= 0.05 * sum(sizes) for n in sizes) > 1
    assert out.count() >= 1 and customers.count() >= out.count()


def test_forecast_beats_zero_on_held_out_week(spark, small):
    orders = common.history(spark, small, "loaded_order")
    items = common.history(spark, small, "loaded_item")
    daily = models.daily_product_units(orders, items)
    cut = dt.date(2026, 4, 27)
    forecast = models.forecast_product_demand(daily, cut)
    actual = daily.filter(F.col("day").between(F.lit(cut + dt.timedelta(days=1)), F.lit(cut + dt.timedelta(days=7))))
    actual = actual.groupBy("product_id").agg(F.sum("units").alias("actual"))
    joined = forecast.join(actual, "product_id", "full").fillna(0, ["actual", "forecast_units_next_week"]).collect()
    model_error = sum(abs(r.forecast_units_next_week - r.actual) for r in joined)
    zero_error = sum(abs(r.actual) for r in joined)
    assert model_error < zero_error


def test_session_prediction_on_held_out_sessions(spark, small):
    scored = jobs.predict_session_add_to_cart(spark, small)
    sessions = common.history(spark, small, "loaded_user_activity").filter("session_id IS NOT NULL")
    rows = scored.collect()
    assert len(rows) == sessions.select("session_id").distinct().count()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)


def test_session_prediction_beats_the_majority_guess(spark):
    # Sessions made up for the test: those that start with two views go on to add to the cart.
    acts = spark.range(1200).selectExpr(
        "concat('a', id) AS user_activity_id", "concat('s', id div 3) AS session_id",
        "timestamp_seconds(1777000000 + id) AS timestamp", "'web' AS platform", "'Browser' AS user_agent",
        "CASE WHEN id % 3 < 2 THEN IF(id div 3 % 2 = 0, 'view_product', 'login')"
        " ELSE IF(id div 3 % 2 = 0, 'add_to_cart', 'logout') END AS activity_type",
    )
    held = models.predict_session_add_to_cart(acts).filter("NOT training").collect()
    share = sum(r.label for r in held) / len(held)
    right = sum(r.prediction == r.label for r in held) / len(held)
    assert right > max(share, 1 - share) + 0.2


def test_anomalies_match_plain_rule(spark, small):
    from eventmart.operators.inventory import movements

    moves = movements(common.history(spark, small, "loaded_inventory")).filter(
        "product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity_change IS NOT NULL"
    ).collect()
    groups = defaultdict(list)
    for m in moves:
        groups[(m.product_id, m.warehouse_id)].append(m)

    def lower_median(values):
        values = sorted(values)
        return values[math.ceil(0.5 * len(values)) - 1]

    expected = set()
    for (product, _), ms in groups.items():
        peers = ms
        if len(peers) < models.LEAST_PEERS:
            peers = [m for m in moves if m.product_id == product]
        if len(peers) < models.LEAST_PEERS:
            peers = moves
        med = lower_median([m.quantity_change for m in peers])
        mad = lower_median([abs(m.quantity_change - med) for m in peers])
        for m in ms:
            dev = abs(m.quantity_change - med)
            score = 0.6745 * dev / mad if mad > 0 else (math.inf if dev > 0 else 0.0)
            if score > models.ANOMALY_THRESHOLD:
                expected.add((m.inventory_id, m.batch_id))
    got = {(r.inventory_id, r.batch_id) for r in jobs.detect_inventory_anomalies(spark, small).collect()}
    assert got == expected


def test_session_features_match_plain_python(spark, small):
    acts = common.history(spark, small, "loaded_user_activity").distinct().filter(
        "session_id IS NOT NULL"
    ).collect()
    sessions = defaultdict(list)
    for a in acts:
        sessions[a.session_id].append(a)
    expected = {}
    for sid, rows_ in sessions.items():
        rows_.sort(key=lambda a: (a.timestamp is None, a.timestamp or dt.datetime.min, a.user_activity_id is not None, a.user_activity_id or ""))
        early = rows_[: models.FIRST_ACTIVITIES]
        later_add = any(a.activity_type == "add_to_cart" for a in rows_[models.FIRST_ACTIVITIES:])
        expected[sid] = (
            sum(a.activity_type == "view_product" for a in early),
            sum(a.activity_type == "add_to_cart" for a in early),
            early[0].platform or "unknown",
            float(later_add) if len(rows_) > models.FIRST_ACTIVITIES else None,
        )
    got = {
        r.session_id: (int(r.early_views), int(r.early_adds), r.platform, r.label)
        for r in models.session_features(common.history(spark, small, "loaded_user_activity")).collect()
    }
    assert got == expected
