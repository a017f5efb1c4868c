"""Recommendations: held-out accuracy on made-up tastes, and the laws of the lists on stored tables."""

import datetime as dt
import random
from collections import defaultdict

from eventmart.operators.recommend import TOP, recommend_products
from eventmart.plans import models
from eventmart.plans.common import history
from eventmart.schemas import TABLE_SCHEMAS


def test_a_hidden_product_of_the_customers_taste_is_found(spark):
    """Made-up shoppers each buy from one of eight sets of six products; one of each is held out."""
    rng, loaded = random.Random(5), dt.datetime(2026, 4, 1)
    headers, items, hidden = [], [], {}
    for c in range(240):
        taste = [f"p{c % 8}-{i}" for i in range(6)]
        rng.shuffle(taste)
        hidden[f"c{c}"] = taste.pop()
        for n in range(2):
            batch = f"b{c}-{n}"
            headers.append((f"o{c}-{n}", f"c{c}", loaded.date(), "shipped", 1.0, "f", batch, loaded))
            basket = rng.sample(taste, 3) + [f"p{rng.randrange(8)}-{rng.randrange(6)}"]
            items += [(f"i{c}-{n}-{i}", p, p, f"o{c}-{n}", 1, 1.0, "f", batch, loaded) for i, p in enumerate(basket) if p != hidden[f"c{c}"]]
    orders = spark.createDataFrame(headers, TABLE_SCHEMAS["order"])
    found = recommend_products(orders, spark.createDataFrame(items, TABLE_SCHEMAS["item"]), top=5).collect()
    hits = {row.customer_id for row in found if row.product_id == hidden[row.customer_id]}
    # Five of 48 products picked blindly would hold the hidden one for about a tenth of the customers.
    assert len(hits) >= 0.9 * len(hidden)


def test_lists_are_full_and_hold_nothing_ordered_before(spark, odd):
    orders, items = (history(spark, odd, f"loaded_{kind}").collect() for kind in ("order", "item"))
    current = {}
    for r in orders:
        if r.order_id is not None and (r.order_id not in current or (r.load_timestamp, r.batch_id) > (current[r.order_id].load_timestamp, current[r.order_id].batch_id)):
            current[r.order_id] = r
    owned, products = defaultdict(set), set()
    for i in items:
        header = current.get(i.order_id)
        if header and header.batch_id == i.batch_id and i.product_id is not None and header.customer_id is not None:
            owned[header.customer_id].add(i.product_id)
            products.add(i.product_id)
    lists = defaultdict(list)
    for row in models.recommend_products(spark, odd).orderBy("customer_id", "rank").collect():
        lists[row.customer_id].append(row)
    assert set(lists) == set(owned)
    for customer, rows in lists.items():
        assert [r.rank for r in rows] == list(range(1, min(TOP, len(products - owned[customer])) + 1))
        assert len({r.product_id for r in rows} - owned[customer]) == len(rows)
        assert [r.affinity for r in rows] == sorted((r.affinity for r in rows), reverse=True)


def test_no_orders_give_no_lists(spark):
    empty = [spark.createDataFrame([], TABLE_SCHEMAS[kind]) for kind in ("order", "item")]
    assert recommend_products(*empty).isEmpty()
