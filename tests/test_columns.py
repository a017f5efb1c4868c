"""Adding a column to a table: old rows and old queries stay as they are, new loads fill it."""

import json
import os
from collections import Counter

import pytest
from brute import classify, dedupe
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.plans import loads
from eventmart.plans.common import DEFAULT_LOAD_TIME, history, messages
from eventmart.schemas import MESSAGE_SCHEMA, table_columns


def made_up_orders(spark, postcodes):
    """Made-up order messages whose addresses carry the given postcodes, as JSON text; None leaves the key out."""
    base = {"event_type": "order", "order_id": "o", "customer_id": "c", "order_date": "2026-05-01", "status": "pending", "total_amount": 1, "items": []}
    rows = []
    for i, postcode in enumerate(postcodes):
        address = '{"street": "s", "city": "t", "country": "u"' + ("}" if postcode is None else f', "postcode": {postcode}}}')
        body = json.dumps(base)[:-1] + f', "shipping_address": {address}}}'
        rows.append((f"m{i}", DEFAULT_LOAD_TIME, None, 1, bytearray(body.encode())))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_values_of_an_added_column(spark, scratch):
    root, database = os.path.join(scratch, "w"), f"columns_{os.path.basename(scratch).replace('-', '_')}".lower()
    sinks.register_tables(spark, root, database)
    loads.load_messages(spark, made_up_orders(spark, ["1"]), root, "before")
    for _ in range(2):
        sinks.add_column(spark, root, "shipping_address", "postcode", "shipping_address.postcode")
    sent = ['" 0aB "', "123", "-5", "12345678901234567890", "2.0", "1.5", "true", "null", "{}", "[1]", '""', None]
    loads.load_messages(spark, made_up_orders(spark, sent), root, "after")
    expected = Counter([" 0aB ", "123", "-5", "12345678901234567890", "", *[None] * 8])
    assert Counter(r.postcode for r in sinks.read_target(spark, root, "shipping_address").collect()) == expected
    assert Counter(r.postcode for r in spark.table(f"{database}.shipping_address").collect()) == expected
    sinks.compact_tables(spark, root)
    assert Counter(r.postcode for r in sinks.read_target(spark, root, "shipping_address").collect()) == expected
    loads.load_messages(spark, made_up_orders(spark, ["1"]), root, "before")
    assert Counter(r.postcode for r in sinks.read_target(spark, root, "shipping_address").collect()) == expected - Counter([None]) + Counter(["1"])
    for name, key in (("city", "shipping_address.city"), ("other", "a' or '")):
        with pytest.raises(ValueError):
            sinks.add_column(spark, root, "shipping_address", name, key)
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_addresses_per_postcode(spark, odd, scratch):
    root = os.path.join(scratch, "w")
    loads.import_history(spark, odd, root, kinds=["shipping_address"])
    old = sinks.read_target(spark, root, "shipping_address").select(*table_columns("shipping_address"))
    expected = Counter({None: old.count()})
    for _, _, data, _, _ in dedupe(map(tuple, messages(spark, odd).collect())).values():
        outcome, _, event = classify(data)
        if outcome == "accepted_order":
            value = event["shipping_address"].get("postcode")
            is_plain = isinstance(value, (str, int)) and not isinstance(value, bool)
            expected[str(value) if is_plain else None] += 1
    for _ in range(2):
        assert dict(map(tuple, loads.add_table_column(spark, odd, root).collect())) == dict(expected)
    kept = sinks.read_target(spark, root, "shipping_address").filter(F.col("load_id") == "history").select(*old.columns)
    assert kept.exceptAll(history(spark, odd, "loaded_shipping_address")).isEmpty() and kept.count() == old.count()
