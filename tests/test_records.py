"""Typed records, lineage and generated ids, checked against plain-Python rules."""

import datetime as dt
import json
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import brute
import duckdb
import pytest
from pyspark.sql import functions as F

from eventmart.functions.lineage import source_file_label
from eventmart.operators import records as rec
from eventmart.plans import common, events
from eventmart.schemas import TABLE_SCHEMAS

T = dt.datetime(2025, 2, 8, 13, 9, 17, 123000, tzinfo=dt.timezone.utc)


def expected_records(folder):
    rows = duckdb.connect().execute(
        f"SELECT message_id, publish_time, ordering_key, delivery_attempt, data FROM '{folder}/event_messages.parquet'"
    ).fetchall()
    out = []
    for message_id, v in brute.dedupe(rows).items():
        outcome, event_type, obj = brute.classify(v[2])
        if outcome.startswith("accepted_"):
            out += [(message_id, *r) for r in brute.records(message_id, obj, event_type, T)]
    return out


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc)
    return v


@pytest.fixture(scope="module")
def stamped(spark, small):
    return common.stamped(spark, small, T).cache()


@pytest.fixture(scope="module")
def expected(small):
    return expected_records(small)


@pytest.mark.parametrize("kind", list(TABLE_SCHEMAS))
def test_records_match_plain_python(stamped, expected, kind):
    cols = [f.name for f in TABLE_SCHEMAS[kind].fields]
    got = Counter(
        (r["message_id"], *[_norm(r[c]) for c in cols]) for r in rec.extract(stamped, kind).collect()
    )
    want = Counter((m, *[row[c] for c in cols]) for m, k, _, row in expected if k == kind)
    assert got == want


def test_source_file_label(spark):
    row = spark.range(1).select(source_file_label(F.lit("order"), F.lit(T))).first()
    assert row[0] == "order_202502081309177123"
    assert len(row[0]) == 24


def test_normalize_events_fan_out(stamped):
    records = rec.normalize_events(stamped)
    per_message = records.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("record_type") == "item", 1).otherwise(0)).alias("items"),
        F.first("record_type").alias("kind"),
        F.countDistinct("batch_id").alias("batches"),
        F.countDistinct("load_timestamp").alias("loads"),
        F.collect_list(F.struct("seq", "record_type")).alias("order"),
    )
    for r in per_message.collect():
        assert r.batches == 1 and r.loads == 1
        kinds = [k for _, k in sorted((s, k) for s, k in r.order)]
        if "order" in kinds:
            assert r.n == r["items"] + 2
            assert kinds == ["order"] + ["item"] * r["items"] + ["shipping_address"]
        else:
            assert r.n == 1


def test_record_json_holds_table_columns(stamped):
    row = rec.normalize_events(stamped).filter("record_type = 'order'").first()
    body = json.loads(row.record)
    assert list(body) == [f.name for f in TABLE_SCHEMAS["order"].fields]
    assert body["load_timestamp"] == "2025-02-08 13:09:17.123000+00:00"


def test_surrogate_keys_are_distinct_and_stable(spark, small, stamped):
    keys = rec.assign_surrogate_keys(stamped)
    total = keys.count()
    assert keys.select("record_id").distinct().count() == total
    assert keys.filter(~F.col("record_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-8[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    again = rec.assign_surrogate_keys(common.stamped(spark, small, T + dt.timedelta(hours=5)))
    assert keys.exceptAll(again).count() == 0


def test_identical_items_get_distinct_ids(spark):
    # A made-up order with two identical items.
    item = {"product_id": "p", "product_name": "n", "quantity": 1, "price": 1.0}
    order = {
        "event_type": "order", "order_id": "o", "customer_id": "c", "order_date": "2023-01-01T23:30:00-05:00",
        "status": "pending", "total_amount": 2, "items": [item, item, dict(item, product_id="q")],
        "shipping_address": {"street": "s", "city": "c", "country": "k", "zip": "extra"},
    }
    msgs = spark.createDataFrame(
        [("m1", T, None, 1, json.dumps(order).encode()), ("m2", T, None, 1, json.dumps(order).encode())],
        "message_id string, publish_time timestamp, ordering_key string, delivery_attempt int, data binary",
    )
    from eventmart.operators.messages import dedupe_messages
    from eventmart.operators.validate import accepted, classify_messages

    st = rec.stamp_lineage(accepted(classify_messages(dedupe_messages(msgs))), T)
    items = rec.extract_items(st).collect()
    assert len(items) == 6 and len({r.item_id for r in items}) == 6
    assert len({r.batch_id for r in items}) == 2
    header = rec.extract_orders(st).first()
    assert header.order_date == dt.date(2023, 1, 2)
    assert header.total_amount == 2.0


def test_filter_keeps_exactly_the_records_of_a_kind(spark, small):
    records = events.normalize_events(spark, small).cache()
    per_kind = {r.record_type: r["count"] for r in records.groupBy("record_type").count().collect()}
    assert set(per_kind) == {"order", "item", "shipping_address", "inventory", "user_activity"}
    for kind, count in per_kind.items():
        assert rec.filter_records(records, kind).count() == count
    for unknown in ("Order", "items", " inventory", ""):
        assert rec.filter_records(records, unknown).isEmpty()
    records.unpersist()


def test_large_order_has_a_record_for_each_item(spark):
    # An order made up for the test.
    items = [{"product_id": f"p{i}", "product_name": "cap", "quantity": i, "price": 1} for i in range(4000)]
    order = {"event_type": "order", "order_id": "big", "customer_id": "c", "order_date": "2026-05-01", "status": "pending",
             "total_amount": 1, "items": items, "shipping_address": {"street": "s", "city": "c", "country": "k"}}
    from eventmart.operators.messages import dedupe_messages
    from eventmart.operators.validate import accepted, classify_messages

    raw = spark.createDataFrame(
        [("m", T, None, 1, json.dumps(order).encode())],
        "message_id string, publish_time timestamp, ordering_key string, delivery_attempt int, data binary",
    )
    found = rec.normalize_events(rec.stamp_lineage(accepted(classify_messages(dedupe_messages(raw))), T)).orderBy("seq").collect()
    assert [r.record_type for r in found] == ["order", *["item"] * 4000, "shipping_address"]
    assert [json.loads(r.record)["quantity"] for r in found[1:-1]] == list(range(4000))


def test_records_per_message_law(spark, small):
    for r in events.records_per_message(spark, small).collect():
        assert r.records == (r["items"] + 2 if r.event_type == "order" else 1)


def test_units_revenue_matches_plain_python(spark, small):
    rows = duckdb.connect().execute(
        f"SELECT message_id, publish_time, ordering_key, delivery_attempt, data FROM '{small}/event_messages.parquet'"
    ).fetchall()
    units, revenue = Counter(), Counter()
    groups = set()
    for _, v in brute.dedupe(rows).items():
        outcome, _, obj = brute.classify(v[2])
        if outcome != "accepted_order":
            continue
        key = (brute._text(obj["shipping_address"]["country"]), brute._text(obj["status"]))
        for item in obj["items"]:
            groups.add(key)
            q, p = item["quantity"], item["price"]
            if q is not None:
                units[key] += q
            if q is not None and p is not None:
                revenue[key] += q * Decimal(repr(float(p))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    got = {(r.country, r.status): (r.units, r.revenue) for r in events.units_revenue_by_country_status(spark, small).collect()}
    assert set(got) == groups
    for key in groups:
        assert got[key][0] == units.get(key, got[key][0] if got[key][0] is None else 0)
        assert got[key][1] == revenue.get(key, got[key][1])


@pytest.mark.parametrize("kind", list(TABLE_SCHEMAS))
def test_records_match_plain_python_on_odd_tables(spark, odd, kind):
    stamped_odd = common.stamped(spark, odd, T)
    cols = [f.name for f in TABLE_SCHEMAS[kind].fields]
    got = Counter((r["message_id"], *[_norm(r[c]) for c in cols]) for r in rec.extract(stamped_odd, kind).collect())
    want = Counter((m, *[row[c] for c in cols]) for m, k, _, row in expected_records(odd) if k == kind)
    assert got == want
