"""Skew-safe ordering helpers, location labels and plan shape."""

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from eventmart.functions.labels import canonical_text
from eventmart.operators.ordering import global_rank, running_sum
from eventmart.plans import common, events, people


def test_global_rank_equals_sql_rank(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1, 2, 2, 3, 5, 5, 5, 8]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    out = global_rank(df, [("v", False)], "rank", total="n").collect()
    assert {r.n for r in out} == {len(values)}
    got = {r.id: r.rank for r in out}
    order = sorted(values, key=lambda v: (v is not None, -(v or 0)))
    for i, v in enumerate(values):
        worse = sum(1 for w in order if (w is None and v is not None) or (w is not None and v is not None and w > v))
        assert got[i] == 1 + worse


def test_running_sum_equals_plain_running_sum(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 4, 1)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randint(1, 5)}", base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 10)), i, rng.randint(-5, 5)) for i in range(800)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, v int")
    got = {r.id: r.running for r in running_sum(df, ["k"], F.to_date("ts"), [F.col("ts"), F.col("id")], "v").collect()}
    totals = {}
    for k, ts, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        totals[k] = totals.get(k, 0) + v
        assert got[i] == totals[k]


@pytest.mark.parametrize(
    "raw, key",
    [
        ("  Brevia ", "brevia"),
        ("BREVIA", "brevia"),
        (unicodedata.normalize("NFD", "Zürich"), "zürich"),
        ("New   York", "new york"),
        ("STRASSE", "strasse"),
        ("Straße", "strasse"),
        ("   ", None),
        (None, None),
    ],
)
def test_canonical_label(raw, key):
    assert canonical_text(raw) == key


def test_location_labels_group_variants(spark, small):
    out = people.normalize_location_labels(spark, small).collect()
    keys = [(r.city_key, r.country_key) for r in out]
    assert len(keys) == len(set(keys))
    total = common.history(spark, small, "loaded_shipping_address").count()
    assert sum(r.addresses for r in out) == total
    for r in out:
        for k in (r.city_key, r.country_key):
            assert k is None or k == canonical_text(k)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_parsing_stays_in_the_jvm(spark, small):
    plan = _plan(events.normalize_events(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = common.history(spark, small, "loaded_order").filter("status = 'shipped'").select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,shipped)]" in plan
    assert "ReadSchema: struct<order_id:string,status:string>" in plan


def test_kafka_records_become_messages(spark):
    from eventmart.operators.messages import dedupe_messages
    from eventmart.operators.validate import classify_messages
    from eventmart.sources import from_kafka_records

    # Made-up log records: the same record read twice, and one more.
    payload = b'{"event_type": "inventory", "inventory_id": "i", "product_id": "p", "warehouse_id": "w", "quantity_change": 1, "reason": "sale", "timestamp": "2026-05-04T00:00:00Z"}'
    rows = [
        (b"k", payload, "events", 0, 7, dt.datetime(2026, 5, 4)),
        (b"k", payload, "events", 0, 7, dt.datetime(2026, 5, 4)),
        (None, b"{bad", "events", 1, 3, dt.datetime(2026, 5, 4)),
    ]
    records = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    out = {
        r.message_id: r.outcome
        for r in classify_messages(dedupe_messages(from_kafka_records(records))).collect()
    }
    assert out == {"events-0-7": "accepted_inventory", "events-1-3": "rejected_malformed"}


def test_join_related_follows_every_link(spark, small):
    from eventmart.operators.links import LINKS, join_related

    tables = {k: common.history(spark, small, f"loaded_{k}") for k in ["order", "item", "shipping_address", "inventory", "user_activity"]}
    tables["account_links"] = common.history(spark, small, "account_links")
    for link in LINKS:
        assert join_related(tables, link).count() > 0
    with pytest.raises(ValueError):
        join_related(tables, "order_refund")
