"""Parsing, routing and validation of raw messages, checked against plain-Python rules."""

import datetime as dt
import json

import brute
import duckdb
import pytest

from eventmart.operators.messages import dedupe_messages
from eventmart.operators.validate import OUTCOMES, classify_messages, outcome_counts, route_counts
from eventmart.plans import events
from eventmart.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def stored_rows(folder):
    return duckdb.connect().execute(
        f"SELECT message_id, publish_time, ordering_key, delivery_attempt, data FROM '{folder}/event_messages.parquet'"
    ).fetchall()


def message_frame(spark, payloads):
    """Messages with ids m0, m1, ... built from byte payloads."""
    rows = [(f"m{i}", T0 + dt.timedelta(seconds=i), None, 1, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def outcomes_of(spark, payloads):
    c = classify_messages(dedupe_messages(message_frame(spark, payloads)))
    got = {r.message_id: r.outcome for r in c.select("message_id", "outcome").collect()}
    return [got[f"m{i}"] for i in range(len(payloads))]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_outcomes_match_plain_python(spark, scale, request):
    folder = request.getfixturevalue(scale)
    expected = {m: brute.classify(v[2])[:2] for m, v in brute.dedupe(stored_rows(folder)).items()}
    c = classify_messages(dedupe_messages(events.read_event_batch(spark, folder)))
    got = {r.message_id: (r.outcome, r.event_type) for r in c.select("message_id", "outcome", "event_type").collect()}
    assert got == expected


def test_dedupe_matches_plain_python(spark, odd):
    expected = brute.dedupe(stored_rows(odd))
    got = {
        r.message_id: (r.deliveries, r.max_attempt, bytes(r.data))
        for r in events.dedupe_redelivered_messages(spark, odd).collect()
    }
    assert got == {m: (v[3], v[4], v[2]) for m, v in expected.items()}


def test_outcome_counts_sum_to_distinct_messages(spark, small):
    counts = {r.outcome: r.messages for r in events.count_message_outcomes(spark, small).collect()}
    assert set(counts) == set(OUTCOMES)
    assert sum(counts.values()) == len({r[0] for r in stored_rows(small)})


def test_routes_sum_to_non_malformed(spark, small):
    c = classify_messages(dedupe_messages(events.read_event_batch(spark, small)))
    routes = {r.route: r.messages for r in route_counts(c).collect()}
    assert set(routes) == {"order", "inventory", "user_activity", "dropped"}
    assert sum(routes.values()) == c.filter("not is_malformed").count()


# Payloads below are made up for the tests.
ORDER = {
    "event_type": "order", "order_id": "ord-5501", "customer_id": "cust-77", "order_date": "2026-05-11T08:15:00Z", "status": "processing",
    "items": [
        {"product_id": "sock-3", "product_name": "Running socks", "quantity": 3, "price": 7.3},
        {"product_id": "vest-9", "product_name": "Trail vest", "quantity": 1, "price": 40},
    ],
    "shipping_address": {"street": "Rua das Flores 8", "city": "Porto", "country": "Portugal"},
    "total_amount": 61.9,
}
INVENTORY = {
    "event_type": "inventory", "inventory_id": "i-1", "product_id": "p-1", "warehouse_id": "w-1",
    "quantity_change": -3, "reason": "sale", "timestamp": "2026-05-04T00:00:00Z",
}
ACTIVITY = {
    "event_type": "user_activity", "user_id": "u-1", "activity_type": "login", "ip_address": "192.0.2.1",
    "user_agent": "agent", "timestamp": "2026-05-04 00:00:00", "metadata": {"session_id": "s-1", "platform": "web"},
}


def enc(obj):
    return json.dumps(obj).encode()


def with_changes(base, **changes):
    out = json.loads(json.dumps(base))
    for key, value in changes.items():
        if value is ...:
            out.pop(key)
        else:
            out[key] = value
    return out


def test_edge_cases(spark):
    item = ORDER["items"][0]
    cases = [
        (enc(ORDER), "accepted_order"),
        (enc(INVENTORY), "accepted_inventory"),
        (enc(ACTIVITY), "accepted_user_activity"),
        (enc(with_changes(ORDER, status=None)), "accepted_order"),
        (enc(with_changes(ORDER, items=[])), "accepted_order"),
        (enc(with_changes(ORDER, extra={"deep": [1, {"x": None}]})), "accepted_order"),
        (enc(with_changes(ORDER, status=...)), "rejected_missing_key"),
        (enc(with_changes(ORDER, items=[{k: v for k, v in item.items() if k != "price"}])), "rejected_missing_key"),
        (enc(with_changes(ACTIVITY, metadata={"session_id": "s"})), "rejected_missing_key"),
        (enc(with_changes(ORDER, items=None)), "rejected_bad_shape"),
        (enc(with_changes(ORDER, items=[item, None])), "rejected_bad_shape"),
        (enc(with_changes(ORDER, shipping_address=None)), "rejected_bad_shape"),
        (enc(with_changes(ACTIVITY, metadata=None)), "rejected_bad_shape"),
        (enc(with_changes(ORDER, items=[dict(item, quantity=2.5)])), "rejected_bad_type"),
        (enc(with_changes(ORDER, items=[dict(item, quantity="many")])), "rejected_bad_type"),
        (enc(with_changes(ORDER, order_date="2023")), "rejected_bad_type"),
        (enc(with_changes(ORDER, order_date="2023-02-30")), "rejected_bad_type"),
        (enc(with_changes(ORDER, total_amount="100")), "rejected_bad_type"),
        (enc(with_changes(INVENTORY, quantity_change=2.0)), "rejected_bad_type"),
        (enc(with_changes(INVENTORY, quantity_change=10**20)), "rejected_bad_type"),
        (enc(with_changes(INVENTORY, timestamp="2026-05-04")), "rejected_bad_type"),
        (enc(with_changes(ACTIVITY, timestamp="not-a-time")), "rejected_bad_type"),
        (b"", "rejected_malformed"),
        (b"   ", "rejected_malformed"),
        (b"{bad", "rejected_malformed"),
        (b"[1]", "rejected_malformed"),
        (b"null", "rejected_malformed"),
        (b"{'event_type': 'order'}", "rejected_malformed"),
        (b'{"event_type": "order"}\xff', "rejected_malformed"),
        (enc(ORDER) + b" x", "rejected_malformed"),
        (enc(ORDER) + b"}", "rejected_malformed"),
        (enc(ORDER) + b"]", "rejected_malformed"),
        (enc(ORDER) + b", {}", "rejected_malformed"),
        (b" " + enc(INVENTORY) + b"\n", "accepted_inventory"),
        (enc(with_changes(ORDER, event_type=...)), "dropped"),
        (enc(with_changes(ORDER, event_type=None)), "dropped"),
        (enc(with_changes(ORDER, event_type="Order")), "dropped"),
        (enc(with_changes(ORDER, event_type=" order")), "dropped"),
        (enc(with_changes(ORDER, event_type="refund")), "dropped"),
        (enc(with_changes(ORDER, event_type=5)), "dropped"),
    ]
    got = outcomes_of(spark, [p for p, _ in cases])
    for (payload, want), have in zip(cases, got):
        assert have == want, payload[:120]
        assert brute.classify(payload)[0] == want, payload[:120]


def test_repeated_key_keeps_later_value(spark):
    payload = b'{"event_type": "inventory", "reason": "x", ' + enc(INVENTORY)[1:-1] + b', "reason": "later"}'
    c = classify_messages(dedupe_messages(message_frame(spark, [payload])))
    row = c.selectExpr("outcome", "try_variant_get(ev, '$.reason', 'string') AS reason").first()
    assert (row.outcome, row.reason) == ("accepted_inventory", "later")


def test_rejects_keep_payload(spark):
    payloads = [b"{bad", enc(with_changes(ORDER, items=None))]
    from eventmart.operators.validate import rejects

    out = rejects(classify_messages(dedupe_messages(message_frame(spark, payloads)))).collect()
    assert sorted((r.message_id, r.reason, bytes(r.data)) for r in out) == [
        ("m0", "malformed", payloads[0]),
        ("m1", "bad_shape", payloads[1]),
    ]


def test_reject_rate_by_hour_accounts_for_every_message(spark, small):
    out = events.reject_rate_by_hour(spark, small).collect()
    assert sum(r.accepted + r.rejected + r.dropped for r in out) == len({r[0] for r in stored_rows(small)})
    for r in out:
        assert r.reject_share == pytest.approx(r.rejected / (r.accepted + r.rejected + r.dropped))


def test_rejects_by_reason_daily_matches_plain_python(spark, odd):
    expected = {}
    for message_id, v in brute.dedupe(stored_rows(odd)).items():
        outcome = brute.classify(v[2])[0]
        if outcome.startswith("rejected_"):
            key = (v[0].astimezone(dt.timezone.utc).date(), outcome[len("rejected_"):])
            n, sample = expected.get(key, (0, message_id))
            expected[key] = (n + 1, min(sample, message_id))
    got = {(r.day, r.reason): (r.messages, r.sample_message_id) for r in events.rejects_by_reason_daily(spark, odd).collect()}
    assert got == expected
