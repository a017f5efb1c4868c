"""Payload files without message ids, and what keys and types payloads hold.

All payloads here are made up for the tests; some are deliberately broken.
"""

import json
import os
from collections import Counter

import brute

from eventmart.operators import sinks
from eventmart.operators.drift import documented_paths, payload_drift
from eventmart.operators.validate import parse_payloads
from eventmart.plans import events, loads
from eventmart.schemas import RECORD_KINDS, table_columns
from eventmart.sources import read_payload_files

MOVE = '{"event_type": "inventory", "inventory_id": "i", "product_id": "p", "warehouse_id": "w", "quantity_change": %d, "reason": "sale", "timestamp": "2026-05-05T00:00:00Z"}'


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as file:
        file.write(b"\n".join(lines))


def test_lines_keep_their_ids_however_files_are_split(spark, scratch):
    lines = [b"", b"{bad \r line}", b"\xff\xfe", *(b'{"n": %d}' % (i % 7) for i in range(3000))]
    write_lines(scratch, "a.txt", lines)
    write_lines(scratch, "b.txt", lines[:10])
    expected = {f"a.txt:{i}": line for i, line in enumerate(lines)} | {f"b.txt:{i}": line for i, line in enumerate(lines[:10])}
    for size in ("128m", "1000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = read_payload_files(spark, scratch).collect()
        assert len(rows) == len(expected)
        assert {row.message_id: bytes(row.data) for row in rows} == expected
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_payload_files_load_every_line_once(spark, scratch):
    dump, root = os.path.join(scratch, "dump"), os.path.join(scratch, "warehouse")
    write_lines(dump, "x.txt", [(MOVE % 1).encode()] * 3 + [b"", b"  ", b'{"event_type": "refund"}', (MOVE % 2).encode()])
    contents = []
    for _ in range(2):
        rows = {row.target: row.rows for row in loads.load_payload_files(spark, dump, root, "dump").collect()}
        assert rows == {"order": 0, "item": 0, "shipping_address": 0, "inventory": 4, "user_activity": 0, "rejects": 2, "dropped": 1}
        contents.append([sorted(map(str, sinks.read_target(spark, root, kind).select(*table_columns(kind)).collect())) for kind in RECORD_KINDS])
    assert contents[0] == contents[1]
    assert sinks.read_target(spark, root, "inventory").select("batch_id").distinct().count() == 4


def values_of(value, path):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path:
        yield path, kinds.get(type(value), "number")
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from values_of(inner, f"{path}.{key}" if path else key)
    if isinstance(value, list):
        for inner in value:
            yield from values_of(inner, f"{path}[]")


def drift_of(payloads):
    """Expected rows from parsed payloads, each with its event type."""
    counts = Counter((kind, *found) for kind, value in payloads for found in set(values_of(value, "")))
    known = set(documented_paths())
    return {(*key, n, key[:2] in known) for key, n in counts.items()}


def test_payload_drift_walks_any_depth(spark, scratch):
    deep = inner = {}
    for i in range(20):
        inner["k"] = [1, None, {"x": i}] if i % 5 == 0 else {}
        inner = inner["k"] if isinstance(inner["k"], dict) else inner["k"][2]
    texts = [json.dumps(deep), '{"event_type":"order","items":[],"Items":1.5}', '{"event_type":"order","a":1,"a":true}', "[1]", ""]
    table = spark.createDataFrame([(str(i), t.encode()) for i, t in enumerate(texts)], "message_id string, data binary")
    rows = payload_drift(parse_payloads(table), os.path.join(scratch, "values")).collect()
    parsed = [json.loads(t) for t in texts if t.startswith("{")]
    expected = drift_of([(value.get("event_type"), value) for value in parsed])
    assert {tuple(row) for row in rows} == expected


def test_payload_drift_of_the_topic_equals_plain_python(spark, small):
    rows = events.payload_schema_drift(spark, small).collect()
    raw = spark.read.parquet(os.path.join(small, "event_messages.parquet"))
    columns = ["message_id", "publish_time", "ordering_key", "delivery_attempt", "data"]
    payloads = []
    for _, (_, _, data, *_) in brute.dedupe([tuple(row) for row in raw.select(*columns).collect()]).items():
        outcome, _, value = brute.classify(data)
        if outcome != "rejected_malformed":
            value = json.loads(bytes(data)) if value is None else value
            kind = value.get("event_type")
            payloads.append((kind if isinstance(kind, str) else None, value))
    assert {tuple(row) for row in rows} == drift_of(payloads)


def test_payload_values_are_counted_without_a_row_for_each_message_and_value(spark, scratch, capsys):
    # Payloads made up for the test: both prices of the order are one value of one message.
    texts = ['{"event_type":"order","items":[{"price":1},{"price":2.5}]}', '{"event_type":"order","items":[]}']
    table = spark.createDataFrame([(str(i), t.encode()) for i, t in enumerate(texts)], "message_id string, data binary")
    found = payload_drift(parse_payloads(table), os.path.join(scratch, "values"))
    assert {(r.path, r.json_type): r.messages for r in found.collect()} == {
        ("event_type", "string"): 2, ("items", "array"): 2, ("items[]", "object"): 1, ("items[].price", "number"): 1,
    }
    found.explain()
    assert "message_id" not in capsys.readouterr().out
