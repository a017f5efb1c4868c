"""Restoring lost rows and retrying rejects: whole results, and nothing doubled whatever goes wrong."""

import json
import os

import pytest
from brute import decode, reason
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.operators.retries import retry_rejects
from eventmart.plans import loads, repairs
from eventmart.plans.common import DEFAULT_LOAD_TIME, messages
from eventmart.schemas import RECORD_KINDS


def contents(spark, root):
    return {kind: sorted(map(str, sinks.read_target(spark, root, kind).collect())) for kind in RECORD_KINDS}


def load(spark, folder, root, part):
    raw = messages(spark, folder).filter(F.pmod(F.xxhash64("message_id"), F.lit(2)) == part)
    loads.load_messages(spark, raw, root, f"part-{part}")


def lose(spark, root, kind, load_id, keep=None):
    """Replace a load's rows of a table by some of them, or by none."""
    rows = sinks.read_target(spark, root, kind).filter(F.col("load_id") == load_id).drop("load_id", "event_date")
    kept = rows.limit(0) if keep is None else spark.createDataFrame(rows.filter(keep).collect(), rows.schema)
    sinks.overwrite_records(kept, root, kind, load_id)


@pytest.mark.parametrize("merged", [False, True])
def test_restored_tables_are_as_before(spark, odd, scratch, merged):
    root = os.path.join(scratch, "w")
    for part in (0, 1):
        load(spark, odd, root, part)
    whole = contents(spark, root)
    if merged:
        sinks.compact_tables(spark, root)
        assert repairs.restore_tables_from_archive(spark, root).agg(F.sum("rows_restored")).first()[0] == 0
        load(spark, odd, root, 0)
    lose(spark, root, "order", "part-0")
    lose(spark, root, "item", "part-0", F.crc32("item_id") % 2 == 0)
    lose(spark, root, "user_activity", "part-0", F.crc32("batch_id") % 2 == 0)
    report = {row.target: row for row in repairs.restore_tables_from_archive(spark, root).collect()}
    assert contents(spark, root) == whole
    for kind in RECORD_KINDS:
        lost = kind in ("order", "item", "user_activity")
        assert (report[kind].rows_restored > 0) == lost
        assert report[kind].rows_left + report[kind].rows_restored == report[kind].rows_after == len(whole[kind])
    assert repairs.restore_tables_from_archive(spark, root).agg(F.sum("rows_restored")).first()[0] == 0
    load(spark, odd, root, 0)
    assert contents(spark, root) == whole


def filled(obj):
    """A made-up repair of a payload: absent plain fields as null."""
    obj = json.loads(json.dumps(obj))
    plain = {
        "order": ["order_id", "customer_id", "order_date", "status", "total_amount"],
        "inventory": ["inventory_id", "product_id", "warehouse_id", "quantity_change", "reason", "timestamp"],
        "user_activity": ["user_id", "activity_type", "ip_address", "user_agent", "timestamp"],
    }
    inner = {"shipping_address": ["street", "city", "country"], "metadata": ["session_id", "platform"]}
    for key in plain[obj["event_type"]]:
        obj.setdefault(key)
    for name, keys in inner.items():
        if isinstance(obj.get(name), dict):
            obj[name] = dict.fromkeys(keys) | obj[name]
    if isinstance(obj.get("items"), list):
        item = dict.fromkeys(["product_id", "product_name", "quantity", "price"])
        obj["items"] = [item | e if isinstance(e, dict) else e for e in obj["items"]]
    return obj


@pytest.mark.parametrize("stop", ["judgement", "records", "rejects"])
def test_retried_rejects_are_loaded_once(spark, odd, scratch, stop):
    root = os.path.join(scratch, "w")
    for part in (0, 1):
        load(spark, odd, root, part)
    before = contents(spark, root)
    rejected = {row.message_id: row for row in sinks.read_rejects(spark, root).collect()}
    outcomes = sinks.read_outcomes(spark, root).agg(F.sum("messages")).first()[0]

    def crash(step):
        if step == stop:
            raise RuntimeError(f"stopped after {step}")

    with pytest.raises(RuntimeError):
        retry_rejects(spark, root, "again", DEFAULT_LOAD_TIME, after_write=crash)
    report = {row.message_id: row for row in retry_rejects(spark, root, "again", DEFAULT_LOAD_TIME).collect()}

    assert set(report) == set(rejected) and any(row.records for row in report.values())
    for message_id, row in report.items():
        malformed, obj = decode(bytes(rejected[message_id].data))
        repaired = None if malformed else filled(obj)
        now = "malformed" if malformed else reason(repaired, obj["event_type"])
        size = 0 if now else len(repaired["items"]) + 2 if obj["event_type"] == "order" else 1
        assert (row.first_reason, row.reason, row.records) == (rejected[message_id].reason, now, size)
    left = {row.message_id: row.reason for row in sinks.read_rejects(spark, root).collect()}
    assert left == {m: row.reason for m, row in report.items() if row.reason}
    after = contents(spark, root)
    assert all(set(before[kind]) <= set(after[kind]) for kind in RECORD_KINDS)
    assert sum(map(len, after.values())) - sum(map(len, before.values())) == sum(row.records for row in report.values())
    assert loads.reconcile(spark, root).agg(F.sum("only_in_table") + F.sum("only_in_archive")).first()[0] == 0
    tally = dict(sinks.read_outcomes(spark, root).groupBy("outcome").agg(F.sum("messages")).collect())
    assert sum(tally.values()) == outcomes
    assert sum(n for outcome, n in tally.items() if outcome.startswith("rejected_")) == len(left)

    for retry_id in ("again", "third"):
        retry_rejects(spark, root, retry_id, DEFAULT_LOAD_TIME)
        assert contents(spark, root) == after
