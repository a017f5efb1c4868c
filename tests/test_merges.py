"""Merging the files of many loads must not change what any reader sees, whatever goes wrong."""

import os

import pytest
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.plans import loads
from eventmart.plans.common import DEFAULT_LOAD_TIME, messages
from eventmart.schemas import RECORD_KINDS


def contents(spark, root):
    return [sorted(map(str, sinks.read_target(spark, root, kind).drop("event_date").collect())) for kind in RECORD_KINDS]


def test_merged_tables_hold_the_same_rows_through_crash_and_reload(spark, small, scratch):
    root = os.path.join(scratch, "w")

    def load(part):
        raw = messages(spark, small).filter(F.pmod(F.xxhash64("message_id"), F.lit(3)) == part)
        loads.append_records(spark, raw, root, f"part-{part}", DEFAULT_LOAD_TIME)

    for part in range(3):
        load(part)
    before = contents(spark, root)

    def crash(kind):
        if kind == "inventory":
            raise RuntimeError("stopped before the merged files were committed")

    with pytest.raises(RuntimeError):
        sinks.compact_tables(spark, root, crash)
    assert contents(spark, root) == before

    merged = {row.target: row for row in sinks.compact_tables(spark, root).collect()}
    assert contents(spark, root) == before
    assert [merged[kind].rows for kind in RECORD_KINDS] == [len(rows) for rows in before]
    assert merged["inventory"].files_after < merged["inventory"].files_before
    assert merged["order"].files_after <= merged["order"].files_before

    load(1)
    assert contents(spark, root) == before
    again = {row.target: row for row in sinks.compact_tables(spark, root).collect()}
    assert contents(spark, root) == before
    assert all(again[kind].files_after <= again[kind].files_before for kind in RECORD_KINDS)
    assert "event_date" in sinks.read_target(spark, root, "order").columns
