"""Loads, the archive, replays and restarts: what is written must be whole and written once."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.operators.layout import read_as_of
from eventmart.operators.records import extract_orders
from eventmart.plans import events, layout, loads, streams
from eventmart.plans.common import DEFAULT_LOAD_TIME, history, stamped
from eventmart.schemas import RECORD_KINDS, TABLE_SCHEMAS, table_columns


def report(df):
    return {r.target: r.rows for r in df.collect()}


def table_rows(spark, root, kind):
    cols = table_columns(kind)
    return sorted(tuple(r) for r in sinks.read_target(spark, root, kind).select(*cols).collect())


@pytest.fixture(scope="module")
def backfilled(spark, small):
    root = os.path.join(tempfile.mkdtemp(prefix="eventmart-backfill-"), "w")
    counts = report(loads.backfill_events_to_tables(spark, small, root=root))
    return root, counts


def test_backfill_counts_account_for_every_message(spark, small, backfilled):
    _, counts = backfilled
    outcomes = {r.outcome: r.messages for r in events.count_message_outcomes(spark, small).collect()}
    assert counts["order"] == outcomes["accepted_order"] == counts["shipping_address"]
    assert counts["inventory"] == outcomes["accepted_inventory"]
    assert counts["user_activity"] == outcomes["accepted_user_activity"]
    assert counts["rejects"] == sum(v for k, v in outcomes.items() if k.startswith("rejected_"))
    assert counts["dropped"] == outcomes["dropped"]


def test_backfill_rerun_with_same_identity_changes_nothing(spark, small, backfilled):
    root, counts = backfilled
    before = {k: table_rows(spark, root, k) for k in RECORD_KINDS}
    again = report(loads.backfill_events_to_tables(spark, small, root=root))
    assert again == counts
    assert {k: table_rows(spark, root, k) for k in RECORD_KINDS} == before


def test_rerun_replaces_everything_the_load_wrote(spark, small, scratch):
    """A corrected re-run, an hour later and without orders, leaves nothing of the first run."""
    root = os.path.join(scratch, "w")
    raw = events.read_event_batch(spark, small)
    loads.load_messages(spark, raw, root, "day")
    other = report(loads.backfill_events_to_tables(spark, small, root=root, load_id="other"))
    moves = raw.filter(F.col("data").cast("string").contains("inventory_id"))
    loads.load_messages(spark, moves, root, "day", DEFAULT_LOAD_TIME + dt.timedelta(hours=1))
    counts = report(loads.load_report(spark, root, RECORD_KINDS + ["archive"], load_id="day"))
    assert counts["order"] == counts["item"] == counts["user_activity"] == 0
    assert counts["inventory"] == counts["archive"] == other["inventory"] > 0
    times = sinks.read_target(spark, root, "inventory").select("load_timestamp").distinct().collect()
    assert len(times) == 1


def test_stream_equals_backfill(spark, small, backfilled, scratch):
    root, counts = backfilled
    stream_root = os.path.join(scratch, "stream")
    assert report(streams.stream_events_to_tables(spark, small, root=stream_root)) == counts
    for kind in RECORD_KINDS:
        assert table_rows(spark, stream_root, kind) == table_rows(spark, root, kind)


def test_restart_after_stop_between_table_writes(spark, small, backfilled, scratch):
    root, counts = backfilled
    restart_root = os.path.join(scratch, "restart")
    got = report(streams.restart_stream_after_failure(spark, small, root=restart_root, stop_after="item"))
    for kind in RECORD_KINDS:
        assert got[kind] == counts[kind]
        assert table_rows(spark, restart_root, kind) == table_rows(spark, root, kind)
    assert got["rejects"] == counts["rejects"]
    assert got["archive"] == sum(counts[k] for k in RECORD_KINDS)


def test_unknown_table_fails_before_any_write(spark, small, scratch):
    root = os.path.join(scratch, "tables")
    with pytest.raises(ValueError, match="Unknown table"):
        loads.load_tables(spark, small, ["order", "refund"], root=root)
    assert not os.path.exists(root)


def test_load_tables_creates_and_appends(spark, small, scratch):
    root = os.path.join(scratch, "tables")
    first = {r.target: (r.rows_added, r.rows_total) for r in loads.load_tables(spark, small, ["order", "item"], root=root).collect()}
    again = {r.target: (r.rows_added, r.rows_total) for r in loads.load_tables(spark, small, ["order", "item"], root=root).collect()}
    assert again == {target: (0, total) for target, (_, total) in first.items()}
    other = {r.target: (r.rows_added, r.rows_total) for r in loads.load_tables(spark, small, ["order"], root=root, load_id="second").collect()}
    assert other["order"] == (first["order"][0], 2 * first["order"][1])
    assert not os.path.exists(sinks.table_dir(root, "inventory")) or sinks.read_target(spark, root, "inventory").count() == 0


def test_archive_layout_and_reconciliation(spark, small, backfilled):
    root, counts = backfilled
    lines = sinks.read_archive(spark, root)
    parts = lines.select("year", "month", "day", "hour", "minute").distinct().collect()
    t = DEFAULT_LOAD_TIME
    assert [tuple(p) for p in parts] == [(f"{t:%Y}", f"{t:%m}", f"{t:%d}", f"{t:%H}", f"{t:%M}")]
    per_kind = {r.record_type: r["count"] for r in lines.groupBy("record_type").count().collect()}
    assert per_kind == {k: counts[k] for k in RECORD_KINDS if counts[k]}
    body = lines.filter("record_type = 'order'").first().value
    keys = list(json.loads(body))
    assert keys == sorted(keys)
    for r in loads.reconcile(spark, root).collect():
        assert (r.only_in_table, r.only_in_archive) == (0, 0)
        assert r.table_rows == r.archive_rows == counts[r.record_type]


def test_archive_is_compressed_in_few_files(spark, backfilled):
    root, counts = backfilled
    files = sinks.read_archive(spark, root).inputFiles()
    assert all(name.endswith(".gz") for name in files)
    assert len(files) == len([kind for kind in RECORD_KINDS if counts[kind]])


def test_record_tables_are_compressed_in_few_files(spark, backfilled):
    root, counts = backfilled
    for kind in RECORD_KINDS:
        files = sinks.read_target(spark, root, kind).inputFiles()
        assert all(name.endswith(".zstd.parquet") for name in files)
        if kind in ("item", "shipping_address"):
            assert len(files) == (1 if counts[kind] else 0)


def test_record_digest_tells_every_difference(spark):
    rows = spark.createDataFrame(
        [("a", None, 1.5), ("a", "", 1.5), ("a", None, 1.25), ("a", None, 1.5)], "order_id string, status string, total_amount double"
    )
    absent = {f.name: F.lit(None).cast(f.dataType) for f in TABLE_SCHEMAS["order"].fields if f.name not in rows.columns}
    digests = [bytes(row[0]) for row in rows.withColumns(absent).select(sinks.record_digest("order")).collect()]
    assert len(set(digests[:3])) == 3 and digests[3] == digests[0]
    assert all(len(digest) == 32 for digest in digests)


def test_archive_read_back_equals_table(spark, backfilled):
    root, _ = backfilled
    back = loads.read_archive_range(spark, root, "item", DEFAULT_LOAD_TIME, DEFAULT_LOAD_TIME)
    table = sinks.read_target(spark, root, "item").select(*table_columns("item"))
    assert back.drop("record_type").exceptAll(table).count() == 0
    assert table.exceptAll(back.drop("record_type")).count() == 0
    every = loads.read_archive_back(spark, root, root=root)
    for kind in RECORD_KINDS:
        own = every.filter(F.col("record_type") == kind)
        table = sinks.read_target(spark, root, kind).select(*table_columns(kind))
        assert own.select(*table_columns(kind)).exceptAll(table).count() == 0 and own.count() == table.count()
    later = DEFAULT_LOAD_TIME + dt.timedelta(minutes=1)
    assert loads.read_archive_range(spark, root, "item", later, later).count() == 0


def test_append_to_history_keeps_old_rows_and_is_idempotent(spark, small, scratch):
    root = os.path.join(scratch, "history")
    loads.import_history(spark, small, root)
    first = {r.target: (r.rows_before, r.rows_added, r.rows_after) for r in loads.append_new_load_to_history(spark, small, root=root).collect()}
    for kind in RECORD_KINDS:
        assert first[kind][0] == history(spark, small, f"loaded_{kind}").count()
        assert first[kind][0] + first[kind][1] == first[kind][2]
    again = {r.target: r.rows_added for r in loads.append_new_load_to_history(spark, small, root=root).collect()}
    assert set(again.values()) == {0}


def test_merge_latest_orders_is_idempotent(spark, small, scratch):
    once = layout.merge_latest_orders(spark, small, root=os.path.join(scratch, "a"))
    current = spark.read.parquet(os.path.join(scratch, "a", "current_order"))
    twice = layout.merge_orders(current, extract_orders(stamped(spark, small), keep=["publish_time"]))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("order_id").count().filter("count > 1").count() == 0


def test_read_as_of_reach(spark, small):
    now = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    orders = history(spark, small, "loaded_order")
    with pytest.raises(ValueError):
        read_as_of(orders, now - dt.timedelta(days=8), now)
    early = read_as_of(orders, now - dt.timedelta(days=6), now)
    late = read_as_of(orders, now - dt.timedelta(days=1), now)
    assert early.exceptAll(late).count() == 0


def test_date_range_read_prunes_partitions(spark, small, scratch):
    df = layout.read_date_range(spark, small, dt.date(2026, 4, 10), dt.date(2026, 4, 12), root=scratch)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    inv = history(spark, small, "loaded_inventory")
    plain = inv.filter(F.to_date("timestamp").between(F.lit(dt.date(2026, 4, 10)), F.lit(dt.date(2026, 4, 12))))
    assert df.exceptAll(plain).count() == 0 and plain.exceptAll(df).count() == 0


def test_strict_load_fails_on_a_reject(spark, small, scratch):
    with pytest.raises(Exception, match="rejected: "):
        loads.load_messages(spark, events.read_event_batch(spark, small), os.path.join(scratch, "strict"), "s", strict=True)


def test_registered_tables_answer_sql(spark, backfilled):
    root, counts = backfilled
    names = sinks.register_tables(spark, root, database="eventmart_test")
    assert "`eventmart_test`.`order`" in names
    for kind in RECORD_KINDS:
        assert spark.sql(f"SELECT count(*) FROM eventmart_test.`{kind}`").first()[0] == counts[kind]
    assert spark.sql("SELECT count(*) FROM eventmart_test.rejects").first()[0] == counts["rejects"]
    assert "`eventmart_test`.`user_customer_bridge`" in names


def test_created_tables_show_later_loads_by_name(spark, small, backfilled):
    _, counts = backfilled
    found = {r.table_name: r for r in loads.create_tables(spark, small).collect()}
    assert {k: found[k].rows for k in RECORD_KINDS} == {k: counts[k] for k in RECORD_KINDS}
    assert found["user_customer_bridge"].rows == 0
    for kind in RECORD_KINDS:
        stored = history(spark, small, f"loaded_{kind}").dtypes
        assert found[kind].column_list == ", ".join(f"{c} {t}" for c, t in stored)
    assert found["inventory"].day_column == "timestamp" and found["item"].day_column is None


def test_bridge_table_registers_after_build(spark, small, scratch):
    root = os.path.join(scratch, "w")
    built = layout.build_user_customer_bridge(spark, small, root=root)
    sinks.register_tables(spark, root, database="eventmart_bridge_test")
    assert spark.sql("SELECT count(*) FROM eventmart_bridge_test.user_customer_bridge").first()[0] == built.count()


def test_load_files_report_counts_every_row(spark, backfilled):
    root, counts = backfilled
    report_rows = {r.target: r for r in sinks.load_files(spark, root).filter("load_id = 'backfill'").collect()}
    for kind in RECORD_KINDS:
        assert report_rows[kind].rows == counts[kind]
        assert report_rows[kind].files >= 1 and report_rows[kind].bytes > 0
    assert report_rows["archive"].rows == sum(counts[k] for k in RECORD_KINDS)
    assert report_rows["rejects"].rows == counts["rejects"]
    assert report_rows["outcomes"].rows == 8
