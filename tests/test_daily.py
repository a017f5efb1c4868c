"""The daily report: what a load changes, against plain Python and against a full rebuild."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.plans import daily, loads
from eventmart.plans.common import messages


def expected(spark, root):
    """Orders, value, units, stock change and users per day, from all rows of the tables."""
    rows = {kind: sinks.read_target(spark, root, kind).collect() for kind in ("order", "item", "inventory", "user_activity")}
    days = defaultdict(lambda: [0, 0.0, 0, 0, set()])
    current = {}
    for r in rows["order"]:
        if r.order_id is not None:
            rank = (r.load_timestamp, r.batch_id)
            if r.order_id not in current or rank > current[r.order_id][0]:
                current[r.order_id] = (rank, r)
    items = {r.item_id: r for r in rows["item"]}
    units = defaultdict(int)
    for r in items.values():
        units[r.order_id, r.batch_id] += r.quantity or 0
    for _, r in current.values():
        if r.order_date is not None:
            day = days[r.order_date]
            day[0] += 1
            day[1] += r.total_amount or 0
            day[2] += units[r.order_id, r.batch_id]
    first = {}
    for r in sorted(rows["inventory"], key=lambda r: (r.load_timestamp, r.batch_id)):
        first.setdefault(r.inventory_id or ("batch", r.batch_id), r)
    for r in first.values():
        if r.timestamp is not None:
            days[r.timestamp.date()][3] += r.quantity_change or 0
    for r in rows["user_activity"]:
        if r.timestamp is not None:
            days[r.timestamp.date()][4] |= {r.user_id} - {None}
    return {day: (n, pytest.approx(value), units, stock, len(users)) for day, (n, value, units, stock, users) in days.items()}


def stored(spark, root):
    return {row.day: tuple(row)[1:] for row in daily.read_report(spark, root).collect()}


def test_only_changed_days_are_renewed_and_all_are_right(spark, small, scratch):
    root = os.path.join(scratch, "w")
    loads.import_history(spark, small, root)
    daily.write_report(spark, root)
    assert stored(spark, root) == expected(spark, root)
    before = set(spark.read.parquet(daily.report_dir(root)).inputFiles())

    raw = messages(spark, small)
    renewed = daily.append_and_refresh(spark, raw.filter(F.col("publish_time") < "2026-05-08"), root, "first")
    assert stored(spark, root) == expected(spark, root)
    after = set(spark.read.parquet(daily.report_dir(root)).inputFiles())
    gone = {name.split("day=")[1].split("/")[0] for name in before - after}
    assert before & after and gone <= {str(day) for day in renewed}

    # The load is written again with other messages: days that only its first content had lose its figures.
    daily.append_and_refresh(spark, raw.filter(F.col("publish_time") >= "2026-05-15"), root, "first")
    report = stored(spark, root)
    assert report == expected(spark, root)
    daily.append_and_refresh(spark, raw.filter(F.col("publish_time") >= "2026-05-15"), root, "first")
    assert {day: row for day, row in stored(spark, root).items()} == {day: pytest.approx(row) for day, row in report.items()}
