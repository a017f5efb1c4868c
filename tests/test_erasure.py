"""Erasing customers: what goes, what stays, and which files are written again."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.plans import erasure, loads
from eventmart.plans.common import history
from eventmart.schemas import HISTORY_TABLES, RECORD_KINDS, table_columns


def plain(value):
    return None if value is None else value.strip(" ").lower()


def expected_owners(tables, asked):
    """The requested customers of every row, by the written rules, for all tables in plain Python."""
    orders = tables["loaded_order"]
    named = [(row, plain(row.customer_id)) for row in orders if plain(row.customer_id) in asked]
    by_order, by_batch = {}, {}
    for row, owner in named:
        if row.order_id is not None:
            by_order.setdefault(row.order_id, set()).add(owner)
    owned = {"loaded_order": [by_order.get(r.order_id, set()) if r.customer_id is None else {plain(r.customer_id)} & asked for r in orders]}
    for row, owners in zip(orders, owned["loaded_order"]):
        by_batch.setdefault(row.batch_id, set()).update(owners)
    for name in ("loaded_item", "loaded_shipping_address"):
        owned[name] = [by_batch[r.batch_id] if r.batch_id in by_batch else by_order.get(r.order_id, set()) for r in tables[name]]
    owned["loaded_inventory"] = [set() for _ in tables["loaded_inventory"]]
    owned["account_links"] = [{plain(r.customer_id)} & asked for r in tables["account_links"]]
    users = {}
    for r in tables["account_links"]:
        if r.customer_id is not None:
            users.setdefault(plain(r.user_id), set()).add(plain(r.customer_id))
    owned["loaded_user_activity"] = [found if (found := users.get(plain(r.user_id), set())) <= asked else set() for r in tables["loaded_user_activity"]]
    return owned


@pytest.mark.parametrize("merged", [False, True])
def test_erasure_equals_the_rules_in_plain_python(spark, odd, scratch, merged):
    root, names = os.path.join(scratch, "w"), [*HISTORY_TABLES.values(), "account_links"]
    tables = {name: history(spark, odd, name).collect() for name in names}
    ids = sorted({plain(r.customer_id) for r in tables["account_links"] if r.customer_id})
    asked = {*ids[::9], "nobody"}
    loads.import_history(spark, odd, root)
    erasure.import_links(spark, odd, root)
    if merged:
        for kind in RECORD_KINDS:
            table = sinks.read_target(spark, root, kind)
            sinks.overwrite_records(table.select(*table_columns(kind)).limit(0), root, kind, "empty")
            sinks.overwrite_records(table.select(*table_columns(kind)).limit(2), root, kind, "second")
            tables[HISTORY_TABLES[kind]] = sinks.read_target(spark, root, kind).select(*table_columns(kind)).collect()
        sinks.compact_tables(spark, root)
    files = set(glob.glob(f"{root}/tables/inventory/**/*.parquet", recursive=True))
    request = spark.createDataFrame([(f" {c.upper()}",) for c in asked], "customer_id string")
    report = {(r.customer_id, r.table_name): r.rows_erased for r in erasure.erase_customers(spark, root, request).collect()}
    owned = expected_owners(tables, asked)
    assert report == {(c, name): sum(c in owners for owners in owned[name]) for c in asked for name in names}
    assert sum(report.values()) > 0
    for name, rows in tables.items():
        kind = {v: k for k, v in HISTORY_TABLES.items()}.get(name)
        now = erasure.read_links(spark, root).drop("load_id") if kind is None else sinks.read_target(spark, root, kind).select(*table_columns(kind))
        assert Counter(map(str, now.collect())) == Counter(str(r) for r, owners in zip(rows, owned[name]) if not owners)
    assert files == set(glob.glob(f"{root}/tables/inventory/**/*.parquet", recursive=True))
    raw = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/tables/order", *([f"{root}/merged/order"] if merged else []))
    assert raw.filter(F.lower(F.trim("customer_id")).isin(list(asked))).isEmpty()
    assert erasure.erase_customers(spark, root, request).agg(F.sum("rows_erased")).first()[0] == 0
