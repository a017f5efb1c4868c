"""Change feed, published tables and customer profiles: their laws, and profiles against plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventmart.functions.labels import canonical_text
from eventmart.operators import publish
from eventmart.operators.changes import order_changes
from eventmart.operators.orders import latest_order_status
from eventmart.plans import people, warehouse
from eventmart.plans.common import history
from eventmart.schemas import PRIMARY_KEYS, RECORD_KINDS


def test_changes_put_over_the_old_state_give_the_new_one(spark, odd):
    orders = history(spark, odd, "loaded_order")
    since, until = warehouse.CHANGES_SINCE, warehouse.CHANGES_UNTIL

    def state(instant):
        rows = latest_order_status(orders.filter(F.col("load_timestamp") <= F.lit(instant))).collect()
        return {r.order_id: (r.customer_id, r.order_date, r.status, r.total_amount) for r in rows}

    feed = {r.order_id: tuple(r)[3:] for r in order_changes(orders.union(orders), since, until).collect()}
    assert feed and state(since) | feed == state(until)
    assert order_changes(orders, since, since).isEmpty()
    with pytest.raises(ValueError):
        order_changes(orders, until, since)


def test_published_tables_keep_the_constraints(spark, odd, scratch):
    root = f"{scratch}/published"
    report = warehouse.publish_clean_tables(spark, odd, root).collect()
    clean = {kind: publish.read_clean(spark, root, kind).collect() for kind in RECORD_KINDS}
    headers = {(r.order_id, r.batch_id) for r in clean["order"]}
    for kind in RECORD_KINDS:
        keys = [r[PRIMARY_KEYS[kind]] for r in clean[kind]]
        assert None not in keys and len(keys) == len(set(keys)) > 0
        counted = {r.outcome: r.rows for r in report if r.table_name == f"loaded_{kind}"}
        assert set(counted) == set(publish.OUTCOMES) and counted["clean"] == len(keys)
        assert sum(counted.values()) == history(spark, odd, f"loaded_{kind}").count()
    assert all((r.order_id, r.batch_id) in headers for r in clean["item"] + clean["shipping_address"])


def _id(text):
    return (text or "").strip().lower() or None


def expected_profiles(spark, folder):
    """All profiles by following links from account to account."""
    rows = {name: set(history(spark, folder, name).collect()) for name in ("account_links", "loaded_order", "loaded_shipping_address", "loaded_user_activity")}
    links = defaultdict(set)
    for r in rows["account_links"]:
        if _id(r.user_id) and _id(r.customer_id):
            links[f"u:{_id(r.user_id)}"].add(f"c:{_id(r.customer_id)}")
            links[f"c:{_id(r.customer_id)}"].add(f"u:{_id(r.user_id)}")
    accounts = set(links) | {f"c:{_id(r.customer_id)}" for r in rows["loaded_order"] if _id(r.customer_id)}
    accounts |= {f"u:{_id(r.user_id)}" for r in rows["loaded_user_activity"] if _id(r.user_id)}
    person = {}
    for start in sorted(accounts):
        todo = [start]
        while todo:
            account = todo.pop()
            if account not in person:
                person[account] = start
                todo += links[account]
    current = {}
    for r in rows["loaded_order"]:
        if r.order_id is not None and (r.order_id not in current or (r.load_timestamp, r.batch_id) > (current[r.order_id].load_timestamp, current[r.order_id].batch_id)):
            current[r.order_id] = r
    places = defaultdict(set)
    for r in rows["loaded_shipping_address"]:
        places[r.order_id, r.batch_id].add(canonical_text(r.country))
    found = defaultdict(lambda: {"accounts": set(), "orders": [], "countries": set(), "actions": []})
    for account, start in person.items():
        found[start]["accounts"].add(account)
    for r in current.values():
        if _id(r.customer_id):
            own = found[person[f"c:{_id(r.customer_id)}"]]
            own["orders"].append(r)
            own["countries"] |= places[r.order_id, r.batch_id] - {None}
    for r in rows["loaded_user_activity"]:
        if _id(r.user_id):
            found[person[f"u:{_id(r.user_id)}"]]["actions"].append(r)
    return {
        start: (
            sum(a[0] == "c" for a in own["accounts"]),
            sum(a[0] == "u" for a in own["accounts"]),
            len(own["orders"]),
            pytest.approx(sum(r.total_amount or 0 for r in own["orders"])),
            max((r.order_date for r in own["orders"] if r.order_date), default=None),
            len(own["countries"]),
            len(own["actions"]),
            len({r.session_id for r in own["actions"]} - {None}),
            max((r.timestamp for r in own["actions"] if r.timestamp), default=None),
        )
        for start, own in found.items()
    }


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_profiles_equal_plain_python(spark, request, scale):
    folder = request.getfixturevalue(scale)
    profiles = people.build_customer_profiles(spark, folder)
    assert dict(profiles.dtypes)["order_value"] == "double" and dict(profiles.dtypes)["countries"] == "bigint"
    got = {r.person_id: tuple(r)[1:] for r in profiles.collect()}
    assert got == expected_profiles(spark, folder)
