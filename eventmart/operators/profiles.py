"""One profile per person, across all accounts that are linked to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.labels import canonical_label
from eventmart.operators.bridge import normalize_id
from eventmart.operators.identity import identity_clusters
from eventmart.operators.orders import latest_order_status

FACT_TYPES = {
    "orders": "bigint",
    "order_value": "double",
    "last_order_date": "date",
    "activities": "bigint",
    "last_active_at": "timestamp",
}


def _facts(rows: DataFrame, account: str, kind: str, value: Column, **measures: Column) -> DataFrame:
    """Facts about an account ('c:' or 'u:' and its id): something that is counted once a person, and measures."""
    known = [measures.get(name, F.lit(None)).cast(dtype).alias(name) for name, dtype in FACT_TYPES.items()]
    return rows.select(F.col(account).alias("account"), F.lit(kind).alias("kind"), value.cast("string").alias("value"), *known)


def customer_profiles(bridge: DataFrame, orders: DataFrame, addresses: DataFrame, activity: DataFrame) -> DataFrame:
    """Orders, value, delivery countries and online activity per person.

    A person is a cluster of linked customers and users, or one customer or user without a link.
    Orders count by their current headers, with the addresses of these; repeated rows count once.
    Accounts are summed up first, then joined to their persons. A person's distinct values are
    grouped by value before they are counted, so one very busy person is spread over many tasks.
    """
    customer = F.concat(F.lit("c:"), normalize_id("customer_id")).alias("customer")
    user = F.concat(F.lit("u:"), normalize_id("user_id")).alias("user")
    current = latest_order_status(orders).select("order_id", "batch_id", "order_date", "total_amount", customer)
    current = current.filter(F.col("customer").isNotNull())
    buyers = current.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("total"), F.max("order_date").alias("last")
    )
    customers = orders.select(customer).filter(F.col("customer").isNotNull()).distinct()
    places = current.join(addresses.select("order_id", "batch_id", "country"), ["order_id", "batch_id"])
    countries = places.filter(F.col("country").isNotNull()).select("customer", "country").distinct()
    actions = activity.select("user_activity_id", user, "session_id", "timestamp").filter(F.col("user").isNotNull()).distinct()
    visits = actions.groupBy("user", "session_id").agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"))

    clusters = identity_clusters(bridge).select(
        F.concat(F.when(F.col("node_type") == "user", "u:").otherwise("c:"), "node_id").alias("account"), "cluster_id"
    )
    own = F.col("account")
    facts = [
        _facts(clusters, "account", "account", own),
        _facts(customers, "customer", "account", F.col("customer")),
        _facts(buyers, "customer", "account", F.col("customer"), orders=F.col("n"), order_value=F.col("total"), last_order_date=F.col("last")),
        _facts(countries, "customer", "country", canonical_label(F.col("country"))),
        _facts(visits, "user", "account", F.col("user")),
        _facts(visits, "user", "session", F.col("session_id"), activities=F.col("n"), last_active_at=F.col("last")),
    ]
    union = facts[0]
    for part in facts[1:]:
        union = union.unionByName(part)
    persons = union.join(clusters, "account", "left").withColumn("person_id", F.coalesce("cluster_id", "account"))
    totals = [F.sum(c).alias(c) for c in ("orders", "order_value", "activities")]
    totals += [F.max(c).alias(c) for c in ("last_order_date", "last_active_at")]
    values = persons.groupBy("person_id", "kind", "value").agg(*totals)

    def distinct(kind: str, prefix: str = "") -> Column:
        return F.count_if((F.col("kind") == kind) & F.col("value").startswith(prefix))

    summed = values.groupBy("person_id").agg(
        distinct("account", "c:").alias("customers"),
        distinct("account", "u:").alias("users"),
        distinct("country").alias("countries"),
        distinct("session").alias("sessions"),
        *totals,
    )
    filled = summed.fillna(0, ["orders", "order_value", "activities"])
    return filled.select(
        "person_id", "customers", "users", "orders", "order_value", "last_order_date", "countries", "activities", "sessions", "last_active_at"
    )
