"""Identity clusters: users and customers connected directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.components import connected_components


def identity_clusters(bridge: DataFrame) -> DataFrame:
    """Connected components of the user-customer graph.

    Nodes are labelled 'u:<user_id>' and 'c:<customer_id>'; each node's cluster_id is the
    smallest label in its component (customers sort first).
    """
    links = bridge.select(F.concat(F.lit("u:"), "user_id").alias("a"), F.concat(F.lit("c:"), "customer_id").alias("b"))
    labels = connected_components(links).withColumnRenamed("component", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.when(F.col("node").startswith("u:"), "user").otherwise("customer").alias("node_type"),
        F.expr("substring(node, 3)").alias("node_id"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


# Reference SQL (DuckDB dialect): components by recursive reachability over the bridge pairs.
IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE bridge AS (
  SELECT DISTINCT nullif(lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')), '') AS u,
         nullif(lower(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')), '') AS c
  FROM account_links
), e AS (
  SELECT 'u:' || u AS a, 'c:' || c AS b FROM bridge WHERE u IS NOT NULL AND c IS NOT NULL
  UNION SELECT 'c:' || c, 'u:' || u FROM bridge WHERE u IS NOT NULL AND c IS NOT NULL
), reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), cl AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT CASE WHEN node LIKE 'u:%' THEN 'user' ELSE 'customer' END AS node_type, substr(node, 3) AS node_id,
       cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM cl
"""
