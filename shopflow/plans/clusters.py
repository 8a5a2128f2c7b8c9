"""Server cluster reports over ``server_clusters`` and ``server_states``.

A server is failed when its state row says 0; a server with no row or a null state is not
failed.  Member lists may repeat members, be empty or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.nested import first_seen_distinct, insert_at, join_longs, repeat_position, rotate_left, set_at
from shopflow.operators.graph import component_of
from shopflow.operators.joins import failure_summary, memberships, with_own_shuffle
from shopflow.workspace import load

FAILED_STATE = 0

FAILED_CLUSTER_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT cluster, unnest(servers) AS server FROM server_clusters),
f AS (SELECT m.* FROM m JOIN server_states s ON m.server = s.server AND s.state = 0)
SELECT CAST(count(DISTINCT cluster) AS BIGINT) AS failed_clusters,
       CAST(count(DISTINCT server) AS BIGINT) AS failed_servers FROM f"""


def failed_cluster_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters with at least one failed server, and distinct failed servers that belong to a cluster."""
    clusters = load(spark, sf_dir, "server_clusters")
    states = load(spark, sf_dir, "server_states")
    return failure_summary(clusters, states, failed_value=FAILED_STATE)


CLUSTER_MEMBER_UNION_SQL = """
SELECT DISTINCT server FROM (SELECT unnest(servers) AS server FROM server_clusters) WHERE server IS NOT NULL"""


def cluster_member_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct server found in any cluster's member list."""
    clusters = load(spark, sf_dir, "server_clusters")
    return memberships(clusters, "cluster", "servers", "server", distinct=False).select("server").distinct()


CLUSTER_SERVER_LOOKUP_SQL = """
SELECT cluster,
  CAST(len(servers) AS INTEGER) AS member_count,
  servers[1] AS first_server,
  servers[-1] AS last_server,
  array_to_string(list_transform(servers[1:3], lambda x: CAST(x AS VARCHAR)), ',') AS first_three,
  CAST(CASE WHEN servers IS NULL THEN NULL WHEN len(servers) = 0 THEN 0
       ELSE coalesce(nullif(list_position(servers[2:], servers[1]), 0) + 1, 0) END AS INTEGER) AS repeat_position
FROM server_clusters"""


def cluster_server_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cluster: list size, first and last member, first three members and where the first member repeats."""
    clusters = load(spark, sf_dir, "server_clusters")
    s = F.col("servers")
    present = s.isNotNull()
    return clusters.select(
        "cluster",
        F.when(present, F.size(s)).cast("int").alias("member_count"),
        F.get(s, 0).alias("first_server"),
        F.when(F.size(s) > 0, F.element_at(s, -1)).alias("last_server"),
        F.when(present, join_longs(F.slice(s, 1, 3))).alias("first_three"),
        F.when(present, repeat_position(s)).alias("repeat_position"),
    )


def cluster_failure_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters grouped into components through shared servers, flagged when any member server failed.

    Each cluster gets its component and a flag for holding a failed server; one aggregation
    per component then gives its size and whether any of its clusters is flagged.
    """
    clusters = load(spark, sf_dir, "server_clusters").select("cluster", "servers")
    states = load(spark, sf_dir, "server_states")
    failed = states.where(F.col("state") == FAILED_STATE).select("server").distinct()
    hit = memberships(clusters, "cluster", "servers", "server", distinct=False).join(failed, "server", "left_semi")
    hit = hit.select("cluster").distinct().withColumn("hit", F.lit(True))
    tagged = component_of(clusters, "cluster", "servers").join(hit, "cluster", "left")
    per_component = tagged.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_size"),
        F.max(F.coalesce(F.col("hit"), F.lit(False))).alias("component_failed"),
    )
    return tagged.join(with_own_shuffle(per_component), "component").select("cluster", "component", "component_size", "component_failed")


CLUSTER_FAILOVER_ORDER_SQL = """
WITH d AS (SELECT cluster, list_distinct_ordered AS m FROM (
  SELECT cluster, CASE WHEN servers IS NULL THEN NULL ELSE
    list_filter(servers, lambda x, i: x IS NOT NULL AND list_position(servers, x) = i) END AS list_distinct_ordered
  FROM server_clusters))
SELECT cluster,
       array_to_string(list_transform(m, lambda x: CAST(x AS VARCHAR)), ',') AS members,
       CASE WHEN m IS NOT NULL THEN
         array_to_string(list_transform(list_concat(m[2:], m[1:1]), lambda x: CAST(x AS VARCHAR)), ',') END AS rotation,
       CASE WHEN m IS NOT NULL THEN array_to_string(
         list_transform(list_reverse(list_concat(m[2:], m[1:1])), lambda x: CAST(x AS VARCHAR)), ',') END AS failover
FROM d"""


def cluster_failover_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cluster: its distinct members in listed order, the on-call rotation (first member moved to
    the end) and the failover order (the rotation reversed), each as ','-joined server ids.

    Pure list operations on each row (de-duplicate, pop and append, reverse); a null list gives
    nulls and an empty list empty texts.
    """
    clusters = load(spark, sf_dir, "server_clusters")
    members = first_seen_distinct(F.col("servers"))
    rotation = rotate_left(members, 1)
    return clusters.select(
        "cluster",
        join_longs(members).alias("members"),
        join_longs(rotation).alias("rotation"),
        join_longs(F.reverse(rotation)).alias("failover"),
    )


CLUSTER_MEMBER_EDIT_SQL = """
WITH e AS (
  SELECT cluster, [10] || (CASE WHEN len(servers) > 0 THEN [100] || servers[2:] ELSE servers END) || [200] AS edited
  FROM server_clusters WHERE servers IS NOT NULL)
SELECT cluster, CAST(unnest(range(len(edited))) AS INTEGER) AS position, unnest(edited) AS server FROM e"""


def cluster_member_edit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per cluster and position: its member list with the first member replaced by server 100, server 200
    added at the end and server 10 inserted in front; a null list gives no rows.
    """
    replaced = set_at(F.col("servers"), 0, F.lit(100).cast("bigint"))
    edited = insert_at(F.concat(replaced, F.array(F.lit(200).cast("bigint"))), 0, F.lit(10).cast("bigint"))
    clusters = load(spark, sf_dir, "server_clusters")
    return clusters.select("cluster", F.posexplode(edited).alias("position", "server"))
