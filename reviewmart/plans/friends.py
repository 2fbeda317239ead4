"""Friendship-graph jobs over the friend_edge source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.operators import graph
from reviewmart.sources import read_source


def _edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "friend_edge")


def reciprocal_friendships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friendships listed in both directions, as ordered pairs user_a < user_b."""
    return graph.reciprocal_pairs(_edges(spark, source_dir))


def friend_degree_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users have each number of distinct friends."""
    deg = graph.degrees(graph.undirected_edges(_edges(spark, source_dir)))
    return deg.groupBy(F.col("degree").cast("long").alias("degree")).agg(F.count(F.lit(1)).alias("users"))


def friend_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected component of each user, named by its smallest user id."""
    return graph.connected_components(_edges(spark, source_dir))


def user_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of each user over the directed friendship graph."""
    return graph.pagerank(_edges(spark, source_dir))


def friend_triangle_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friendship triangles through each user."""
    return graph.triangle_counts(graph.undirected_edges(_edges(spark, source_dir)))


def friend_suggestions(spark: SparkSession, source_dir: str, k: int = 5, hub_degree: int = 256) -> DataFrame:
    """Up to ``k`` suggested new friends per user, by shared friends."""
    return graph.friend_suggestions(graph.undirected_edges(_edges(spark, source_dir)), k, hub_degree)


def friend_edge_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-links, repeated rows and links to unknown users or friends.

    Rows are first counted per distinct pair (partial aggregation), each pair
    is flagged by two left joins against the reviewer ids, and one global
    aggregation sums all four counts; the one result row is then stacked
    into one row per check."""
    edges = _edges(spark, source_dir)
    users = read_source(spark, source_dir, "reviewer").select("user_id")
    pairs = edges.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = pairs.join(users.withColumn("_known_user", F.lit(True)), "user_id", "left").join(
        users.select(F.col("user_id").alias("friend_id")).withColumn("_known_friend", F.lit(True)),
        "friend_id",
        "left",
    )
    zero = F.lit(0).cast("long")
    totals = flagged.agg(
        F.coalesce(F.sum(F.when(F.col("user_id") == F.col("friend_id"), F.col("n"))), zero).alias("self_link"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), zero).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("_known_user").isNull(), F.col("n"))), zero).alias("unknown_user"),
        F.coalesce(F.sum(F.when(F.col("_known_friend").isNull(), F.col("n"))), zero).alias("unknown_friend"),
    )
    checks = ["self_link", "repeated", "unknown_user", "unknown_friend"]
    stacked = F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("edge_rows")) for c in checks
    ])
    return totals.select(F.explode(stacked).alias("r")).select("r.check", "r.edge_rows")


# ---------------------------------------------------------------- the same results as DuckDB SQL

_LINKS_CTE = """
WITH links AS (
  SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
  FROM friend_edge WHERE user_id <> friend_id
), directed AS (
  SELECT a AS node, b AS nbr FROM links UNION ALL SELECT b, a FROM links
), deg AS (
  SELECT node, count(*) AS degree FROM directed GROUP BY node
)
"""

RECIPROCAL_FRIENDSHIPS_SQL = """
SELECT DISTINCT e.user_id AS user_a, e.friend_id AS user_b
FROM friend_edge e JOIN friend_edge r ON e.user_id = r.friend_id AND e.friend_id = r.user_id
WHERE e.user_id < e.friend_id
"""

FRIEND_DEGREE_DISTRIBUTION_SQL = _LINKS_CTE + """
SELECT degree, count(*) AS users FROM deg GROUP BY degree
"""

FRIEND_TRIANGLE_COUNTS_SQL = _LINKS_CTE + """
, tri AS (
  SELECT x.a AS p, x.b AS q, y.b AS r
  FROM links x JOIN links y ON x.a = y.a AND x.b < y.b
  JOIN links z ON z.a = x.b AND z.b = y.b
), members AS (
  SELECT p AS node FROM tri UNION ALL SELECT q FROM tri UNION ALL SELECT r FROM tri
)
SELECT d.node AS user_id, CAST(count(m.node) AS BIGINT) AS triangles
FROM deg d LEFT JOIN members m ON d.node = m.node GROUP BY d.node
"""

FRIEND_SUGGESTIONS_SQL = _LINKS_CTE + """
, mutual AS (
  SELECT x.node AS u, y.node AS v, count(*) AS mutual
  FROM directed x JOIN directed y ON x.nbr = y.nbr AND x.node <> y.node
  WHERE NOT EXISTS (SELECT 1 FROM directed z WHERE z.node = x.node AND z.nbr = y.node)
  GROUP BY 1, 2
), ranked AS (
  SELECT u, v, mutual, CAST(row_number() OVER (PARTITION BY u ORDER BY mutual DESC, v) AS INTEGER) AS rank
  FROM mutual
)
SELECT u AS user_id, rank, v AS suggested_id, mutual FROM ranked WHERE rank <= 5
"""

FRIEND_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT user_id AS x, friend_id AS y FROM friend_edge
  UNION SELECT friend_id, user_id FROM friend_edge
), nodes AS (
  SELECT user_id AS n FROM friend_edge UNION SELECT friend_id FROM friend_edge
), reach(n, r) USING KEY (n) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT e.y, min(reach.r) FROM reach JOIN edges e ON e.x = reach.n
  LEFT JOIN recurring.reach cur ON cur.n = e.y
  GROUP BY e.y, cur.r HAVING min(reach.r) < coalesce(cur.r, e.y)
)
SELECT n AS user_id, r AS component FROM reach
"""

FRIEND_EDGE_ANOMALIES_SQL = """
SELECT 'self_link' AS "check", count(*) AS edge_rows FROM friend_edge WHERE user_id = friend_id
UNION ALL
SELECT 'repeated', count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, friend_id FROM friend_edge))
FROM friend_edge
UNION ALL
SELECT 'unknown_user', count(*) FROM friend_edge WHERE user_id NOT IN (SELECT user_id FROM reviewer)
UNION ALL
SELECT 'unknown_friend', count(*) FROM friend_edge WHERE friend_id NOT IN (SELECT user_id FROM reviewer)
"""
