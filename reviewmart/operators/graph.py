"""Friendship graph algorithms as DataFrame jobs.

Edges are lists of (src, dst) id pairs. Every step is a join or an aggregation
keyed by a node; iterative algorithms cut their lineage by checkpointing to the
cluster's checkpoint folder, so a lost executor recomputes one step, not the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.topk import positions_within_groups, top_k_per_group


def undirected_edges(edges: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Distinct unordered links (a < b, binary order) without self-links."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .distinct()
    )


def both_directions(links: DataFrame, a: str = "a", b: str = "b", out: tuple[str, str] = ("node", "nbr")) -> DataFrame:
    """Each unordered link as two directed rows. One pass over the links
    (an explode of both orientations), so the links' own plan runs once."""
    node, nbr = out
    pairs = F.array(
        F.struct(F.col(a).alias(node), F.col(b).alias(nbr)),
        F.struct(F.col(b).alias(node), F.col(a).alias(nbr)),
    )
    return links.select(F.explode(pairs).alias("_p")).select(f"_p.{node}", f"_p.{nbr}")


def numbered(edges: DataFrame, src: str, dst: str) -> tuple[DataFrame, DataFrame]:
    """The nodes as ``id`` and ``number``, numbered in the order of their ids, and the
    edges between these numbers. Jobs that move edges many times move far fewer
    bytes with numbers than with ids."""
    nodes = edges.select(F.explode(F.array(src, dst)).alias("id")).distinct().orderBy("id")
    nodes = nodes.select("id", F.monotonically_increasing_id().alias("number")).checkpoint()
    start = nodes.select(F.col("id").alias(src), F.col("number").alias("_src"))
    end = nodes.select(F.col("id").alias(dst), F.col("number").alias("_dst"))
    return nodes, edges.join(start, src).join(end, dst).select(F.col("_src").alias(src), F.col("_dst").alias(dst))


def degrees(links: DataFrame) -> DataFrame:
    """Number of distinct neighbours of each node of the simple graph."""
    return both_directions(links).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def reciprocal_pairs(edges: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Unordered pairs listed in both directions. Each distinct directed pair
    votes for its unordered pair with a direction bit; pairs seen in both
    directions have two distinct bits. One aggregation, no self-join."""
    directed = edges.where(F.col(src) != F.col(dst)).select(
        F.least(src, dst).alias("user_a"),
        F.greatest(src, dst).alias("user_b"),
        (F.col(src) < F.col(dst)).alias("forward"),
    )
    return (
        directed.groupBy("user_a", "user_b")
        .agg(F.min("forward").alias("lo"), F.max("forward").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("user_a", "user_b")
    )


def connected_components(edges: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Smallest node id of each node's connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014): every node is
    re-linked to the smallest id it knows, which converges in a logarithmic
    number of rounds. Each step is a grouped minimum plus a join keyed by node.
    A node of very high degree costs one partial minimum per task. The minima
    are checkpointed before the join, so that adaptive execution can split the
    links of such a node. Nodes are every id in either column; a self-link only
    makes its node present."""
    nodes = edges.select(F.explode(F.array(src, dst)).alias("n")).distinct()
    links = undirected_edges(edges, src, dst).select(F.col("a").alias("u"), F.col("b").alias("v"))
    links = links.checkpoint()
    changed = True
    while changed:
        links, changed_large = _large_star(links)
        links, changed_small = _small_star(links)
        changed = changed_large or changed_small
    # After convergence every edge joins a node (v) to its component's minimum (u).
    labels = links.groupBy("v").agg(F.min("u").alias("component"))
    return nodes.join(labels, nodes["n"] == labels["v"], "left").select(
        F.col("n").alias("user_id"), F.coalesce("component", "n").alias("component")
    )


def _neighbour_min(links: DataFrame) -> DataFrame:
    both = both_directions(links, "u", "v", ("u", "v"))
    return both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m")
    )


def _large_star(links: DataFrame) -> tuple[DataFrame, int]:
    """Link every larger neighbour v of u to the minimum of u's closed neighbourhood."""
    both = both_directions(links, "u", "v", ("u", "v"))
    mins = _neighbour_min(links).checkpoint()
    out = (
        both.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.least("m", "v").alias("u"), F.greatest("m", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    ).checkpoint()
    return out, _differs(out, links)


def _small_star(links: DataFrame) -> tuple[DataFrame, int]:
    """Link u and every smaller neighbour of u to the minimum of them."""
    both = both_directions(links, "u", "v", ("u", "v"))
    smaller = both.where(F.col("v") < F.col("u"))
    mins = smaller.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    relinked = smaller.join(mins, "u").select(F.col("m").alias("x"), F.col("v").alias("y"))
    anchors = mins.select(F.col("m").alias("x"), F.col("u").alias("y"))
    out = (
        relinked.unionByName(anchors)
        .select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    ).checkpoint()
    return out, _differs(out, links)


def _differs(a: DataFrame, b: DataFrame) -> int:
    """1 when the two edge sets differ, else 0 (each side scanned at most once)."""
    if a.join(b, ["u", "v"], "left_anti").limit(1).count():
        return 1
    return b.join(a, ["u", "v"], "left_anti").limit(1).count()


def triangle_counts(links: DataFrame) -> DataFrame:
    """Triangles through each node of a simple undirected graph (links a < b).

    Links are oriented from the lower-ranked to the higher-ranked endpoint,
    rank being (degree, id). Each node's forward list then holds at most
    sqrt(2m) neighbours, however skewed the degrees, so collecting it is
    bounded. A triangle is found exactly once, at its lowest-ranked link
    (u, v), as a common member of the forward lists of u and v."""
    deg = degrees(links).checkpoint()
    ranked = (
        links.join(deg.select(F.col("node").alias("a"), F.col("degree").alias("da")), "a")
        .join(deg.select(F.col("node").alias("b"), F.col("degree").alias("db")), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    ).checkpoint()
    forward = oriented.groupBy("u").agg(F.collect_set("v").alias("out")).checkpoint()
    with_u = oriented.join(forward, "u")
    with_v = with_u.join(
        forward.select(F.col("u").alias("v"), F.col("out").alias("out_v")), "v"
    )
    closing = with_v.select(
        "u", "v", F.explode(F.array_intersect("out", "out_v")).alias("w")
    )
    members = closing.select(F.explode(F.array("u", "v", "w")).alias("node"))
    per_node = members.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return deg.select("node").join(per_node, "node", "left").select(
        F.col("node").alias("user_id"), F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def pagerank(
    edges: DataFrame,
    src: str = "user_id",
    dst: str = "friend_id",
    damping: float = 0.85,
    tol: float = 1e-9,
) -> DataFrame:
    """Stationary PageRank of the directed graph of distinct, non-self edges.

    Rank mass of nodes without out-edges is spread evenly over all nodes, so
    ranks sum to 1. Each iteration is one join of ranks with the lists of
    out-edges, and one aggregation by target, all by node numbers. It ends when the L1 change falls below ``tol``. Ranks are checkpointed every iteration: each step's plan holds
    the previous ranks twice (as senders and as the base of the new ranks), so
    an uncut plan would double in size every step."""
    names, edges = numbered(edges, src, dst)
    links = edges.where(F.col(src) != F.col(dst)).groupBy(F.col(src).alias("s")).agg(F.collect_set(dst).alias("to")).checkpoint()
    outdeg = links.select("s", F.size("to").alias("out"))
    nodes = names.select(F.col("number").alias("node"))
    nodes = nodes.join(outdeg, nodes["node"] == outdeg["s"], "left").select(
        "node", F.coalesce("out", F.lit(0)).alias("out")
    ).checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", "out", F.lit(1.0 / max(n, 1)).alias("rank"))
    dangling = nodes.where(F.col("out") == 0).count() / max(n, 1)
    delta = tol if n else 0.0
    while delta >= tol:
        sending = ranks.where(F.col("out") > 0).select(
            F.col("node").alias("s"), (F.col("rank") / F.col("out")).alias("c")
        )
        share = links.join(sending, "s").select(F.explode("to").alias("d"), "c").groupBy("d").agg(F.sum("c").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(share, ranks["node"] == share["d"], "left").select(
            "node", "out", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("prev"),
        ).checkpoint()
        # One pass gives the change and the next iteration's dangling mass.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("prev"))),
            F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.select("node", "out", "rank")
    return names.join(ranks, names["number"] == ranks["node"]).select(F.col("id").alias("user_id"), "rank")


def friend_suggestions(links: DataFrame, k: int = 5, hub_degree: int = 256) -> DataFrame:
    """For each user, the ``k`` not-yet-linked users sharing the most linked
    users with them (ties to the smaller id), with the number shared.

    The count of shared neighbours of u and v splits into light ones (degree
    at most ``hub_degree``) and hubs. Light neighbours list their pairs of
    neighbours directly: at most ``hub_degree ** 2`` pairs each. Hubs never
    list pairs. Instead each user's hub set is kept as a small sorted array
    (a graph with m links has fewer than 2m / hub_degree hubs), and users are
    grouped into classes by hub set:

    - a candidate reached through a light neighbour adds the size of the
      intersection of the two hub sets to its light count;
    - a candidate reached only through hubs scores the size of the
      intersection of u's hub set with its class's hub set. From each class u
      needs only the first ``k`` + (members u must skip) ids, and class
      positions come from a distributed ranking, so no class is gathered in
      one task.

    The result is exact."""
    nodes, links = numbered(links, "a", "b")
    # Each directed link with the degree of its far end, written once to the
    # checkpoint folder: every later step reads it instead of recomputing it.
    adj = both_directions(links).select(F.col("node").alias("u"), F.col("nbr").alias("w"))
    deg = adj.groupBy("u").agg(F.count(F.lit(1)).alias("degree"))
    adj = adj.join(deg.select(F.col("u").alias("w"), F.col("degree").alias("w_degree")), "w").checkpoint()
    linked = adj.select("u", F.col("w").alias("v"))

    # Each user's hubs as a sorted array (bounded by the number of hubs).
    hub_sets = (
        adj.where(F.col("w_degree") > hub_degree)
        .groupBy("u")
        .agg(F.array_sort(F.collect_list("w")).alias("hubs"))
        .checkpoint()
    )

    # Light wedges u - w - v with w of bounded degree. Sharing is mutual, so each
    # pair of users is counted and scored once, as u < v.
    light_adj = adj.where(F.col("w_degree") <= hub_degree).select("u", "w")
    wedges = light_adj.join(light_adj.select(F.col("u").alias("v"), "w"), "w").where(F.col("u") < F.col("v"))
    light = wedges.groupBy("u", "v").agg(F.count(F.lit(1)).alias("light"))
    light = light.join(linked.where(F.col("u") < F.col("v")), ["u", "v"], "left_anti")

    # Candidates reached through a light neighbour: exact total score.
    light = (
        light.join(hub_sets, "u", "left")
        .join(hub_sets.select(F.col("u").alias("v"), F.col("hubs").alias("v_hubs")), "v", "left")
        .select(
            "u", "v",
            (F.col("light") + F.coalesce(F.size(F.array_intersect("hubs", "v_hubs")), F.lit(0))).alias("mutual"),
            (F.col("hubs").isNotNull() & F.col("v_hubs").isNotNull()).alias("both_have_hubs"),
        )
        .checkpoint()
    )
    ends = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))
    light = light.select(ends.alias("_p"), "mutual", "both_have_hubs").select("_p.*", "mutual", "both_have_hubs")

    # Candidates reached only through hubs, by hub-set class.
    classes = hub_sets.select(F.col("u").alias("v"), F.col("hubs").alias("sig"))
    sig_key = F.array_join(F.col("sig").cast("array<string>"), ",")
    members = positions_within_groups(classes.withColumn("sig_key", sig_key), "sig_key", "v")
    class_hubs = classes.select("sig").distinct().withColumn("sig_key", sig_key)
    hub_in_class = class_hubs.select("sig_key", "sig", F.explode("sig").alias("h"))
    user_hub = hub_sets.select("u", "hubs", F.explode("hubs").alias("h"))
    reach = user_hub.join(hub_in_class, "h").select("u", "hubs", "sig_key", "sig").distinct()
    # Members of a class that u must skip: itself, its neighbours and the
    # candidates already scored through light neighbours. No pair is in two of these.
    skip = linked.unionByName(hub_sets.select("u", F.col("u").alias("v"))).unionByName(
        light.where("both_have_hubs").select("u", "v")
    )
    skipped = (
        skip.join(members.select("v", "sig_key"), "v")
        .groupBy("u", "sig_key")
        .agg(F.count(F.lit(1)).alias("skipped"))
    )
    wanted = reach.join(skipped, ["u", "sig_key"], "left").select(
        "u", "sig_key",
        F.size(F.array_intersect("hubs", "sig")).alias("mutual"),
        F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("skipped", F.lit(0)))).alias("position"),
    )
    picked = wanted.withColumn("position", F.col("position").cast("long")).join(
        members.select("sig_key", "position", "v"), ["sig_key", "position"]
    )
    scored_hubs = picked.join(skip, ["u", "v"], "left_anti").select("u", "v", F.col("mutual").cast("long"))

    # Each task keeps the best k it has of a user before they are shuffled. Slices
    # of a user's candidates would leave it little to drop, so there is only one.
    candidates = light.select("u", "v", "mutual").unionByName(scored_hubs)
    ranked = top_k_per_group(
        candidates, ["u"], [F.col("mutual").desc(), F.col("v").asc()], k, ["v"], buckets=1
    )
    users = nodes.select(F.col("number").alias("u"), F.col("id").alias("user_id"))
    suggested = nodes.select(F.col("number").alias("v"), F.col("id").alias("suggested_id"))
    return ranked.join(users, "u").join(suggested, "v").select(
        "user_id", "rank", "suggested_id", F.col("mutual").cast("long")
    )
