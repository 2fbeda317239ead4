"""Graph jobs on random small graphs against brute force."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewmart.operators.graph import connected_components, friend_suggestions, pagerank, triangle_counts, undirected_edges

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from([f"n{i:02d}" for i in range(14)] + ["A", "Z", "a"])
edge_lists = st.lists(st.tuples(names, names), min_size=1, max_size=60)


def _adjacency(rows):
    adj = defaultdict(set)
    for a, b in rows:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def brute_suggestions(rows, k=5):
    adj = _adjacency(rows)
    out = {}
    for u in adj:
        mutual = Counter()
        for w in adj[u]:
            for v in adj[w]:
                if v != u and v not in adj[u]:
                    mutual[v] += 1
        ranked = sorted(mutual.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for rank, (v, m) in enumerate(ranked, start=1):
            out[(u, rank)] = (v, m)
    return out


@SETTINGS
@given(edge_lists, st.sampled_from([1, 2, 3, 100]))
def test_suggestions_match_brute_force(spark, rows, hub_degree):
    edges = spark.createDataFrame(rows, "user_id string, friend_id string")
    got = friend_suggestions(undirected_edges(edges), hub_degree=hub_degree).collect()
    got = {(r["user_id"], r["rank"]): (r["suggested_id"], r["mutual"]) for r in got}
    assert got == brute_suggestions(rows)


@pytest.mark.parametrize("hub_degree", [1, 100])
def test_suggestions_pass_over_missing_ids_and_repeats(spark, hub_degree):
    rows = [("a", "b"), ("b", "a"), ("a", "b"), ("b", "c"), ("c", "c"), ("c", "d"), ("b", "d"), ("d", "e")]
    odd = [("a", None), (None, "c"), (None, None)]
    edges = spark.createDataFrame(rows + odd, "user_id string, friend_id string")
    got = friend_suggestions(undirected_edges(edges), hub_degree=hub_degree).collect()
    assert {(r["user_id"], r["rank"]): (r["suggested_id"], r["mutual"]) for r in got} == brute_suggestions(rows)


def test_users_sharing_a_friend_are_kept_as_one_pair(spark, monkeypatch):
    n, kept = 40, []
    edges = spark.createDataFrame([("centre", f"n{i:02d}") for i in range(n)], "user_id string, friend_id string")
    checkpoint = type(edges).checkpoint

    def recorded(table):
        kept.append(checkpoint(table))
        return kept[-1]

    monkeypatch.setattr(type(edges), "checkpoint", recorded)
    assert friend_suggestions(undirected_edges(edges)).count() == 5 * n
    assert max(table.count() for table in kept) == n * (n - 1) // 2


@SETTINGS
@given(edge_lists)
def test_triangles_and_components_match_brute_force(spark, rows):
    edges = spark.createDataFrame(rows, "user_id string, friend_id string")
    adj = _adjacency(rows)
    want_tri = Counter()
    for a in adj:
        for b in adj[a]:
            for c in adj[a] & adj[b]:
                if a < b < c:
                    want_tri.update([a, b, c])
    got_tri = {r["user_id"]: r["triangles"] for r in triangle_counts(undirected_edges(edges)).collect()}
    assert got_tri == {n: want_tri.get(n, 0) for n in adj}

    nodes = {x for pair in rows for x in pair}
    component = {}
    for start in sorted(nodes):
        if start in component:
            continue
        seen, stack = {start}, [start]
        while stack:
            for nxt in adj[stack.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    stack.append(nxt)
        for n in seen:
            component[n] = min(seen)
    got_cc = {r["user_id"]: r["component"] for r in connected_components(edges).collect()}
    assert got_cc == component


@pytest.mark.parametrize("job", [lambda edges: friend_suggestions(undirected_edges(edges)), lambda edges: pagerank(edges, tol=1e-3)])
def test_long_ids_are_written_once(spark, job):
    ids = [f"{i:03d}" + "x" * 5000 for i in range(200)]
    edges = spark.createDataFrame([(ids[i], ids[j]) for i in range(200) for j in (i + 1, i + 7) if j < 200], "user_id string, friend_id string")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = sum(f.stat().st_size for f in folder.rglob("part-*"))
    assert {r.user_id for r in job(edges).collect()} == set(ids)
    assert sum(f.stat().st_size for f in folder.rglob("part-*")) - before < 5 * sum(map(len, ids))
