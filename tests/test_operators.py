"""Operators without DuckDB SQL of the same result, checked against brute-force answers,
exact counts or held-out accuracy on small inputs."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewmart.operators.graph import connected_components, pagerank, triangle_counts, undirected_edges
from reviewmart.operators.reviews import latest_versions
from reviewmart.operators.terms import term_counts
from reviewmart.operators.topk import top_k_per_group
from reviewmart.plans import models, reviews
from reviewmart.plans.warehouse import business_with_checkins
from reviewmart.sources import read_source
from reviewmart.streaming import loads
from tests.compare import duck


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def _edges(spark, rows):
    return spark.createDataFrame(rows, "user_id string, friend_id string")


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark, small):
    edges = read_source(spark, small, "friend_edge")
    rows = [(r[0], r[1]) for r in edges.collect()]
    got = {r["user_id"]: r["component"] for r in connected_components(edges).collect()}
    assert got == _brute_components(rows)


def test_components_on_a_path_and_a_self_link(spark):
    # A long path needs several rounds; "z" only links to itself.
    rows = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("z", "z"), ("b", "a"), ("a", "b")]
    got = {r["user_id"]: r["component"] for r in connected_components(_edges(spark, rows)).collect()}
    assert got["n20"] == "n00" and got["z"] == "z" and got["b"] == "a"


def test_triangles_match_brute_force(spark, small):
    edges = read_source(spark, small, "friend_edge")
    links = {tuple(sorted((r[0], r[1]))) for r in edges.collect() if r[0] != r[1]}
    adj = defaultdict(set)
    for a, b in links:
        adj[a].add(b)
        adj[b].add(a)
    want = Counter()
    for a, b in links:
        for c in adj[a] & adj[b]:
            if c > b:
                want.update([a, b, c])
    got = {r["user_id"]: r["triangles"] for r in triangle_counts(undirected_edges(edges)).collect()}
    assert set(got) == set(adj)
    assert all(got[n] == want.get(n, 0) for n in adj)


def test_pagerank_matches_power_iteration(spark, small):
    edges = read_source(spark, small, "friend_edge")
    rows = [(r[0], r[1]) for r in edges.collect()]
    nodes = sorted({x for pair in rows for x in pair})
    out = defaultdict(set)
    for a, b in rows:
        if a != b:
            out[a].add(b)
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(300):
        dangling = sum(rank[v] for v in nodes if not out[v])
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                new[b] += 0.85 * rank[a] / len(out[a])
        rank = new
    got = {r["user_id"]: r["rank"] for r in pagerank(edges).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[v] - rank[v]) for v in nodes) < 1e-7


def test_top_k_matches_sort(spark):
    rows = [(g, i, (i * 37) % 11) for g in ("a", "b", "c") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, id int, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 5, ["id"], buckets=4)
    got = {(r["g"], r["rank"]): r["id"] for r in got.collect()}
    for g in ("a", "b", "c"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        assert [got[(g, k)] for k in range(1, 6)] == [r[1] for r in ordered]


def test_latest_version_ignores_arrival_order(spark):
    import datetime as dt

    # Made-up versions of two reviews: an edit, a NULL date and a lone row.
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [("r1", "u", "b", 1.0, 1, 0, 0, "old", t1), ("r1", "u", "b", 5.0, 9, 0, 0, "new", t2),
            ("r1", "u", "b", 3.0, 2, 0, 0, "none", None), ("r2", "u", "b", 2.0, 1, 0, 0, "x", None)]
    schema = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date timestamp_ntz"
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, schema).repartition(3)
        got = {r["review_id"]: (r["stars"], r["text"]) for r in latest_versions(df, carry=("text",)).collect()}
        assert got == {"r1": (5.0, "new"), "r2": (2.0, "x")}


def test_business_with_checkins_keeps_every_business(spark):
    import datetime as dt

    wide = spark.createDataFrame([("b0", "zero"), ("b1", "one"), ("b3", "three")], "business_id string, name string")
    d = dt.date(2020, 1, 1)
    checkins = spark.createDataFrame(
        [("b1", d), ("b3", d), ("b3", d), ("b3", None), ("ghost", d)], "business_id string, checkin_date date"
    )
    got = Counter((r["business_id"], r["checkin_date"]) for r in business_with_checkins(wide, checkins).collect())
    assert got == Counter({("b0", None): 1, ("b1", d): 1, ("b3", d): 2, ("b3", None): 1})


def test_approx_distinct_within_bounds(spark, small):
    exact = dict(duck(small).execute(
        "SELECT business_id, count(DISTINCT user_id) FROM review GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reviews.approx_distinct_reviewers(spark, small).collect()}
    assert set(got) == set(exact)
    for key, want in exact.items():
        if want < 20:
            assert abs(got[key] - want) <= 1
        else:
            assert abs(got[key] - want) <= 0.05 * want


def test_heavy_hitters_within_bounds(spark, small):
    con = duck(small)
    n = con.execute("SELECT count(*) FROM review").fetchone()[0]
    exact = dict(con.execute("SELECT business_id, count(*) FROM review GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reviews.approx_most_reviewed_businesses(spark, small).collect()}
    for key, count in exact.items():
        if count > 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_length_quantiles_within_rank_error(spark, small):
    con = duck(small)
    lengths = defaultdict(list)
    rows = con.execute(
        "SELECT stars, length(text) FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY "
        "date DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, "
        "cool DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST) AS rn FROM review) WHERE rn = 1"
    ).fetchall()
    for stars, length in rows:
        lengths[stars].append(length)
    for r in reviews.approx_review_length_quantiles(spark, small).collect():
        values = sorted(lengths[r["stars"]])
        assert r["n"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_star_model_beats_the_commonest_rating(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    past = read_source(spark, source, "past_review")
    scored = models.score_stars(past, read_source(spark, source, "review").limit(50)).cache()
    assert scored.where("source = 'past_review'").count() == past.count() and scored.where("source = 'review'").count() == 50
    held = scored.where("held_out").join(past.select("review_id", "stars"), "review_id").groupBy("stars").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("stars")).alias("hits")).collect()
    total = sum(r["n"] for r in held)
    assert total > 1000 and all(r["stars"] is not None for r in held)
    assert sum(r["hits"] for r in held) / total >= max(r["n"] for r in held) / total + 0.2


def test_star_model_without_rated_reviews(spark):
    rows = spark.createDataFrame([("r1", None, None)], "review_id string, text string, stars double")
    assert [tuple(r) for r in models.score_stars(rows, rows).collect()] == [
        ("past_review", "r1", 3.0, False), ("review", "r1", 3.0, False)]


def test_recommendations_beat_popularity(spark):
    # Made-up tastes: each user reviews businesses of one of four kinds, and one that everybody knows.
    pick = random.Random(2)
    reviewed = {f"u{i}": set(pick.sample([f"b{i % 4}-{j}" for j in range(15)], 8)) | {"popular"} for i in range(200)}
    held = {user: min(some - {"popular"}) for user, some in reviewed.items()}
    rows = [(u, b, 5.0) for u, some in reviewed.items() for b in some if b != held[u]]
    found = models.recommend(spark.createDataFrame(rows, "user_id string, business_id string, stars double"), k=7).collect()
    known = {(u, b) for u, b, _ in rows}
    assert not known & {(r.user_id, r.business_id) for r in found}
    assert sorted(r["rank"] for r in found if r.user_id == "u0") == list(range(1, 8))
    hits = sum(held[r.user_id] == r.business_id for r in found)
    common = {b for b, _ in Counter(b for _, b, _ in rows).most_common(7)}
    assert hits > 2 * sum(b in common for b in held.values()) and hits > 100


def test_recommendations_for_a_very_active_user(spark):
    # Made-up reviews: one user knows nearly every business, the others few.
    rows = [("busy", f"b{i}", 5.0) for i in range(600)] + [(f"u{i}", f"b{(i * 37 + j) % 620}", 4.0) for i in range(60) for j in range(12)]
    found = models.recommend(spark.createDataFrame(rows, "user_id string, business_id string, stars double"), k=7).collect()
    assert not {(u, b) for u, b, _ in rows} & {(r.user_id, r.business_id) for r in found}
    assert Counter(r.user_id for r in found) == {user: 7 for user in {u for u, _, _ in rows}}


def test_clusters_assign_nearest_centre(spark, small):
    rows = models.business_location_clusters(spark, small).collect()
    business = {r["business_id"]: (r["latitude"], r["longitude"])
                for r in read_source(spark, small, "business").collect()}
    centres = {r["cluster"]: (r["center_latitude"], r["center_longitude"]) for r in rows if r["cluster"] is not None}
    assert len(rows) == len(business)
    for r in rows:
        lat, lon = business[r["business_id"]]
        if lat is None or lon is None:
            assert r["cluster"] is None
            continue
        dist = {c: (lat - x) ** 2 + (lon - y) ** 2 for c, (x, y) in centres.items()}
        assert dist[r["cluster"]] <= min(dist.values()) + 1e-9


def test_stream_dedup_keeps_one_delivered_row_per_review(spark, small):
    got = loads.streaming_review_dedup(spark, small).collect()
    delivered = {(r[0], r[1], r[2], r[3]) for r in read_source(spark, small, "review")
                 .select("review_id", "user_id", "business_id", "date").collect()}
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids)) == len({d[0] for d in delivered})
    assert all(tuple(r) in delivered for r in got)


def test_watermarked_counts_never_exceed_exact(spark, small):
    got = loads.streaming_review_counts_watermarked(spark, small)
    assert got.where(F.col("reviews") <= 0).count() == 0
    total = got.agg(F.sum("reviews")).first()[0]
    assert 0 < total <= read_source(spark, small, "review").where(F.col("date").isNotNull()).count()


def test_top_terms_match_brute_force(spark, small):
    import regex

    con = duck(small)
    rows = con.execute(
        "SELECT stars, text FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY "
        "date DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST, "
        "cool DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST, text DESC) AS rn "
        "FROM review) WHERE rn = 1 AND stars IS NOT NULL"
    ).fetchall()
    occ, docs = defaultdict(Counter), defaultdict(Counter)
    for stars, text in rows:
        terms = [term.lower() for term in regex.findall(r"\p{L}+", text)]
        occ[stars].update(terms)
        docs[stars].update(set(terms))
    got = reviews.top_review_terms_by_stars(spark, small).collect()
    for stars in occ:
        ranked = sorted(occ[stars].items(), key=lambda kv: (-kv[1], kv[0]))[:50]
        mine = sorted((r for r in got if r["stars"] == stars), key=lambda r: r["rank"])
        assert [(r["term"], r["occurrences"], r["reviews"]) for r in mine] == [
            (t, n, docs[stars][t]) for t, n in ranked
        ]


def test_terms_are_not_grouped_by_document(spark):
    docs = spark.createDataFrame([(5.0, "Good, good food"), (5.0, "good"), (1.0, None)], "stars double, text string")
    counted = term_counts(docs, ["stars"])
    assert {tuple(r) for r in counted.collect()} == {(5.0, "good", 3, 2), (5.0, "food", 1, 1)}
    assert counted._jdf.queryExecution().sparkPlan().toString().count("HashAggregate(keys=") == 2
