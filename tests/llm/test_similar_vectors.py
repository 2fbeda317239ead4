import os

import numpy as np
import pyarrow as pa

from reviewmart.llm import similar_vectors as module


def brute_force(matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit @ unit.T >= 0.9


def test_recall_and_components(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 50)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 32))
    rows = [c + draw.standard_normal((n, 32)) * s for c, n, s in zip(centres, [1, 2, 5, 180] * 10, [0.1, 0.2, 0.25, 0.05] * 10, strict=True)]
    matrix = np.concatenate(rows).astype(np.float32)
    matrix[7] = matrix[9] = matrix[30]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in module.similar_vectors(table).collect()}
    linked = brute_force(matrix.astype(np.float64))
    degree = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(matrix))])
    assert (got <= degree).all() and got.sum() >= 0.95 * degree.sum()
    for i, row in found.items():
        assert row.component_id <= i and row.kept == (row.component_id == i)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 2.0]),
            (8, [2.0, 4.0]), (9, [1.0, 2.0]), (10, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]), (11, [1e300, 2e300])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in module.similar_vectors(table).collect()}
    assert found == {**{i: (0, i) for i in (1, 2, 3, 4, 5, 6, 10)}, **{i: (3, 7) for i in (7, 8, 9, 11)}, None: (0, None)}
    assert module.similar_vectors(table.limit(0)).count() == 0


def test_recall_on_tables(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    rows = table.orderBy("vec_id").collect()
    degree = brute_force(np.array([r.embedding for r in rows], float)).sum(axis=1) - 1
    found = {r.vec_id: r.n_links for r in module.similar_vectors(table).collect()}
    assert sum(found.values()) >= 0.9 * degree.sum()


def test_recall_of_pairs_near_the_limit_in_a_large_table(spark):
    """Each of 1000 vectors among 150,000 random ones has a partner at a cosine of 0.905."""
    draw = np.random.default_rng(5)
    matrix = draw.standard_normal((150_000, 64))
    first = matrix[:1000] / np.linalg.norm(matrix[:1000], axis=1, keepdims=True)
    aside = draw.standard_normal((1000, 64))
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    matrix = np.concatenate([matrix, 0.905 * first + np.sqrt(1 - 0.905**2) * aside])
    rows = pa.table({"vec_id": np.arange(len(matrix)), "embedding": pa.FixedSizeListArray.from_arrays(matrix.ravel(), 64).cast(pa.list_(pa.float64()))})
    found = module.similar_vectors(spark.createDataFrame(rows)).where("vec_id >= 150000 and component_id = vec_id - 150000")
    assert found.count() >= 970


def test_neighbours_meet_across_partitions(spark):
    """Rows of one pass in an order where only neighbours are linked, over partitions of all sizes."""
    angle = np.arange(8) * 0.4
    rows = [(0, i, np.array([np.cos(x), np.sin(x)]).tobytes()) for i, x in enumerate(angle)]
    cuts = [0, 1, 1, 2, 5, 8]
    parts = [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    spread = spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda part: part)
    table = spark.createDataFrame(spread, "pass int, id long, vector binary")
    met = table.mapInArrow(module._neighbours(2, 0.9), module._MET).checkpoint()
    inside = {(r.a, r.b) for r in met.where("a is not null").collect()}
    across = {(r.a, r.b) for r in module._links_across(met, 2, 0.9).collect()}
    group = list(range(8))
    for a, b in sorted(inside | across):
        group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) == 1 and not any(a < 5 <= b for a, b in inside)
