import math

import numpy as np
from pyspark.sql import functions as F

from cohortlab.operators.embedding import approximate_knn_edges, block_pairs, fuzzy_weights, knn_edges, symmetric_graph


def brute_knn(ids, vecs, k):
    out = {}
    for i, a in enumerate(ids):
        cand = []
        for j, b in enumerate(ids):
            if a == b:
                continue
            d = float(np.sqrt(((np.asarray(vecs[i]) - np.asarray(vecs[j])) ** 2).sum())) if len(vecs[i]) else 0.0
            cand.append((round(d, 9), b))
        out[a] = [b for _, b in sorted(cand)[:k]]
    return out


def rows_df(spark, ids, vecs):
    return spark.createDataFrame([(i, [float(x) if x is not None else None for x in v]) for i, v in zip(ids, vecs)],
                                 "subject_id string, z array<double>")


def neighbours(edges):
    got = {}
    for r in edges.orderBy("a", "rank").collect():
        got.setdefault(r.a, []).append(r.b)
    return got


def test_knn_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    ids = [f"s{i:03d}" for i in range(57)]
    # Coarse grid values give many tied distances, resolved by id.
    vecs = rng.integers(0, 3, size=(57, 3)).astype(float).tolist()
    edges = knn_edges(rows_df(spark, ids, vecs), k=5, block_rows=8)
    want = brute_knn(ids, vecs, 5)
    assert neighbours(edges) == want


def test_distant_groups_are_skipped_and_neighbours_stay_exact(spark):
    # Three groups far apart, made up for the test.
    rng = np.random.default_rng(4)
    ids = [f"s{i:03d}" for i in range(90)]
    vecs = (rng.normal(size=(90, 2)) + 100.0 * (np.arange(90) % 3)[:, None]).tolist()
    assert neighbours(knn_edges(rows_df(spark, ids, vecs), k=4, block_rows=10)) == brute_knn(ids, vecs, 4)
    centres, reach = np.array([[0.0], [10.0], [11.0]]), np.array([1.0, 1.0, 1.0])
    assert block_pairs(centres, np.array([1.0, 1.0, 1.0]), np.arange(3), reach) == [(0, 0), (1, 1), (1, 2), (2, 2)]
    assert block_pairs(centres, np.ones(3), np.arange(3), np.array([np.inf, 1.0, 1.0]))[:3] == [(0, 0), (0, 1), (0, 2)]


def test_random_partitions_find_most_neighbours_of_rows_without_groups(spark):
    x = np.random.default_rng(6).normal(size=(3000, 10))
    x[:900] = x[0]  # copies of one row, made up for the test
    ids = [f"s{i:04d}" for i in range(3000)]
    d = np.sqrt(((x[900:, None] - x[None]) ** 2).sum(axis=2))
    d[np.arange(2100), np.arange(900, 3000)] = np.inf
    furthest = np.sort(d, axis=1)[:, 9]
    found = approximate_knn_edges(rows_df(spark, ids, x), k=10, trees=12, block_rows=250).toPandas()
    assert found.groupby("a").size().eq(10).all() and found[found.a < "s0900"].distance.max() < 1e-6
    others = found[found.a >= "s0900"]
    near = others.distance.to_numpy() <= furthest[others.a.str[1:].astype(int) - 900] + 1e-6
    assert near.mean() > 0.9


def test_knn_null_values_count_as_zero(spark):
    ids = ["a", "b", "c", "d"]
    vecs = [[1.0, None], [1.0, 0.0], [5.0, 5.0], [0.0, 0.0]]
    got = neighbours(knn_edges(rows_df(spark, ids, vecs), k=1, block_rows=2))
    assert got["a"] == ["b"] and got["b"] == ["a"]


def test_knn_of_empty_panel_takes_smallest_ids(spark):
    ids = [f"s{i}" for i in range(6)]
    edges = knn_edges(rows_df(spark, ids, [[] for _ in ids]), k=2, block_rows=4)
    got = neighbours(edges)
    assert got["s0"] == ["s1", "s2"] and got["s3"] == ["s0", "s1"]
    assert edges.agg(F.max("distance")).first()[0] == 0.0


def test_fuzzy_weights_sum_to_log2_k(spark):
    rng = np.random.default_rng(3)
    ids = [f"s{i:02d}" for i in range(30)]
    vecs = rng.normal(size=(30, 4)).tolist()
    k = 6
    w = fuzzy_weights(knn_edges(rows_df(spark, ids, vecs), k=k), k=k)
    sums = [r.s for r in w.groupBy("a").agg(F.sum("w").alias("s")).collect()]
    assert all(abs(s - math.log2(k)) < 1e-6 for s in sums)
    g = symmetric_graph(w)
    assert g.where(F.col("a") >= F.col("b")).count() == 0
    assert g.agg(F.max("weight")).first()[0] <= 1.0


def test_layout_keeps_neighbours_together(spark, tmp_path):
    from cohortlab.operators.embedding import layout, pca_2d

    rng = np.random.default_rng(5)
    centres = rng.normal(scale=6.0, size=(3, 5))
    ids, vecs, cluster = [], [], {}
    for c in range(3):
        for i in range(12):
            sid = f"c{c}_{i:02d}"
            ids.append(sid)
            vecs.append((centres[c] + rng.normal(scale=0.5, size=5)).tolist())
            cluster[sid] = c
    rows = rows_df(spark, ids, vecs)
    graph = symmetric_graph(fuzzy_weights(knn_edges(rows, k=5), k=5))
    coords, _ = pca_2d(rows)
    start = coords.select(F.col("subject_id").alias("id"), "x", "y")

    def write_back(df, epoch):
        path = str(tmp_path / f"epoch_{epoch}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    final = layout(start, graph, 15, write_back, seed=1)
    pts = {r.id: (r.x, r.y) for r in final.collect()}
    assert set(pts) == set(ids) and all(np.isfinite(v).all() for v in pts.values())
    same = 0
    for a in ids:
        near = sorted((np.hypot(pts[a][0] - pts[b][0], pts[a][1] - pts[b][1]), b) for b in ids if b != a)[:5]
        same += sum(cluster[b] == cluster[a] for _, b in near)
    assert same / (5 * len(ids)) >= 0.9
