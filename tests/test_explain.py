import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import explain as explain_module
from cohortlab.operators.explain import TreeTables, attributions, split_outputs, tree_phi
from cohortlab.operators.models import fit_model, to_features
from cohortlab.plans.study import StudyParams


def random_tree(rng, n_features, depth):
    nodes = {}
    counter = itertools.count()

    def grow(d, weight):
        nid = next(counter)
        if d == depth or weight < 2:
            nodes[nid] = {"id": nid, "prediction": float(rng.normal()), "leftChild": -1, "rightChild": -1, "split": None, "w": weight}
            return nid
        nodes[nid] = {"id": nid, "prediction": 0.0, "w": weight}
        left_w = float(rng.integers(1, weight))
        f = int(rng.integers(0, n_features))
        thr = float(rng.normal())
        lc = grow(d + 1, left_w)
        rc = grow(d + 1, weight - left_w)
        nodes[nid].update({"leftChild": lc, "rightChild": rc, "split": {"featureIndex": f, "leftCategoriesOrThreshold": [thr]}})
        return nid

    grow(0, 40.0)
    return nodes


def expected_value(nodes, x, known, nid=0):
    n = nodes[nid]
    if n["leftChild"] < 0:
        return n["prediction"]
    f = n["split"]["featureIndex"]
    thr = n["split"]["leftCategoriesOrThreshold"][0]
    if f in known:
        return expected_value(nodes, x, known, n["leftChild"] if x[f] <= thr else n["rightChild"])
    lw, rw = nodes[n["leftChild"]]["w"], nodes[n["rightChild"]]["w"]
    return (lw * expected_value(nodes, x, known, n["leftChild"]) + rw * expected_value(nodes, x, known, n["rightChild"])) / (lw + rw)


def brute_shapley(nodes, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (expected_value(nodes, x, set(s) | {i}) - expected_value(nodes, x, set(s)))
    return phi


def test_tree_kernel_matches_brute_force_shapley():
    rng = np.random.default_rng(3)
    m = 4
    for _ in range(5):
        nodes = random_tree(rng, m, 4)
        t = TreeTables(nodes, lambda n: [n["prediction"]], 1.0).arrays()
        X = rng.normal(size=(6, m))
        phi, out = tree_phi(t, X, m)
        base = float(t["expected"][0])
        for r in range(X.shape[0]):
            assert phi[r, :, 0] == pytest.approx(brute_shapley(nodes, X[r], m), abs=1e-10)
            assert base + phi[r, :, 0].sum() == pytest.approx(expected_value(nodes, X[r], set(range(m))), abs=1e-10)
            assert out[r, 0] == pytest.approx(expected_value(nodes, X[r], set(range(m))), abs=1e-12)


@pytest.mark.parametrize("kind", ["boosted_trees", "random_forest"])
@pytest.mark.parametrize("block_values, kernel_values", [(1 << 20, 1 << 21), (200, 100)])
def test_attributions_add_up_to_the_model_output(spark, tmp_path, monkeypatch, kind, block_values, kernel_values):
    # Small bounds part the rows into several blocks, and a block into several steps.
    monkeypatch.setattr(explain_module, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(explain_module, "KERNEL_VALUES", kernel_values)
    rng = np.random.default_rng(11)
    # Made-up training rows: three classes separated by the first two features.
    rows = []
    for i in range(90):
        c = i % 3
        v = rng.normal(size=4)
        v[0] += 2.0 * (c == 1)
        v[1] += 2.0 * (c == 2)
        rows.append((f"s{i}", [float(x) for x in v], c))
    df = spark.createDataFrame(rows, "subject_id string, z array<double>, code int").withColumn("features", to_features("z"))
    params = StudyParams(gbt_rounds=5, gbt_depth=3, rf_trees=6, rf_max_depth=5)
    model = fit_model(kind, df, ["a", "b", "c"], 4, params)
    path = os.path.join(str(tmp_path), "model")
    model.save(path)
    both = attributions(df.select("subject_id", "z"), model, path, ["f0", "f1", "f2", "f3"])
    shap, totals = split_outputs(both)
    sums = shap.groupBy("subject_id", "class").agg(F.sum("shap").alias("s"))
    margins = model.predict(df).select("subject_id", F.posexplode("margins" if kind == "boosted_trees" else "probability").alias("c", "margin"))
    margins = margins.withColumn("class", F.element_at(F.array(*[F.lit(x) for x in "abc"]), F.col("c") + 1))
    joined = totals.join(sums, ["subject_id", "class"]).join(margins, ["subject_id", "class"]).collect()
    assert len(joined) == 270
    assert shap.count() == 90 * 4 * 3
    for r in joined:
        assert r.base + r.s == pytest.approx(r.output, abs=1e-9)
        assert r.output == pytest.approx(r.margin, abs=1e-6)
