"""Comparison of cohorts against plain NumPy versions on small invented cells."""

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import comparison as C


@pytest.fixture(scope="module")
def rows():
    """Two cohorts with ties, gaps, a constant feature and one that a cohort lacks (values made up for the test)."""
    rng = np.random.default_rng(3)
    out = []
    for cohort, n, shift in (("primary", 23, 0.0), ("external", 17, 2.0)):
        for i in range(n):
            duration, event = float(rng.integers(1, 9)), int(rng.integers(0, 2))
            for k, feature in enumerate(["A", "B", "C", "D", "CONST", "PRIMARY_ONLY"]):
                value = round(float(rng.normal(5 + k + shift, 1 + k / 2)), 1)
                value = 4.0 if feature == "CONST" else value
                if feature == "PRIMARY_ONLY" and cohort == "external" or rng.random() < 0.1:
                    value = None
                out.append((cohort, f"{cohort}{i}", feature, value, duration, event))
    return pd.DataFrame(out, columns=["cohort", "sample_id", "feature", "value", "duration", "event"])


@pytest.fixture(scope="module")
def cells(spark, rows):
    schema = "cohort string, sample_id string, feature string, value double, duration double, event int"
    return spark.createDataFrame([tuple(None if x != x else x for x in r) for r in rows.itertuples(index=False)], schema)


def values(rows, cohort, feature):
    return rows[(rows.cohort == cohort) & (rows.feature == feature)].value.dropna().to_numpy(float)


def test_distance_is_the_largest_gap_between_shares(cells, rows):
    found = {r.feature: r for r in C.distribution_distance(cells).collect()}
    assert set(found) == {"A", "B", "C", "D", "CONST"} and found["CONST"].distance == 0
    for feature in "ABCD":
        z = [(v - v.mean()) / v.std() for v in (values(rows, c, feature) for c in ("primary", "external"))]
        gaps = [abs((z[0] <= x).mean() - (z[1] <= x).mean()) for x in np.concatenate(z)]
        assert abs(found[feature].distance - max(gaps)) < 1e-12
        assert (found[feature].n_primary, found[feature].n_external) == tuple(map(len, z))


def test_distance_ignores_units_of_the_platform(cells):
    from pyspark.sql import functions as F

    moved = cells.withColumn("value", F.when(F.col("cohort") == "external", F.col("value") * 3 + 7).otherwise(F.col("value")))
    before, after = ({r.feature: r.distance for r in C.distribution_distance(x).collect()} for x in (cells, moved))
    assert before.keys() == after.keys() and all(abs(before[f] - after[f]) < 1e-12 for f in before)


def test_a_scaled_copy_of_a_cohort_has_no_distance(spark):
    rng = np.random.default_rng(4)
    values = [round(float(v), 2) for v in rng.normal(5, 2, 200)]
    both = [("primary", f"p{i}", "A", v) for i, v in enumerate(values)] + [("external", f"e{i}", "A", v * 0.37 + 11) for i, v in enumerate(values)]
    cells = spark.createDataFrame(both, "cohort string, sample_id string, feature string, value double")
    assert C.distribution_distance(cells).first().distance < 1e-12


def test_platform_effects_solve_the_posterior_equations(cells, rows):
    cohorts, features = ("primary", "external"), "ABCD"
    z, pooled = {}, {}
    for f in features:
        both = [values(rows, c, f) for c in cohorts]
        a = np.concatenate(both).mean()
        s = np.sqrt(np.concatenate([v - v.mean() for v in both]).var())
        pooled[f] = a, s
        z |= {(c, f): (v - a) / s for c, v in zip(cohorts, both)}
    effects = C.platform_effects(cells)
    found = {(r.cohort, r.feature): r for r in effects.collect()}
    assert set(found) == set(z)
    for c in cohorts:
        g, d = ([fn(z[c, f]) for f in features] for fn in (np.mean, lambda x: np.var(x, ddof=1)))
        mean_g, var_g, mean_d, var_d = np.mean(g), np.var(g, ddof=1), np.mean(d), np.var(d, ddof=1)
        shape, scale = (2 * var_d + mean_d**2) / var_d, (mean_d * var_d + mean_d**3) / var_d
        for f, gf in zip(features, g):
            r, x = found[c, f], z[c, f]
            n = len(x)
            assert abs(r["shift"] - (n * var_g * gf + r["spread"] * mean_g) / (n * var_g + r["spread"])) < 1e-9
            assert abs(r["spread"] - (scale + ((x - r["shift"]) ** 2).sum() / 2) / (n / 2 + shape - 1)) < 1e-9
    corrected = C.remove_platform_effects(cells, effects).toPandas()
    one = corrected[(corrected.cohort == "external") & (corrected.feature == "B")].dropna()
    r, (a, s) = found["external", "B"], pooled["B"]
    assert np.allclose(one.corrected, a + s * ((one.value - a) / s - r["shift"]) / np.sqrt(r["spread"]))
    assert corrected.value.isna().sum() == corrected.corrected.isna().sum() > 0


def test_one_shared_feature_keeps_finite_effects(cells):
    found = C.platform_effects(cells.where("feature = 'A'")).collect()
    assert len(found) == 2 and all(np.isfinite(r["shift"]) and r["spread"] > 0 for r in found)


def test_survival_scores_equal_the_sum_over_deaths(spark, cells, rows):
    found = {(r.cohort, r.feature): r.z for r in C.survival_scores(cells).collect()}
    assert ("primary", "CONST") not in found
    for cohort in ("primary", "external"):
        for feature in "ABCD":
            part = rows[(rows.cohort == cohort) & (rows.feature == feature)].dropna()
            score = information = 0.0
            for t in part[part.event == 1].duration.unique():
                risk, dead = part[part.duration >= t].value, part[(part.duration == t) & (part.event == 1)].value
                score += dead.sum() - len(dead) * risk.mean()
                information += len(dead) * risk.var(ddof=0)
            assert abs(found[cohort, feature] - score / np.sqrt(information)) < 1e-9


def test_findings_need_both_cohorts_and_one_direction(spark):
    features = spark.createDataFrame([(f,) for f in ("same", "opposite", "weak", "untested")], "feature string")
    z = {"same": (5.0, 4.0), "opposite": (5.0, -4.0), "weak": (5.0, 1.0)}
    rows = [(c, f, x) for f, pair in z.items() for c, x in zip(("primary", "external"), pair)]
    from cohortlab.functions.stats import chi2_log_sf

    scores = spark.createDataFrame(rows, "cohort string, feature string, z double").withColumn("log_p", chi2_log_sf("z", 1))
    scores = scores.withColumn("log_p", chi2_log_sf(scores.z * scores.z, 1))
    found = {r.feature: r for r in C.confirmed_effects(features, scores).collect()}
    assert {f: r.confirmed for f, r in found.items()} == {"same": True, "opposite": False, "weak": False, "untested": False}
    assert abs(found["weak"].p_external - 0.3173105) < 1e-6 and found["untested"].p_adj is None


def test_nearest_centroid_by_rank_correlation(spark):
    genes, rng = list("ABCDEF"), np.random.default_rng(1)
    centres = {x: rng.normal(size=6).round(1) for x in ("L2", "L1", "L3")}
    centres["L0"] = centres["L1"]  # a tie: the alphabetically first label wins
    samples = {f"s{i}": rng.integers(0, 4, 6).astype(float) for i in range(12)} | {"flat": np.ones(6)}
    cells = spark.createDataFrame([(s, g, float(x)) for s, v in samples.items() for g, x in zip(genes, v)] + [("one", "A", 1.0)], "sample_id string, feature string, z double")
    centroids = spark.createDataFrame([(c, g, float(x)) for c, v in centres.items() for g, x in zip(genes, v)], "label string, feature string, centre double")
    found = {r.sample_id: r for r in C.nearest_centroids(cells, centroids).collect()}
    assert found.keys() == samples.keys() - {"flat"}
    ranks = lambda v: pd.Series(v).rank()
    for s, r in found.items():
        by_label = {c: ranks(samples[s]).corr(ranks(v)) for c, v in centres.items()}
        order = sorted(by_label.values(), reverse=True)
        assert abs(r.correlation - order[0]) < 1e-12 and abs(r.margin - (order[0] - order[1])) < 1e-12
        assert r.predicted == min(c for c in by_label if by_label[c] > order[0] - 1e-12)


def test_class_shares_of_a_shifted_cohort(spark):
    rng, trained, true = np.random.default_rng(0), [0.5, 0.3, 0.2], np.array([0.1, 0.3, 0.6])
    classes = rng.choice(3, 400, p=true)
    x = 2.5 * classes + rng.normal(size=400)
    likelihood = np.exp(-((x[:, None] - 2.5 * np.arange(3)) ** 2) / 2)
    p = likelihood * trained
    p /= p.sum(axis=1, keepdims=True)
    rows = spark.createDataFrame([(x.tolist(),) for x in p], "probability array<double>")
    shares = C.shifted_shares(rows, trained)
    q = np.array(trained)
    while True:
        w = p * q / trained
        new = (w / w.sum(axis=1, keepdims=True)).mean(axis=0)
        moved, q = abs(new - q).max(), new
        if moved <= 1e-6:
            break
    assert np.allclose(shares, q, atol=1e-9) and abs(q - true).max() < 0.08
    again = np.array([r.w for r in rows.select(C.reweighted(rows.probability, trained, shares).alias("w")).collect()])
    assert np.allclose(again.sum(axis=1), 1)
    assert C.shifted_shares(rows.limit(0), trained) == trained
