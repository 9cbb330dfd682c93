import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import cohort as C
from cohortlab.operators import matrix as M
from cohortlab.operators import metrics as MT
from cohortlab.operators import sampling as S
from cohortlab.operators import selection as SEL
from cohortlab.operators import survival as SV
from cohortlab.operators.scaling import Scaling, zscore_long
from cohortlab.sources.sinks import same_rows


def test_missing_share_keeps_exactly_forty_percent(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, None), (None, 4), (5, 5)], "a int, b int")
    shares = {r.column_name: (r.missing_share, r.kept) for r in C.sparse_columns(df).collect()}
    assert shares["a"] == (0.4, True)
    assert shares["b"] == (0.6, False)


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    out = C.impute_median(df, ["x"]).collect()
    assert sorted(r.x for r in out) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]


def test_feature_filter_is_strict(spark):
    rows = [(f, float(v)) for f, vals in {"a": [0, 1, 2], "b": [5, 5, 5], "c": [1, 2, 3]}.items() for v in vals]
    cells = spark.createDataFrame(rows, "feature string, value double")
    assert [r.feature for r in M.filter_features(cells).collect()] == ["c"]


def test_zscores_use_population_deviation(spark):
    rows = [("s1", "a", 1.0), ("s2", "a", 2.0), ("s3", "a", 3.0), ("s1", "b", 5.0), ("s2", "b", 5.0), ("s3", "b", None)]
    cells = spark.createDataFrame(rows, "sample_id string, feature string, value double")
    z = {(r.sample_id, r.feature): r.z for r in zscore_long(cells).collect()}
    assert z[("s1", "a")] == pytest.approx(-1.224745, abs=1e-6)
    assert z[("s2", "a")] == pytest.approx(0.0, abs=1e-12)
    assert z[("s3", "a")] == pytest.approx(1.224745, abs=1e-6)
    assert z[("s1", "b")] == 0.0 and z[("s3", "b")] is None


def test_scaling_arrays_match_long_form(spark):
    design = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, None],)], "values array<double>")
    sc = Scaling.fit(design, ["a", "b"])
    out = [r.z for r in design.select(sc.z("values").alias("z")).collect()]
    assert out[0][0] == pytest.approx(-1.224745, abs=1e-6) and out[0][1] == 0.0 and out[2][1] is None


def test_probe_collapse_drops_null_symbols(spark):
    rows = [("G", "s", 2.0), ("G", "s", 4.0), ("G", "s", None), (None, "s", 9.0)]
    cells = spark.createDataFrame(rows, "feature string, sample_id string, value double")
    out = M.collapse_probes(cells).collect()
    assert len(out) == 1 and out[0].value == 3.0 and out[0].n_probes == 3


def _kw_brute(groups):
    values = [v for g in groups for v in g]
    n = len(values)
    order = sorted(values)
    rank = {}
    for v in set(values):
        first = order.index(v) + 1
        t = order.count(v)
        rank[v] = first + (t - 1) / 2
    h = 12 / (n * (n + 1)) * sum(sum(rank[v] for v in g) ** 2 / len(g) for g in groups) - 3 * (n + 1)
    ties = sum(order.count(v) ** 3 - order.count(v) for v in set(values))
    return h / (1 - ties / (n**3 - n))


def test_kruskal_wallis_worked_case(spark):
    groups = {"A": [1, 2, 2], "B": [2, 3, 4], "C": [5, 6, 6]}
    cells = [(f"{g}{i}", "f", float(v)) for g, vals in groups.items() for i, v in enumerate(vals)]
    labels = [(f"{g}{i}", g) for g, vals in groups.items() for i, _ in enumerate(vals)]
    c = spark.createDataFrame(cells, "subject_id string, feature string, value double")
    lab = spark.createDataFrame(labels, "subject_id string, label string")
    row = SEL.kruskal_wallis(c, lab).first()
    assert row.statistic == pytest.approx(6.771014, abs=1e-6)
    assert row.p_value == pytest.approx(0.033860, abs=1e-6)
    assert row.statistic == pytest.approx(_kw_brute(list(groups.values())), rel=1e-12)


def test_kruskal_wallis_null_gives_p_one(spark):
    cells = spark.createDataFrame([("a", "f", 1.0), ("b", "f", None), ("c", "f", 3.0)], "subject_id string, feature string, value double")
    lab = spark.createDataFrame([("a", "X"), ("b", "Y"), ("c", "Y")], "subject_id string, label string")
    row = SEL.kruskal_wallis(cells, lab).first()
    assert row.statistic is None and row.p_value == 1.0


def test_kruskal_wallis_random_against_brute_force(spark):
    rng = np.random.default_rng(7)
    rows, labels, expected = [], [], {}
    subjects = [f"s{i}" for i in range(40)]
    labs = {s: "ABC"[i % 3] for i, s in enumerate(subjects)}
    labels = list(labs.items())
    for f in range(5):
        vals = {s: float(rng.integers(0, 6)) for s in subjects}
        rows += [(s, f"f{f}", v) for s, v in vals.items()]
        expected[f"f{f}"] = _kw_brute([[vals[s] for s in subjects if labs[s] == g] for g in "ABC"])
    out = SEL.kruskal_wallis(
        spark.createDataFrame(rows, "subject_id string, feature string, value double"),
        spark.createDataFrame(labels, "subject_id string, label string"),
    ).collect()
    for r in out:
        assert r.statistic == pytest.approx(expected[r.feature], rel=1e-10)


def test_benjamini_hochberg_worked_case(spark):
    ps = [0.001, 0.008, 0.039, 0.041, 0.9]
    tests = spark.createDataFrame(
        [(f"f{i}", 1.0, p, math.log10(p)) for i, p in enumerate(ps)], "feature string, statistic double, p_value double, log10_p double"
    )
    out = {r.feature: r for r in SEL.adjust_fdr(tests, 0.05).collect()}
    assert [round(out[f"f{i}"].p_adj, 8) for i in range(5)] == [0.005, 0.02, 0.05125, 0.05125, 0.9]
    assert [out[f"f{i}"].significant for i in range(5)] == [True, True, False, False, False]


def test_split_quotas_match_published_sizes(spark):
    sizes = {"Basal": 171, "Her2": 78, "LumA": 499, "LumB": 197, "Normal": 36}
    rows = [(f"{k}{i}", k) for k, n in sizes.items() for i in range(n)]
    subjects = spark.createDataFrame(rows, "subject_id string, label string")
    split = S.stratified_split(subjects)
    test = {r.label: r.n for r in split.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert test == {"Basal": 34, "Her2": 16, "LumA": 100, "LumB": 40, "Normal": 7}


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    rows = [(f"s{i}", "ABCDE"[i % 5] if i % 7 else "A") for i in range(300)]
    a = spark.createDataFrame(rows, "subject_id string, label string").repartition(1)
    b = spark.createDataFrame(rows, "subject_id string, label string").repartition(7)
    sa = {r.subject_id: r.split for r in S.stratified_split(a).collect()}
    sb = {r.subject_id: r.split for r in S.stratified_split(b).collect()}
    assert sa == sb
    train = S.stratified_split(a).where("split = 'train'").select("subject_id", "label")
    folds = S.stratified_folds(train).collect()
    overall = np.bincount([r.fold for r in folds], minlength=5)
    assert overall.max() - overall.min() <= 1
    for lab in "ABCDE":
        per = np.bincount([r.fold for r in folds if r.label == lab], minlength=5)
        assert per.max() - per.min() <= 1


def test_classification_metrics_worked_case(spark):
    pred = spark.createDataFrame([("A", "A"), ("A", "A"), ("A", "A"), ("B", "A")], "actual string, predicted string")
    row = MT.overall_metrics(pred).first()
    assert row.accuracy == 0.75
    assert row.macro_f1 == pytest.approx(0.428571, abs=1e-6)
    assert row.weighted_f1 == pytest.approx(0.642857, abs=1e-6)
    grid = {(r.actual, r.predicted): r.n for r in MT.confusion_matrix(pred).collect()}
    assert grid == {("A", "A"): 3, ("A", "B"): 0, ("B", "A"): 1, ("B", "B"): 0}


SURV = [("A", 1.0, 1), ("A", 2.0, 1), ("A", 2.0, 0), ("A", 4.0, 1), ("A", 5.0, 0),
        ("B", 2.0, 0), ("B", 3.0, 1), ("B", 6.0, 1), ("B", 7.0, 0), ("B", 8.0, 1)]


def test_kaplan_meier_worked_case(spark):
    df = spark.createDataFrame(SURV, "label string, duration double, event int")
    km = {(r.label, r.time): r for r in SV.kaplan_meier(df).collect()}
    assert km[("A", 0.0)].survival == 1.0 and km[("A", 0.0)].n_at_risk == 5
    assert km[("A", 1.0)].survival == pytest.approx(0.8)
    assert (km[("A", 1.0)].lower, km[("A", 1.0)].upper) == pytest.approx((0.203809, 0.969180), abs=1e-6)
    assert km[("A", 2.0)].survival == pytest.approx(0.6)
    assert (km[("A", 2.0)].lower, km[("A", 2.0)].upper) == pytest.approx((0.125730, 0.881756), abs=1e-6)
    assert km[("A", 5.0)].survival == pytest.approx(0.3)
    assert (km[("A", 5.0)].lower, km[("A", 5.0)].upper) == pytest.approx((0.012302, 0.719218), abs=1e-6)


def test_log_rank_worked_case(spark):
    df = spark.createDataFrame(SURV, "label string, duration double, event int")
    row = SV.log_rank(df).first()
    assert row.chi2 == pytest.approx(1.822757, abs=1e-6)
    assert row.p_value == pytest.approx(0.176985, abs=1e-6)


def test_keep_first_takes_lowest_position(spark):
    rows = [("S", 5, "x"), ("S", 2, "y"), ("S", 9, "z"), ("T", 1, "w")]
    out = C.keep_first(spark.createDataFrame(rows, "subject_id string, sample_pos bigint, b string")).collect()
    assert sorted((r.subject_id, r.sample_pos, r.b) for r in out) == [("S", 2, "y"), ("T", 1, "w")]


def test_feature_names_separate_colliding_symbols(spark):
    matrix = spark.createDataFrame(
        [("id1", 0, "b", 0, 1.0), ("id2", 1, "b", 0, 1.0), ("id3", 2, "b", 0, 1.0), ("id4", 3, "b", 0, 1.0), ("id1", 4, "b", 0, 9.0)],
        "feature_id string, feature_pos int, sample_barcode string, sample_pos bigint, value float",
    )
    fmap = spark.createDataFrame(
        [("id1", "G", 1), ("id2", "G", 2), ("id3", "H", 3), ("id3", None, 4), ("id9", "Z", 5)],
        "id string, gene string, line_no bigint",
    )
    names = {r.feature_id: (r.feature, r.mapped, r.feature_pos) for r in M.feature_names(matrix, fmap).collect()}
    assert names == {"id1": ("G:id1", True, 0), "id2": ("G:id2", True, 1), "id3": ("id3", False, 2), "id4": ("id4", False, 3)}
    assert M.quarantined_rows(matrix, M.feature_names(matrix, fmap)).count() == 1


def test_medians_are_exact_for_any_spread_of_values(spark):
    from cohortlab.operators.cohort import column_medians

    rng = np.random.default_rng(12)
    columns = {
        "wide": 10.0 ** rng.uniform(-5, 12, 301),  # most values fall into the first range
        "even": rng.integers(0, 7, 301).astype(float),
        "gaps": np.where(rng.random(301) < 0.3, np.nan, rng.normal(size=301)),
        "none": np.full(301, np.nan),
    }
    rows = [tuple(None if v != v and i % 2 else float(v) for v in row) for i, row in enumerate(zip(*columns.values()))]
    found = column_medians(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)), list(columns))
    assert found.pop("none") is None
    assert found == {c: float(np.nanmedian(columns[c])) for c in found}


def plan_of(df):
    """The physical plan as chosen before any stage ran, from the last step down to the scan."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_runs_are_found_without_sorting_cells(spark):
    matrix = spark.range(6).selectExpr("id % 2 sample_pos", "concat('b', id % 2) sample_barcode")
    runs = C.sample_runs(matrix)
    assert sorted(map(tuple, runs.collect())) == [(0, "b0"), (1, "b1")]
    below_first_shuffle = plan_of(runs).rpartition("Exchange")[2]
    assert "HashAggregate" in below_first_shuffle and "Sort" not in below_first_shuffle


def test_probes_are_not_grouped_before_their_shuffle(spark):
    probes = spark.createDataFrame([("g", "s", 1.0), ("g", "s", 4.0), ("g", "t", None), (None, "s", 2.0)], "feature string, sample_id string, value double")
    collapsed = M.collapse_probes(probes)
    assert sorted(map(tuple, collapsed.collect())) == [("g", "s", 2.5, 2), ("g", "t", None, 1)]
    assert "Aggregate" not in plan_of(collapsed).rpartition("Exchange")[2]


def test_written_rows_are_compared_as_a_multiset_without_a_shuffle_of_rows(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "a string, b string, c double")
    x, y, z = ("x", None, 0.1), (None, "x", 0.1), ("x", None, 0.1 + 2**-54)
    for left, right, same in (([x, x, y], [y, x, x], True), ([x, x, y], [x, y, y], False), ([x], [z], False), ([x], [x, x], False), ([x], [y], False)):
        assert tuple(same_rows(frame(*left), frame(*right)).first()) == (len(left), len(right), same)
    assert "hashpartitioning" not in plan_of(same_rows(frame(x), frame(y)))
