"""Cohort description and adjusted survival against plain versions, on rows made up for the tests."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlab.functions.stats import chi2_log_sf_scalar
from cohortlab.operators.characteristics import describe_groups
from cohortlab.operators.hazards import PENALTY, adjusted_label_effects


def plain_p(statistic, freedom):
    return math.exp(chi2_log_sf_scalar(statistic, freedom))


def test_groups_are_described_as_by_hand(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"label": rng.choice(["a", "b", "c"], 90), "age": rng.integers(40, 60, 90).astype(float), "size": np.nan, "stage": rng.choice(["I", "II", ""], 90), "sex": "f"})
    rows.loc[::7, "age"] = np.nan
    rows.loc[rows.label == "c", "stage"] = None
    df = spark.createDataFrame(rows.replace({np.nan: None}).astype(object).where(rows.notna(), None).values.tolist(), "label string, age double, size double, stage string, sex string")
    out = describe_groups(df, ["age", "size"], ["stage", "sex"]).toPandas().set_index(["variable", "level", "label"])
    assert out.index.is_unique and len(out) == 3 + 3 + 9 + 3
    for label, own in rows.groupby("label"):
        found = out.loc["age", "median", label]
        assert (found.n, found.missing, found.value) == (own.age.count(), own.age.isna().sum(), own.age.median())
        empty = out.loc["size", "median", label]
        assert empty.n == 0 and empty.missing == len(own) and math.isnan(empty.value)
        for level in ("I", "II", ""):
            found = out.loc["stage", level, label]
            assert found.n == (own.stage == level).sum() and found.missing == own.stage.isna().sum()
            assert math.isnan(found.value) if label == "c" else found.value == pytest.approx((own.stage == level).mean())
    known = rows.dropna(subset="age")
    ranks, n = known.age.rank(), len(known)
    h = 12 / (n * (n + 1)) * sum(r.sum() ** 2 / len(r) for _, r in ranks.groupby(known.label)) - 3 * (n + 1)
    ties = known.age.value_counts()
    assert out.loc["age"].p_value.unique() == pytest.approx([plain_p(h / (1 - (ties**3 - ties).sum() / (n**3 - n)), 2)])
    seen = pd.crosstab(rows.stage, rows.label).to_numpy()
    expected = seen.sum(1, keepdims=True) * seen.sum(0) / seen.sum()
    assert out.loc["stage"].p_value.unique() == pytest.approx([plain_p(((seen - expected) ** 2 / expected).sum(), 2)])
    assert out.loc[["size", "sex"]].p_value.isna().all()
    assert describe_groups(df.limit(0), ["age"], ["stage"]).count() == 0


def efron(b, x, time, event):
    """Penalised log likelihood, death by death."""
    weight, value = np.exp(x @ b), -PENALTY * b @ b
    for t in np.unique(time[event == 1]):
        dead = (time == t) & (event == 1)
        for i in range(dead.sum()):
            value -= math.log(weight[time >= t].sum() - i / dead.sum() * weight[dead].sum())
        value += (x[dead] @ b).sum()
    return value


def test_adjusted_effects_maximise_the_likelihood(spark):
    rng = np.random.default_rng(3)
    label = rng.choice(["base", "one", "two"], 80)
    age = rng.integers(30, 80, 80).astype(float)
    time = np.ceil(rng.exponential(20 * np.exp(-0.02 * (age - 55) - (label == "one"))))
    event = np.where(label == "two", 0, rng.integers(0, 2, 80))  # a label without deaths
    rows = list(zip(label.tolist(), time.tolist(), event.tolist(), age.tolist())) + [("one", None, 1, 50.0), ("rare", 3.0, None, 50.0), ("one", 3.0, 1, None)]
    schema = "label string, duration double, event int, age double"
    out = adjusted_label_effects(spark.createDataFrame(rows, schema), "base").toPandas().set_index("term")
    assert list(out.index) == ["age", "one", "two"]
    assert out.n.tolist() == [80, (label == "one").sum(), (label == "two").sum()] and out.deaths.tolist() == [event.sum(), event[label == "one"].sum(), 0]
    x, b, step = np.column_stack([age - 50, label == "one", label == "two"]).astype(float), out.coefficient.to_numpy(), np.array([1e-4, 1e-3, 1e-3])
    at = lambda *moves: efron(b + sum((s * step[j] * np.eye(3)[j] for j, s in moves), np.zeros(3)), x, time, event)
    slope = [(at((j, 1)) - at((j, -1))) / (2 * step[j]) for j in range(3)]
    assert np.allclose(slope, 0, atol=1e-3)
    curve = [[(at((j, 1), (k, 1)) - at((j, 1), (k, -1)) - at((j, -1), (k, 1)) + at((j, -1), (k, -1))) / (4 * step[j] * step[k]) for k in range(3)] for j in range(3)]
    assert np.allclose(out.std_error, np.sqrt(np.diag(np.linalg.inv(-np.array(curve)))), rtol=1e-3)
    assert np.allclose(out.p_value, [math.erfc(abs(z) / math.sqrt(2)) for z in out.coefficient / out.std_error])
    none = adjusted_label_effects(spark.createDataFrame([], schema), "base").collect()
    assert [(r.term, r.n, r.coefficient) for r in none] == [("age", 0, 0.0)]
