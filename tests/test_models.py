import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.metrics import overall_metrics
from cohortlab.operators.models import MODEL_ORDER, FittedModel, encode, fit_model, to_features
from cohortlab.plans.study import StudyParams

LABELS = ["Alpha", "Beta", "Gamma"]
# Small ensembles keep the unit test quick; the study defaults are exercised by the jobs.
PARAMS = StudyParams(rf_trees=25, rf_max_depth=8, gbt_rounds=10, gbt_depth=3, lr_max_iter=200)


def planted(spark, n, seed):
    """Rows whose first two features shift with the class; the others are noise (made up for the test)."""
    rng = np.random.default_rng(seed)
    # Unbalanced classes, so the baseline's macro F1 is well below a real model's.
    labels = rng.choice(LABELS, size=n, p=[0.5, 0.3, 0.2])
    rows = []
    for i, lab in enumerate(labels):
        shift = LABELS.index(lab)
        z = [float(shift * 2.0 + rng.normal(0, 0.5)), float(-shift * 1.5 + rng.normal(0, 0.5))]
        z += [float(rng.normal()) for _ in range(3)]
        if i % 17 == 0:
            z[4] = None  # a missing value, filled with 0 by the feature vector
        rows.append((f"s{i:03d}", str(lab), z))
    df = spark.createDataFrame(rows, "subject_id string, label string, z array<double>")
    return df.withColumn("features", to_features("z")).withColumn("code", encode(LABELS))


@pytest.fixture(scope="module")
def data(spark):
    return planted(spark, 150, 1).persist(), planted(spark, 90, 2).persist()


def macro_f1(pred):
    return overall_metrics(pred.select(F.col("label").alias("actual"), "predicted")).first().macro_f1


def test_models_beat_the_baseline_on_planted_signal(spark, data):
    train, test = data
    scores = {}
    for kind in MODEL_ORDER:
        model = fit_model(kind, train, LABELS, 5, PARAMS)
        pred = model.predict(test)
        sums = [sum(r.probability) for r in pred.select("probability").collect()]
        assert all(abs(s - 1.0) < 1e-9 for s in sums)
        scores[kind] = macro_f1(pred)
    for kind in MODEL_ORDER[1:]:
        assert scores[kind] > scores["majority_baseline"] + 0.3, scores


def test_baseline_predicts_the_commonest_training_class(spark, data):
    train, test = data
    model = fit_model("majority_baseline", train, LABELS, 5, PARAMS)
    assert {r.predicted for r in model.predict(test).collect()} == {"Alpha"}


@pytest.mark.parametrize("kind", ["logistic_regression", "random_forest", "boosted_trees"])
def test_saved_model_scores_identically(spark, data, kind, tmp_path):
    train, test = data
    model = fit_model(kind, train, LABELS, 5, PARAMS)
    path = str(tmp_path / kind)
    model.save(path)
    again = FittedModel.load(path)
    assert again.kind == kind and again.labels == LABELS
    key = ["subject_id"]
    a = {r.subject_id: (r.predicted, r.probability) for r in model.predict(test).select(*key, "predicted", "probability").collect()}
    b = {r.subject_id: (r.predicted, r.probability) for r in again.predict(test).select(*key, "predicted", "probability").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert a[k][1] == pytest.approx(b[k][1], abs=1e-12)
