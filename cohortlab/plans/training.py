"""Jobs of the training stage: encoding, scaling, models, cross-validation, metrics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as MT
from ..operators.models import MODEL_ORDER, FittedModel, training_rows
from .study import Study


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Training labels and their codes 0..K-1 in sorted order."""
    labels = Study.of(spark, folder).class_labels()
    return spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "label string, code int")


def standardise(spark: SparkSession, folder: str) -> DataFrame:
    """Panel values of every subject standardised with training moments, long form."""
    s = Study.of(spark, folder)
    z = s.design().select("subject_id", s.scaling().z("values").alias("z"))
    feats = F.array(*[F.lit(f) for f in s.panel_features()]) if s.panel_features() else F.array().cast("array<string>")
    return z.select("subject_id", F.posexplode("z").alias("pos", "z")).select(
        "subject_id", F.element_at(feats, F.col("pos") + 1).alias("feature"), "z"
    )


def _test_rows(s: Study) -> DataFrame:
    return s.model_rows(s.design().where(F.col("split") == "test"))


def _fit_on_train(s: Study, kind: str) -> FittedModel:
    rows = s.model_rows(s.design().where(F.col("split") == "train")).select("subject_id", "features", "code")
    with training_rows(rows, s.params.fit_partitions) as train:
        return s.fit(kind, train)


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The commonest training label predicted for every test subject."""
    s = Study.of(spark, folder)
    return _fit_on_train(s, "majority_baseline").predict(_test_rows(s)).select("subject_id", "predicted")


def _baseline_predictions(s: Study) -> DataFrame:
    pred = _fit_on_train(s, "majority_baseline").predict(_test_rows(s))
    return pred.select("subject_id", F.col("label").alias("actual"), "predicted")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual by predicted counts of the baseline on the test rows, zero cells included."""
    return MT.confusion_matrix(_baseline_predictions(Study.of(spark, folder)))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the baseline on the test rows."""
    return MT.class_report(_baseline_predictions(Study.of(spark, folder)))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro and weighted scores of the baseline on the test rows."""
    return MT.overall_metrics(_baseline_predictions(Study.of(spark, folder)))


def _model_on_test(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    s = Study.of(spark, folder)
    model = s.bundle(kind)
    return model.predict(_test_rows(s)).select("subject_id", "predicted", "probability")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial logistic regression (L2, C = 1) fitted on training rows, scored on test rows."""
    return _model_on_test(spark, folder, "logistic_regression")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Forest of bootstrapped Gini trees fitted on training rows, scored on test rows."""
    return _model_on_test(spark, folder, "random_forest")


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Multiclass boosted trees fitted on training rows, probabilities on test rows."""
    return _model_on_test(spark, folder, "boosted_trees")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro F1 of every model on every fold."""
    return Study.of(spark, folder).cv_scores().select("model", "fold", "accuracy", "macro_f1")


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the baseline's fold scores, one row per metric."""
    s = Study.of(spark, folder)
    base = s.fold_scores("majority_baseline")
    agg = MT.cv_summary(base)
    return agg.selectExpr(
        "stack(2, 'accuracy', accuracy_mean, accuracy_std, 'macro_f1', macro_f1_mean, macro_f1_std) as (metric, mean, std)"
    )


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen model and its mean macro F1."""
    s = Study.of(spark, folder)
    chosen = s.chosen()
    return s.cv_scores().where(F.col("model") == chosen).groupBy("model").agg(F.avg("macro_f1").alias("cv_macro_f1_mean"))


def train_and_select(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated comparison of all models; the chosen one refit and evaluated on test rows.

    Writes the model bundle, test predictions, confusion matrix and per-class report.
    """
    s = Study.of(spark, folder)
    chosen = s.chosen()
    pred = s.test_predictions()
    s.stage("test_confusion", lambda: MT.confusion_matrix(pred.select("actual", "predicted")))
    s.stage("test_class_report", lambda: MT.class_report(pred.select("actual", "predicted")))
    summary = MT.cv_summary(s.cv_scores())
    test = MT.overall_metrics(pred.select("actual", "predicted")).select(
        F.lit(chosen).alias("model"),
        F.col("accuracy").alias("test_accuracy"),
        F.col("macro_f1").alias("test_macro_f1"),
        F.col("weighted_f1").alias("test_weighted_f1"),
    )
    order = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    return (
        summary.join(test, "model", "left")
        .select(
            "model",
            F.col("accuracy_mean").alias("cv_accuracy_mean"),
            F.col("accuracy_std").alias("cv_accuracy_std"),
            F.col("macro_f1_mean").alias("cv_macro_f1_mean"),
            F.col("macro_f1_std").alias("cv_macro_f1_std"),
            (F.col("model") == F.lit(chosen)).alias("chosen"),
            "test_accuracy",
            "test_macro_f1",
            "test_weighted_f1",
        )
        .orderBy(F.try_element_at(order, F.col("model")))
    )


def score_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored model and training scaling applied to every prepared subject."""
    s = Study.of(spark, folder)
    pred = s.bundle().predict(s.model_rows())
    return pred.select("subject_id", "predicted", "probability", (F.col("predicted") == F.col("label")).alias("agrees"))


def attach_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Test subjects with label, outcomes, panel values and predicted label, joined by key."""
    s = Study.of(spark, folder)
    test = s.design().where(F.col("split") == "test").select("subject_id", "label", "values")
    outcomes = s.subjects().select("subject_id", "os_time", "os")
    pred = s.test_predictions().select("subject_id", "predicted")
    return test.join(outcomes, "subject_id", "inner").join(pred, "subject_id", "left").select(
        "subject_id", "label", "os_time", "os", "values", "predicted"
    )


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Score test rows with the fitted model and with its saved-and-reloaded copy."""
    s = Study.of(spark, folder)
    kind = "logistic_regression"
    model = _fit_on_train(s, kind)
    path = s.path(f"round_trip_{kind}")
    from .study import save_bundle

    save_bundle(s, model, path)
    reloaded = FittedModel.load(os.path.join(path, "model"))
    from ..operators.scaling import Scaling

    scaling = Scaling.from_table(spark.read.parquet(os.path.join(path, "scaling")))
    rows = s.design().where(F.col("split") == "test")
    from ..operators.models import encode, to_features

    before = model.predict(s.model_rows(rows)).select("subject_id", F.col("predicted").alias("predicted_before"), F.col("probability").alias("p0"))
    after_rows = rows.withColumn("features", to_features(scaling.z("values")))
    after = reloaded.predict(after_rows).select("subject_id", F.col("predicted").alias("predicted_after"), F.col("probability").alias("p1"))
    diff = F.array_max(F.zip_with("p0", "p1", lambda a, b: F.abs(a - b)))
    return before.join(after, "subject_id", "inner").select(
        "subject_id", "predicted_before", "predicted_after", F.coalesce(diff, F.lit(0.0)).alias("max_abs_diff")
    )
