"""Classification metrics from a predictions table, optionally per group.

Predictions are ``(…group, actual, predicted)`` rows.  The class set of a
group is the union of its actual and predicted labels; a zero denominator
gives 0.  Every metric is a partial aggregate over the predictions, so the
same code scores five folds or a whole external cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _safe(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def class_counts_of(pred: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per (group, class): support, predicted count and true positives."""
    g = list(group)
    actual = pred.groupBy(*g, F.col("actual").alias("label")).agg(F.count(F.lit(1)).alias("support"))
    predicted = pred.groupBy(*g, F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("n_pred"))
    tp = pred.where(F.col("actual") == F.col("predicted")).groupBy(*g, F.col("actual").alias("label")).agg(
        F.count(F.lit(1)).alias("tp")
    )
    keys = g + ["label"]
    return (
        actual.join(predicted, keys, "full_outer")
        .join(tp, keys, "left")
        .select(
            *keys,
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
            F.coalesce("n_pred", F.lit(0)).cast("bigint").alias("n_pred"),
            F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        )
    )


def class_report(pred: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class."""
    c = class_counts_of(pred, group)
    return c.select(
        *group,
        "label",
        _safe(F.col("tp"), F.col("n_pred")).alias("precision"),
        _safe(F.col("tp"), F.col("support")).alias("recall"),
        _safe(2 * F.col("tp"), F.col("support") + F.col("n_pred")).alias("f1"),
        "support",
    )


def overall_metrics(pred: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Accuracy and macro and support-weighted precision, recall and F1."""
    r = class_report(pred, group)
    w = F.col("support").cast("double")
    tot = F.sum(w)
    aggs = [
        (F.sum(F.col("recall") * w) / tot).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("precision") * w) / tot).alias("weighted_precision"),
        (F.sum(F.col("recall") * w) / tot).alias("weighted_recall"),
        (F.sum(F.col("f1") * w) / tot).alias("weighted_f1"),
    ]
    return r.groupBy(*group).agg(*aggs) if group else r.agg(*aggs)


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Actual by predicted counts over the class set, zero cells included.

    The class set holds the distinct labels (a handful), so its square is
    small whatever the number of predictions.
    """
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    classes = pred.select(F.col("actual").alias("c")).union(pred.select(F.col("predicted").alias("c"))).distinct()
    labels = classes.agg(F.sort_array(F.collect_set("c")).alias("cs"))
    grid = labels.select(F.explode("cs").alias("actual"), "cs").select("actual", F.explode("cs").alias("predicted"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def cv_summary(scores: DataFrame, group: Sequence[str] = ("model",), metrics: Sequence[str] = ("accuracy", "macro_f1")) -> DataFrame:
    """Mean and population standard deviation of fold scores."""
    aggs = []
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return scores.groupBy(*group).agg(*aggs)
