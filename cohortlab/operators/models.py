"""Classifiers on panel arrays: baseline, logistic regression, forest, boosting.

Inputs are rows with a ``features`` vector (standardised panel values,
missing entries 0) and an integer ``code`` (label position in sorted order).
All fitting runs as MLlib jobs over the distributed rows; only model
parameters live on the driver.  Every fitted model turns rows into
``probability`` (array in code order, summing to 1) and ``predicted``.

Boosted trees are grown by :mod:`.boosting`, all classes together and, for
cross-validation, all folds together (:func:`fit_boosted_folds`).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import has_text, read_text, write_text
from .boosting import BoostedTrees, Growth, grow

MODEL_ORDER = ("majority_baseline", "logistic_regression", "random_forest", "boosted_trees")
TREE_MODELS = ("random_forest", "boosted_trees")


def to_features(z: F.Column | str) -> F.Column:
    col = F.col(z) if isinstance(z, str) else z
    return array_to_vector(F.transform(col, lambda x: F.coalesce(x, F.lit(0.0))))


def encode(labels: list[str], col: str = "label") -> F.Column:
    """Label to code 0..K-1 in sorted order; null stays null, an unseen label is an error."""
    lookup = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    code = F.try_element_at(lookup, F.col(col))
    unseen = F.raise_error(F.concat(F.lit("label outside the training classes: "), F.col(col)))
    return F.when(F.col(col).isNotNull() & code.isNull(), unseen.cast("int")).otherwise(code)


def decode(labels: list[str], code: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), code + 1)


def _finish(df: DataFrame, prob: F.Column, labels: list[str]) -> DataFrame:
    k = len(labels)
    padded = F.slice(F.concat(prob, F.array_repeat(F.lit(0.0), k)), 1, k)
    out = df.withColumn("probability", padded)
    code = F.array_position(F.col("probability"), F.array_max(F.col("probability"))).cast("int") - 1
    return out.withColumn("predicted", decode(labels, code))


class FittedModel:
    """A fitted classifier over ``len(labels)`` classes."""

    def __init__(self, kind: str, labels: list[str], n_features: int, parts: list, constant: list[float] | None = None):
        self.kind = kind
        self.labels = list(labels)
        self.n_features = n_features
        self.parts = parts
        self.constant = constant

    # -- scoring ----------------------------------------------------------
    def predict(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``probability`` and ``predicted`` (and ``margins`` for boosting)."""
        cols = df.columns
        if self.constant is not None:
            prob = F.array(*[F.lit(float(p)) for p in self.constant])
            return _finish(df, prob, self.labels)
        if self.kind == "boosted_trees":
            out = self.parts[0].add_margins(df, features)
            odds = F.transform("margins", lambda m: F.exp(m - F.array_max("margins")))
            total = F.aggregate(odds, F.lit(0.0), lambda a, x: a + x)
            return _finish(out, F.transform(odds, lambda x: x / total), self.labels).select(*cols, "margins", "probability", "predicted")
        m = self.parts[0].copy()
        m.setFeaturesCol(features).setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
        out = m.transform(df)
        out = _finish(out, vector_to_array(F.col("_prob")), self.labels)
        return out.select(*cols, "probability", "predicted")

    # -- persistence ------------------------------------------------------
    def save(self, path: str) -> None:
        """Save the parts, then the metadata (``model.json``), which marks the model complete."""
        meta = {"kind": self.kind, "labels": self.labels, "n_features": self.n_features, "constant": self.constant}
        for m in self.parts:
            if self.kind == "boosted_trees":
                m.save(SparkSession.active(), os.path.join(path, "trees"))
            else:
                m.write().overwrite().save(os.path.join(path, "part_0"))
        write_text(SparkSession.active(), os.path.join(path, "model.json"), json.dumps(meta))

    @staticmethod
    def saved(spark: SparkSession, path: str) -> bool:
        return has_text(spark, os.path.join(path, "model.json"))

    @classmethod
    def load(cls, path: str) -> "FittedModel":
        meta = json.loads(read_text(SparkSession.active(), os.path.join(path, "model.json")))
        if meta["constant"] is not None:
            parts = []
        elif meta["kind"] == "boosted_trees":
            parts = [BoostedTrees.load(SparkSession.active(), os.path.join(path, "trees"))]
        else:
            loader = {"logistic_regression": LogisticRegressionModel, "random_forest": RandomForestClassificationModel}
            parts = [loader[meta["kind"]].load(os.path.join(path, "part_0"))]
        return cls(meta["kind"], meta["labels"], meta["n_features"], parts, meta["constant"])


@contextmanager
def training_rows(rows: DataFrame, partitions: int, key: str = "subject_id") -> Iterator[DataFrame]:
    """Training rows, cached while the block runs and laid out alike whatever their number.

    Rows are placed by the hash of their key and sorted by it.  Seeded fits draw
    by partition, so the same rows give the same model however they were
    partitioned before.
    """
    placed = rows.repartition(partitions, key).sortWithinPartitions(key).persist()
    try:
        yield placed
    finally:
        placed.unpersist()


def class_priors(train: DataFrame, k: int) -> list[float]:
    counts = {r.code: r.n for r in train.groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    return [counts.get(i, 0) / total if total else 1.0 / k for i in range(k)]


def fit_model(kind: str, train: DataFrame, labels: list[str], n_features: int, params) -> FittedModel:
    """Fit one model kind on rows with ``features`` and ``code``.

    With no features, every model but the baseline predicts the training
    class shares, which is what a model without inputs can learn.
    """
    k = len(labels)
    if kind == "majority_baseline":
        counts = {r.code: r.n for r in train.groupBy("code").agg(F.count(F.lit(1)).alias("n")).collect()}
        best = min(counts, key=lambda c: (-counts[c], c))
        return FittedModel(kind, labels, n_features, [], [1.0 if i == best else 0.0 for i in range(k)])
    if n_features == 0 or k < 2:
        return FittedModel(kind, labels, n_features, [], class_priors(train, k))
    data = train.select("features", F.col("code").cast("double").alias("code"))
    if kind == "logistic_regression":
        n = data.count()
        est = LogisticRegression(
            featuresCol="features",
            labelCol="code",
            family="multinomial",
            regParam=1.0 / max(n, 1),
            elasticNetParam=0.0,
            standardization=False,
            maxIter=params.lr_max_iter,
        )
        return FittedModel(kind, labels, n_features, [est.fit(data)])
    if kind == "random_forest":
        est = RandomForestClassifier(
            featuresCol="features",
            labelCol="code",
            numTrees=params.rf_trees,
            featureSubsetStrategy="sqrt",
            maxDepth=params.rf_max_depth,
            impurity="gini",
            bootstrap=True,
            seed=params.seed,
        )
        return FittedModel(kind, labels, n_features, [est.fit(data)])
    if kind == "boosted_trees":
        return fit_boosted_folds(train, labels, n_features, params, [None])[0]
    raise ValueError(f"unknown model kind {kind!r}")


def fit_boosted_folds(
    train: DataFrame, labels: list[str], n_features: int, params, folds: Sequence[int | None]
) -> list[FittedModel]:
    """Boosted trees fitted without each of the named folds, or on all rows (None), grown in the same passes."""
    kind = "boosted_trees"
    if n_features == 0 or len(labels) < 2:
        kept = [train if f is None else train.where(F.col("fold") != f) for f in folds]
        return [FittedModel(kind, labels, n_features, [], class_priors(rows, len(labels))) for rows in kept]
    growth = Growth(rounds=params.gbt_rounds, depth=params.gbt_depth, rate=params.gbt_rate)
    grown = grow(train, len(labels), n_features, growth, folds, params.fit_partitions)
    return [FittedModel(kind, labels, n_features, [trees]) for trees in grown]
