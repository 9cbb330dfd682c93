"""Explanation jobs: tree attributions, importance rankings, signature overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.explain import split_outputs
from ..operators.joins import bounded
from .study import Study


def _shap(s: Study, kind: str) -> DataFrame:
    return split_outputs(s.attribution_rows(kind))[0]


def tree_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution of every training subject, panel feature and class for the boosted model."""
    return _shap(Study.of(spark, folder), "boosted_trees")


def attribution_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject and class: base value, model output and the gap to base + sum of attributions."""
    s = Study.of(spark, folder)
    shap, totals = split_outputs(s.attribution_rows("boosted_trees"))
    sums = shap.groupBy("subject_id", "class").agg(F.sum("shap").alias("total_shap"))
    return totals.join(sums, ["subject_id", "class"], "left").withColumn(
        "gap", F.abs(F.col("base") + F.coalesce("total_shap", F.lit(0.0)) - F.col("output"))
    )


def importance(shap: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature over subjects and classes."""
    return shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("importance"))


def ranked_importance(shap: DataFrame, k: int = 20) -> DataFrame:
    """The k most important features, importance descending then name; a top-k report."""
    w = Window.orderBy(F.desc("importance"), "feature")
    return importance(shap).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", "importance"
    )


def global_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute attribution per feature (boosted model)."""
    return importance(_shap(Study.of(spark, folder), "boosted_trees"))


def class_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 features per class by mean absolute attribution."""
    shap = _shap(Study.of(spark, folder), "boosted_trees")
    per = shap.groupBy("class", "feature").agg(F.avg(F.abs("shap")).alias("importance"))
    w = Window.partitionBy("class").orderBy(F.desc("importance"), "feature")
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 15).select(
        "class", F.col("rank").cast("int"), "feature", "importance"
    )


def top_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most important features (boosted model)."""
    return ranked_importance(_shap(Study.of(spark, folder), "boosted_trees"), 20)


def _flag_signature(s: Study, top: DataFrame) -> DataFrame:
    sig = s.table("signature_genes").select(F.col("gene").alias("_g")).distinct()
    return top.join(bounded(sig), top["feature"] == F.col("_g"), "left").withColumn(
        "in_signature", F.col("_g").isNotNull()
    ).drop("_g")


def signature_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The top features flagged when they belong to the known signature."""
    s = Study.of(spark, folder)
    top = ranked_importance(_shap(s, "boosted_trees"), 20)
    return _flag_signature(s, top).select("rank", "feature", "in_signature")


def explain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rank panel features by the chosen tree model's attributions; flag the signature ones.

    Writes the per-class top 15 and keeps the full attribution table.
    """
    s = Study.of(spark, folder)
    kind = s.explained_kind()
    shap = _shap(s, kind)
    per = shap.groupBy("class", "feature").agg(F.avg(F.abs("shap")).alias("importance"))
    w = Window.partitionBy("class").orderBy(F.desc("importance"), "feature")
    s.stage(f"class_top15_{kind}", lambda: per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 15))
    # Symbols that several ids share are named symbol:id; the signature lists symbols.
    top = ranked_importance(shap, 20).join(s.feature_names().select("feature", "symbol"), "feature", "left")
    genes = s.table("signature_genes").select(F.col("gene").alias("symbol"), F.lit(True).alias("listed")).distinct()
    return top.join(bounded(genes), "symbol", "left").select(
        "rank", "feature", "importance", F.coalesce("listed", F.lit(False)).alias("in_signature")
    )
