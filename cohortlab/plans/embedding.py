"""Embedding jobs for plotting training subjects: PCA, neighbour graph, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import embedding as EM
from .study import Study


def _train_z(s: Study) -> DataFrame:
    return s.model_rows(s.design().where(F.col("split") == "train")).select("subject_id", "label", "z")


def pca_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal components of the training subjects' standardised panel values."""
    s = Study.of(spark, folder)
    rows = _train_z(s)
    coords, ratios = EM.pca_2d(rows)
    return rows.select("subject_id", "label").join(coords, "subject_id").select(
        "subject_id", "label", "x", "y", F.lit(ratios[0]).alias("ratio_1"), F.lit(ratios[1]).alias("ratio_2")
    )


def _graph(s: Study) -> DataFrame:
    k = s.params.neighbours

    def build() -> DataFrame:
        trees = s.params.neighbour_trees
        edges = EM.approximate_knn_edges(_train_z(s), k, trees) if trees else EM.knn_edges(_train_z(s), k)
        return EM.symmetric_graph(EM.fuzzy_weights(edges, k))

    return s.stage("neighbour_graph", build)


def neighbour_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted 15-nearest-neighbour graph of the training subjects, one row per pair."""
    return _graph(Study.of(spark, folder)).select("a", "b", "weight")


def graph_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional layout of the neighbour graph, started from the principal components."""
    s = Study.of(spark, folder)

    def build() -> DataFrame:
        rows = _train_z(s)
        coords, _ = EM.pca_2d(rows)
        span = coords.agg(F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("m")).first().m or 1.0
        start = coords.select(
            F.col("subject_id").alias("id"), (F.col("x") * 10.0 / span).alias("x"), (F.col("y") * 10.0 / span).alias("y")
        )

        def checkpoint(df: DataFrame, epoch: int) -> DataFrame:
            return s.stage(f"layout_epoch_{epoch + 1}", lambda: df)

        final = EM.layout(start, _graph(s), s.params.layout_epochs, checkpoint, s.params.seed)
        return final.join(rows.select(F.col("subject_id").alias("id"), "label"), "id").select(
            F.col("id").alias("subject_id"), "label", "x", "y"
        )

    return s.stage("graph_embedding", build)
