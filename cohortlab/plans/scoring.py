"""Scoring jobs for uploaded profiles: panel check, streaming scoring, rankings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded
from ..operators.models import to_features
from ..sources.storage import absolute, exists, is_dir
from ..sources.tables import table_path
from ..streaming.uploads import latest, run_stream
from .study import Study

UPLOAD_SCHEMA = "upload_id bigint, row_no int, received_at timestamp, file_name string, column_name string, value double"


def check_required_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: panel features missing from its first row (signature genes as the panel)."""
    s = Study.of(spark, folder)
    sig = s.table("signature_genes").orderBy("position")
    panel = [r.gene for r in sig.select("gene").collect()]
    uploads = s.table("uploaded_profiles").where(F.col("row_no") == 0)
    present = uploads.join(bounded(sig.select(F.col("gene").alias("column_name"))), "column_name", "left_semi")
    sets = present.groupBy("upload_id").agg(F.collect_set("column_name").alias("names"))
    ids = uploads.select("upload_id").distinct()
    panel_arr = F.array(*[F.lit(p) for p in panel])
    missing = F.array_except(panel_arr, F.coalesce("names", F.array().cast("array<string>")))
    return ids.join(sets, "upload_id", "left").select(
        "upload_id", F.size(missing).cast("int").alias("n_missing"), F.slice(missing, 1, 5).alias("first_missing")
    )


def upload_source(spark: SparkSession, path: str) -> DataFrame:
    """Stream of upload rows from a landing folder, or from one delivered Parquet file.

    A file stream watches a folder; a single file is watched through a glob
    on its own name in its folder, so sibling tables are not picked up.
    """
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("basePath", folder).parquet(os.path.join(folder, f"[{name[0]}]{name[1:]}"))


def _stream_dir(s: Study, source: str) -> str:
    """Output folder of the stream over ``source``: keyed by its path, not its contents,
    so files delivered later continue the same stream from its checkpoint."""
    return os.path.join(s.workspace, "uploads_stream", hashlib.sha1(absolute(source).encode()).hexdigest()[:16])


def run_uploads(s: Study, source: str | None = None, out: str | None = None) -> str:
    """Process every upload delivered so far; returns the stream's output folder.

    ``source`` is a landing folder or file of upload rows (by default the
    study's ``uploaded_profiles``) and ``out`` the stream's output folder.
    """
    source = source or table_path(s.folder, "uploaded_profiles")
    out = out or _stream_dir(s, source)
    panel = s.panel_features()
    scaling = s.scaling()
    model = s.bundle()

    def score(rows: DataFrame) -> DataFrame:
        scored = rows.withColumn("features", to_features(scaling.z("values")))
        return model.predict(scored)

    explain = None
    if panel:
        from ..operators.explain import attributions, split_outputs

        kind = s.explained_kind()
        tree = s.bundle(kind)
        path = os.path.join(s.path(f"bundle_{kind}"), "model")

        def explain(rows: DataFrame) -> DataFrame:
            keyed = rows.withColumn("key", F.col("upload_id").cast("string")).withColumn("z", scaling.z("values"))
            if tree.constant is not None:
                return rows.sparkSession.createDataFrame([], "upload_id bigint, rank int, feature string, shap double")
            shap = split_outputs(attributions(keyed.select("key", "z"), tree, path, panel, key="key"), key="key")[0]
            pred = keyed.select("key", "upload_id", F.col("predicted").alias("class"))
            toward = shap.join(pred, ["key", "class"], "inner")
            w = Window.partitionBy("upload_id").orderBy(F.desc(F.abs("shap")), "feature")
            return toward.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10).select(
                "upload_id", F.col("rank").cast("int"), "feature", "shap"
            )

    stream = upload_source(s.spark, source)
    run_stream(s.spark, stream, out, panel, score, explain)
    return out


def _results(spark: SparkSession, folder: str) -> DataFrame:
    s = Study.of(spark, folder)
    out = run_uploads(s)
    res = latest(spark, os.path.join(out, "results"), ["upload_id"])
    if res is None:
        return spark.createDataFrame(
            [], "upload_id bigint, received_at timestamp, accepted boolean, n_missing int, first_missing array<string>, predicted string, probability array<double>, batch int"
        )
    return res


def score_uploads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Final answer per upload: accepted, features missing, predicted label and its probability."""
    res = _results(spark, folder)
    return res.select(
        "upload_id",
        "accepted",
        "n_missing",
        "predicted",
        F.when(F.col("accepted"), F.array_max("probability")).alias("probability"),
    )


def rank_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted upload's class probabilities from highest to lowest."""
    s = Study.of(spark, folder)
    labels = F.array(*[F.lit(x) for x in s.class_labels()])
    res = _results(spark, folder).where("accepted")
    pairs = res.select("upload_id", F.arrays_zip(labels.alias("label"), F.col("probability").alias("probability")).alias("p"))
    long = pairs.select("upload_id", F.explode("p").alias("p")).select("upload_id", "p.label", "p.probability")
    w = Window.partitionBy("upload_id").orderBy(F.desc("probability"), "label")
    return long.withColumn("position", F.row_number().over(w).cast("int")).select("upload_id", "position", "label", "probability")


def top_local_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest attributions toward each accepted upload's predicted class."""
    s = Study.of(spark, folder)
    out = run_uploads(s)
    res = latest(spark, os.path.join(out, "results"), ["upload_id"])
    local_path = os.path.join(out, "local")
    if res is None or not exists(spark, local_path):
        return spark.createDataFrame([], "upload_id bigint, rank int, feature string, shap double")
    last = res.select("upload_id", "batch")
    local = spark.read.parquet(local_path)
    return local.join(last, ["upload_id", "batch"], "inner").select("upload_id", "rank", "feature", "shap")
