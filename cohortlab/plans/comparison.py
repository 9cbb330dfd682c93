"""Jobs that compare the primary and the external cohort, and correct for what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import harmonise
from ..operators import comparison as C
from ..operators import metrics as MT
from ..operators.external import collapsed_cells
from ..operators.joins import bounded
from ..operators.models import decode
from ..operators.scaling import zscore_long
from .study import Study


def _shared(s: Study) -> DataFrame:
    """Kept primary features that the external cohort names exactly alike."""
    return s.stage("shared_names", lambda: s.kept_features().select("feature").join(s.ext_symbols(), "feature", "left_semi"))


def _both_cohorts(s: Study) -> DataFrame:
    """Cells of both cohorts over the shared features, with survival: one row per sample and feature."""
    outcomes = s.subjects().select("subject_id", F.col("os_time").cast("double").alias("duration"), F.col("os").alias("event"))
    columns = ("cohort", "sample_id", "feature", "value", "duration", "event")
    primary = s.prepared_cells().join(outcomes, "subject_id").withColumns(
        {"cohort": F.lit(C.PRIMARY), "sample_id": F.col("subject_id")}
    )
    external = s.ext_cells().join(s.ext_kept().select("sample_id", "duration", "event"), "sample_id").withColumn(
        "cohort", F.lit(C.EXTERNAL)
    )
    return primary.select(*columns).unionByName(external.select(*columns)).join(_shared(s), "feature", "left_semi")


def platform_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the distributions of each shared feature differ once each cohort is standardised."""
    return C.distribution_distance(_both_cohorts(Study.of(spark, folder)))


def batch_correct_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Values of both cohorts with each platform's own location and scale removed."""
    s = Study.of(spark, folder)
    cells = _both_cohorts(s)
    return C.remove_platform_effects(cells, s.stage("platform_effects", lambda: C.platform_effects(cells)))


def prognostic_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features that go with survival in the primary cohort, and whether the external one confirms them."""
    s = Study.of(spark, folder)
    scores = s.stage("survival_scores", lambda: C.survival_scores(_both_cohorts(s)))
    return C.confirmed_effects(_shared(s), scores, s.params.alpha)


def centroid_subtypes(spark: SparkSession, folder: str) -> DataFrame:
    """Subtype of every external sample by its nearest class centroid over the signature genes.

    Needs no trained model.  Samples without a clinical row or outside the label
    vocabulary are subtyped too.
    """
    s = Study.of(spark, folder)
    names = s.feature_names().select("feature").distinct()
    genes = s.table("signature_genes").select(F.col("gene").alias("feature")).distinct()
    genes = genes.join(names, "feature", "left_semi").join(s.ext_symbols(), "feature", "left_semi")
    labels = s.subjects().select("subject_id", "label")
    primary = zscore_long(s.subject_cells().join(bounded(genes), "feature", "left_semi")).join(labels, "subject_id")
    centroids = s.stage("centroids", lambda: primary.groupBy("label", "feature").agg(F.avg("z").alias("centre")))
    external = collapsed_cells(s.table("ext_probes").join(bounded(genes), F.col("Hugo_Symbol") == F.col("feature"), "left_semi"))
    found = C.nearest_centroids(zscore_long(external), centroids)
    known = s.table("ext_clinical").select(F.col("PATIENT_ID").alias("sample_id"), harmonise("CLAUDIN_SUBTYPE").alias("label"))
    samples = s.table("ext_probes").select("sample_id").distinct()
    return samples.join(known, "sample_id", "left").join(found, "sample_id", "left").select(
        "sample_id", "label", "predicted", "correlation", "margin"
    )


def correct_class_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Restricted model's external predictions, corrected for class shares that differ from training.

    The shares are estimated from the predicted probabilities alone.  Writes the
    training, estimated and known shares (``class_shares``) and the report per
    class before and after the correction (``shift_reports``).
    """
    s = Study.of(spark, folder)
    labels = s.class_labels()
    counts = {r.label: r["count"] for r in s.train_subjects().groupBy("label").count().collect()}
    trained = [counts[x] / sum(counts.values()) for x in labels]
    rows = s.restricted_predictions().where(F.col("cohort") == "external")
    shares = s.value("shifted_shares", lambda: {"shares": C.shifted_shares(rows, trained)})["shares"]
    likeliest = lambda c: decode(labels, F.array_position(c, F.array_max(c)).cast("int") - 1)
    corrected = rows.select(
        "sample_id",
        F.col("actual").alias("label"),
        F.col("probability").alias("raw"),
        C.reweighted(F.col("probability"), trained, shares).alias("adjusted"),
    ).withColumns({"raw_label": likeliest(F.col("raw")), "adjusted_label": likeliest(F.col("adjusted"))})

    def side_by_side() -> DataFrame:
        estimated = spark.createDataFrame(list(zip(labels, trained, shares)), "label string, trained double, estimated double")
        counted = corrected.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        known = counted.select("label", (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))).alias("known"))
        return estimated.join(known, "label", "left").fillna(0.0, "known")

    def reports() -> DataFrame:
        report = lambda c: MT.class_report(corrected.select(F.col("label").alias("actual"), F.col(c).alias("predicted")))
        before, after = (report(c).withColumn("stage", F.lit(n)) for c, n in (("raw_label", "before"), ("adjusted_label", "after")))
        return before.unionByName(after)

    s.stage("class_shares", side_by_side)
    s.stage("shift_reports", reports)
    return corrected
