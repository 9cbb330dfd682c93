"""Survival jobs: curves and log-rank by label and by predicted class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import survival as SV
from ..operators.cohort import distinct_clinical
from ..operators.hazards import adjusted_label_effects
from .study import Study


def _outcomes(s: Study) -> DataFrame:
    return s.subjects().select("subject_id", "label", F.col("os_time").alias("duration"), F.col("os").alias("event"))


def kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curve per label of the prepared cohort, with a 95% band."""
    return SV.kaplan_meier(_outcomes(Study.of(spark, folder)))


def log_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank test that the survival curves of all labels are equal."""
    return SV.log_rank(_outcomes(Study.of(spark, folder)))


def adjusted_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Whether subtypes differ in survival once age is taken into account, in each cohort."""
    s = Study.of(spark, folder)
    ages = distinct_clinical(s.table("clinical")).select("sample_barcode", F.col("age_at_index").alias("age"))
    outcomes = s.subjects().select("sample_barcode", "label", F.col("os_time").alias("duration"), F.col("os").alias("event"))
    outer_ages = s.table("ext_clinical").select(F.col("PATIENT_ID").alias("sample_id"), F.col("AGE_AT_DIAGNOSIS").alias("age"))
    cohorts = {"primary": outcomes.join(ages, "sample_barcode"), "external": s.ext_kept().join(outer_ages, "sample_id")}
    effects = [adjusted_label_effects(rows, "BRCA_LumA").select(F.lit(name).alias("cohort"), "*") for name, rows in cohorts.items()]
    return effects[0].unionByName(effects[1])


def by_prediction(s: Study, pred: DataFrame, outcomes: DataFrame, prefix: str) -> DataFrame:
    """Per predicted group: size, events and the log-rank statistic over all groups."""
    rows = pred.join(outcomes, "sample_id", "inner").where(F.col("duration").isNotNull() & F.col("event").isNotNull())
    rows = rows.select("sample_id", "predicted", "duration", "event")
    s.stage(f"{prefix}_km", lambda: SV.kaplan_meier(rows, group="predicted"))
    test = SV.log_rank(rows, group="predicted").select("chi2", "log10_p").first()
    sizes = rows.groupBy("predicted").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("event").cast("long")).alias("events")
    )
    return sizes.select(
        "predicted",
        F.col("n").cast("bigint"),
        F.col("events").cast("bigint"),
        F.lit(test.chi2).cast("double").alias("chi2"),
        F.lit(test.log10_p).cast("double").alias("log10_p"),
    )


def survival_by_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Curves and log-rank on the test set grouped by the chosen model's predicted label."""
    s = Study.of(spark, folder)
    subjects = s.subjects()
    if "os_time" not in subjects.columns or "os" not in subjects.columns:
        return spark.createDataFrame([], "predicted string, n bigint, events bigint, chi2 double, log10_p double")
    pred = s.test_predictions().select(F.col("subject_id").alias("sample_id"), "predicted")
    outcomes = subjects.select(F.col("subject_id").alias("sample_id"), F.col("os_time").alias("duration"), F.col("os").alias("event"))
    return by_prediction(s, pred, outcomes, "test")
