"""Jobs of the selection stage: split, rank tests, false-discovery control, panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sampling as S
from .study import Study


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test membership of every prepared subject, exact per-class quotas."""
    return Study.of(spark, folder).split().select("subject_id", "label", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Fold 0..k-1 of every training subject."""
    return Study.of(spark, folder).folds().select("subject_id", "label", "fold")


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """At most 300 training subjects in a seeded order."""
    s = Study.of(spark, folder)
    return S.sample_rows(s.train_subjects(), s.params.explain_rows, s.params.seed).select("subject_id")


def sample_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """One seeded example subject per label."""
    s = Study.of(spark, folder)
    return S.sample_per_class(s.subjects(), s.params.seed).select("label", "subject_id")


def drop_constant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Kept features that vary on the training rows."""
    return Study.of(spark, folder).tested_features().select("feature")


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    """Tie-corrected rank test of every tested feature across labels."""
    return Study.of(spark, folder).rank_tests().select("feature", "n", "statistic", "p_value", "log10_p")


def adjust_fdr(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted p-values and reject flags at the study's alpha."""
    return Study.of(spark, folder).adjusted().select("feature", "p_adj", "log10_p_adj", "significant")


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The panel: significant features in order, capped."""
    return Study.of(spark, folder).panel().select("rank", "feature")


def selection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of features tested, significant and kept."""
    s = Study.of(spark, folder)
    tests = s.adjusted().select("feature", "significant").join(s.panel().select("feature", "rank"), "feature", "left")
    return tests.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tested"),
        F.count_if(F.col("significant")).cast("bigint").alias("n_significant"),
        F.count("rank").cast("bigint").alias("n_kept"),
    )


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the panel on training rows; writes membership, reduced tables and all test results."""
    s = Study.of(spark, folder)
    s.split()
    s.adjusted()
    s.design()
    s.selection_counts()
    return s.panel().select("feature", "rank", "statistic", "log10_p", "log10_p_adj")


def project_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared subject's panel values in rank order."""
    return Study.of(spark, folder).design().select("subject_id", "values")
