"""Jobs of the preparation stage: raw tables to one clean labelled run per subject.

Each job takes a Spark session and the folder holding the study's tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.barcodes import subject_id
from ..operators import cohort as C
from ..operators import matrix as M
from ..operators.characteristics import describe_groups
from ..sources import readers as R
from .study import Study


def filter_sample_type(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-tumour runs: one row per kept ``sample_pos``."""
    runs = C.sample_runs(Study.of(spark, folder).table("expr_matrix"))
    return C.filter_sample_type(runs).select("sample_pos", "sample_barcode")


def derive_subject_id(spark: SparkSession, folder: str) -> DataFrame:
    """Subject key of every barcode of the matrix and of the label table."""
    s = Study.of(spark, folder)
    barcodes = (
        s.table("expr_matrix").select(F.col("sample_barcode").alias("barcode"))
        .unionByName(s.table("subtype_labels").select(F.col("bcr_patient_barcode").alias("barcode")))
        .distinct()
    )
    return barcodes.select("barcode", subject_id("barcode").alias("subject_id"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rows with both outcome columns, and label rows with a label."""
    s = Study.of(spark, folder)
    surv = C.drop_incomplete(s.table("survival_times"), ["os", "os_time"]).select(
        F.lit("survival_times").alias("source"), F.col("sample").alias("key"), F.lit(None).cast("bigint").alias("row_id")
    )
    lab = C.drop_incomplete(s.table("subtype_labels"), ["SUBTYPE"]).select(
        F.lit("subtype_labels").alias("source"),
        F.col("bcr_patient_barcode").alias("key"),
        F.col("line_no").cast("bigint").alias("row_id"),
    )
    return surv.unionByName(lab)


def join_clinical(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with both expression and a clinical row."""
    s = Study.of(spark, folder)
    runs = C.sample_runs(s.table("expr_matrix"))
    return C.join_clinical(runs, s.table("clinical"), ["case_id", "disease_type"]).select(
        "sample_pos", "sample_barcode", "case_id", "disease_type"
    )


def join_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Every run with its overall survival where present."""
    s = Study.of(spark, folder)
    runs = C.sample_runs(s.table("expr_matrix"))
    return C.join_survival(runs, s.table("survival_times")).select("sample_pos", "sample_barcode", "os_time", "os")


def join_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with their subject's label, joined through the derived subject key."""
    s = Study.of(spark, folder)
    runs = C.with_subject(C.sample_runs(s.table("expr_matrix")))
    return C.join_labels(runs, s.table("subtype_labels")).select("sample_pos", "subject_id", "label")


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first run in file order of every subject."""
    runs = C.with_subject(C.sample_runs(Study.of(spark, folder).table("expr_matrix")))
    return C.keep_first(runs.select("subject_id", "sample_pos", "sample_barcode")).select(
        "subject_id", "sample_pos", "sample_barcode"
    )


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing count and percentage of every clinical column, repeats included."""
    return C.missing_profile(Study.of(spark, folder).table("clinical"))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical columns kept (at most 40% missing) and dropped."""
    s = Study.of(spark, folder)
    return C.sparse_columns(s.table("clinical"), None, s.params.max_missing)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric clinical columns per sample, gaps filled with the column median."""
    clin = Study.of(spark, folder).table("clinical")
    cols = [c for c in C.numeric_columns(clin)]
    filled = C.impute_median(clin, cols)
    return C.distinct_clinical(filled).select(F.col("sample_barcode").alias("sample_id"), *cols)


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Text clinical columns per sample, gaps filled with 'Unknown'."""
    clin = C.distinct_clinical(Study.of(spark, folder).table("clinical"))
    cols = ["gender", "ajcc_pathologic_stage", "notes", "er_ihc_status"]
    return C.impute_constant(clin, cols).select(F.col("sample_barcode").alias("sample_id"), *cols)


def prepare_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """One clean labelled run per subject; writes cells, clinical and feature tables and the counts of each step."""
    s = Study.of(spark, folder)
    s.stage("attrition", lambda: cohort_attrition(spark, folder))
    s.clinical_clean()
    s.prepared_cells()
    return s.subjects().select("subject_id", "sample_barcode", "sample_pos", "label", "os_time", "os")


def baseline_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical variables of the prepared cohort by subtype, as delivered, with a test of difference each."""
    s = Study.of(spark, folder)
    numeric = ["age_at_index", "tumor_size_mm", "days_to_last_follow_up"]
    texts = ["disease_type", "gender", "vital_status", "ajcc_pathologic_stage", "er_ihc_status"]
    clinical = C.distinct_clinical(s.table("clinical")).select("sample_barcode", *numeric, *texts)
    return describe_groups(s.subjects().select("sample_barcode", "label").join(clinical, "sample_barcode"), numeric, texts)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects per label of the prepared cohort."""
    return C.class_counts(Study.of(spark, folder).subjects()).select("label", F.col("n").cast("bigint"))


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Rows remaining after each filter and join of preparation."""
    s = Study.of(spark, folder)
    return C.attrition(s.table("expr_matrix"), s.table("clinical"), s.table("survival_times"), s.table("subtype_labels"))


def read_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Primary matrix as long cells, values double, NaN as null."""
    return R.read_matrix(Study.of(spark, folder).table("expr_matrix"))


def read_annotated_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """External probe matrix as long cells with symbol and Entrez annotations."""
    return R.read_annotated_matrix(Study.of(spark, folder).table("ext_probes"))


def read_feature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Id-to-symbol dictionary, last line of a repeated id winning."""
    return R.read_feature_map(Study.of(spark, folder).table("feature_map"))


def read_sample_table(spark: SparkSession, folder: str) -> DataFrame:
    """Key column and rows per key of the clinical and survival tables."""
    s = Study.of(spark, folder)
    return R.sample_key_counts(s.table("clinical"), "clinical").unionByName(
        R.sample_key_counts(s.table("survival_times"), "survival_times")
    )


def read_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Subject labels with key and label columns found by name."""
    return R.read_label_table(Study.of(spark, folder).table("subtype_labels"))


def read_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Column roles of the wide clinical-plus-survival table."""
    s = Study.of(spark, folder)
    clin = C.distinct_clinical(s.table("clinical"))
    surv = s.table("survival_times").withColumnRenamed("sample", "sample_barcode")
    wide = clin.join(surv, "sample_barcode", "left")
    return R.column_roles(wide)


def ingest_primary_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical cells; repeated feature rows quarantined, unmapped ids reported."""
    s = Study.of(spark, folder)
    s.stage("quarantine", lambda: M.quarantined_rows(s.table("expr_matrix"), s.feature_names()))
    s.stage("unmapped_ids", lambda: M.unmapped_ids(s.feature_names()))
    return s.cells().select("sample_pos", "feature", "sample_barcode", "feature_id", "value")


def map_feature_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Name of each matrix feature id and whether a symbol was found."""
    return Study.of(spark, folder).feature_names().select("feature_id", "feature", "mapped")


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """n, mean and sample variance of every primary feature over all runs."""
    return M.feature_moments(Study.of(spark, folder).cells()).select(
        "feature", F.col("n").cast("bigint"), "mean", "variance"
    )


def filter_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features passing the variance and mean filter over the prepared cohort."""
    return Study.of(spark, folder).kept_features().select("feature", "mean", "variance")


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Feature names repeated beyond their first occurrence, per source."""
    s = Study.of(spark, folder)
    return M.duplicate_audit(s.table("expr_matrix"), s.table("feature_map"), s.table("ext_probes"))


def to_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each run as one array over the signature genes in position order."""
    s = Study.of(spark, folder)
    panel = s.table("signature_genes").select(F.col("gene").alias("feature"), "position")
    from pyspark.sql import Window

    panel = panel.withColumn("rank", F.row_number().over(Window.orderBy("position")))
    runs = C.sample_runs(s.table("expr_matrix"))
    arrays = M.panel_arrays(s.cells(), panel, key="sample_pos")
    n = panel.count()
    empty = F.array_repeat(F.lit(None).cast("double"), n)
    return runs.join(arrays, "sample_pos", "left").select(
        "sample_pos", "sample_barcode", F.coalesce("values", empty).alias("values")
    )


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prepared sample table and cells as CSV with a header, read them back, compare.

    A rerun overwrites what the previous run wrote; it never appends.
    """
    import os

    from ..sources.sinks import read_csv, same_rows, write_csv

    s = Study.of(spark, folder)
    tables = {"prepared_samples": s.subjects(), "prepared_cells": s.prepared_cells()}
    out = None
    for name, df in tables.items():
        path = os.path.join(s.workspace, "exchange", name)
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        row = same_rows(df, back).select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "same")
        out = row if out is None else out.unionByName(row)
    return out
