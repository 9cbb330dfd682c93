"""Jobs compared with their reference SQL, run in DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from cohortlab.plans import oracle_sql as Q
from cohortlab.plans import preparation as P
from cohortlab.plans import scoring as SC
from cohortlab.plans import survival as SV
from cohortlab.plans import validation as V

CASES = {
    "filter_sample_type": (P.filter_sample_type, Q.PRIMARY_TUMOUR_RUNS),
    "derive_subject_id": (P.derive_subject_id, Q.SUBJECT_OF_BARCODE),
    "drop_incomplete": (P.drop_incomplete, Q.COMPLETE_OUTCOME_AND_LABEL_ROWS),
    "join_clinical": (P.join_clinical, Q.RUNS_WITH_CLINICAL),
    "join_survival": (P.join_survival, Q.RUNS_WITH_SURVIVAL),
    "join_labels": (P.join_labels, Q.RUNS_WITH_LABELS),
    "keep_first": (P.keep_first, Q.FIRST_RUN_PER_SUBJECT),
    "missing_profile": (P.missing_profile, Q.CLINICAL_MISSING_PROFILE),
    "drop_sparse_columns": (P.drop_sparse_columns, Q.CLINICAL_SPARSE_COLUMNS),
    "impute_median": (P.impute_median, Q.CLINICAL_MEDIAN_FILLED),
    "impute_constant": (P.impute_constant, Q.CLINICAL_TEXT_FILLED),
    "class_counts": (P.class_counts, Q.PREPARED_CLASS_COUNTS),
    "cohort_attrition": (P.cohort_attrition, Q.PREPARATION_ATTRITION),
    "prepare_cohort": (P.prepare_cohort, Q.PREPARED_SUBJECTS),
    "read_matrix": (P.read_matrix, Q.MATRIX_CELLS),
    "read_annotated_matrix": (P.read_annotated_matrix, Q.PROBE_CELLS),
    "read_feature_map": (P.read_feature_map, Q.FEATURE_DICTIONARY),
    "read_label_table": (P.read_label_table, Q.LABEL_ROWS),
    "map_feature_ids": (P.map_feature_ids, Q.FEATURE_NAMES),
    "feature_moments": (P.feature_moments, Q.FEATURE_MOMENTS),
    "filter_features": (P.filter_features, Q.KEPT_FEATURES),
    "collapse_probes": (V.collapse_probes, Q.COLLAPSED_PROBES),
    "duplicate_audit": (P.duplicate_audit, Q.DUPLICATE_NAMES),
    "harmonise_labels": (V.harmonise_labels, Q.EXTERNAL_LABELS),
    "derive_event_flag": (V.derive_event_flag, Q.EXTERNAL_EVENTS),
    "join_external_cohort": (V.join_external_cohort, Q.EXTERNAL_SAMPLES),
    "check_required_features": (SC.check_required_features, Q.MISSING_SIGNATURE_GENES),
    "kaplan_meier": (SV.kaplan_meier, Q.KAPLAN_MEIER_BY_LABEL),
}

TABLES = ["expr_matrix", "feature_map", "clinical", "survival_times", "subtype_labels", "ext_probes", "ext_clinical",
          "uploaded_profiles", "signature_genes"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = rows_of(tuple(r) for r in df.collect())
    con = duck(folder)
    res = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    want = rows_of(res)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == pytest.approx(w, rel=1e-6, abs=1e-9) if all(isinstance(x, (int, float, type(None))) for x in g) else g == w
