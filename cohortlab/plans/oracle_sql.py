"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant reads the study tables registered as views under their own
names and returns the same columns as the job it describes.  The tests run
them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

CLINICAL_COLUMNS = [
    ("sample_barcode", False), ("case_id", False), ("submitter_id", False), ("disease_type", False),
    ("primary_site", False), ("gender", False), ("age_at_index", True), ("vital_status", False),
    ("ajcc_pathologic_stage", False), ("days_to_last_follow_up", True), ("sample_type", False),
    ("notes", False), ("tumor_size_mm", True), ("er_ihc_status", False),
]


def _subject(col: str) -> str:
    return f"array_to_string(string_split({col}, '-')[1:3], '-')"


def _primary(col: str) -> str:
    return f"starts_with(split_part({col}, '-', 4), '01')"


def _missing(col: str, numeric: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if numeric else f"{col} IS NULL"


RUNS = "SELECT DISTINCT sample_pos, sample_barcode FROM expr_matrix"

LABELS_BY_SUBJECT = f"""
SELECT subject_id, label FROM (
  SELECT {_subject('bcr_patient_barcode')} AS subject_id, SUBTYPE AS label, line_no FROM subtype_labels
  WHERE SUBTYPE IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY line_no) = 1
"""

PRIMARY_TUMOUR_RUNS = f"SELECT sample_pos, sample_barcode FROM ({RUNS}) WHERE {_primary('sample_barcode')}"

SUBJECT_OF_BARCODE = f"""
SELECT barcode, {_subject('barcode')} AS subject_id FROM (
  SELECT sample_barcode AS barcode FROM expr_matrix UNION SELECT bcr_patient_barcode FROM subtype_labels)
"""

COMPLETE_OUTCOME_AND_LABEL_ROWS = """
SELECT 'survival_times' AS source, sample AS key, CAST(NULL AS BIGINT) AS row_id
FROM survival_times WHERE os IS NOT NULL AND os_time IS NOT NULL AND NOT isnan(os_time)
UNION ALL
SELECT 'subtype_labels', bcr_patient_barcode, line_no FROM subtype_labels WHERE SUBTYPE IS NOT NULL
"""

RUNS_WITH_CLINICAL = f"""
SELECT r.sample_pos, r.sample_barcode, c.case_id, c.disease_type
FROM ({RUNS}) r JOIN (SELECT DISTINCT sample_barcode, case_id, disease_type FROM clinical) c USING (sample_barcode)
"""

RUNS_WITH_SURVIVAL = f"""
SELECT r.sample_pos, r.sample_barcode, s.os_time, s.os
FROM ({RUNS}) r LEFT JOIN survival_times s ON s.sample = r.sample_barcode
"""

RUNS_WITH_LABELS = f"""
SELECT r.sample_pos, l.subject_id, l.label
FROM ({RUNS}) r JOIN ({LABELS_BY_SUBJECT}) l ON l.subject_id = {_subject('r.sample_barcode')}
"""

FIRST_RUN_PER_SUBJECT = f"""
SELECT {_subject('sample_barcode')} AS subject_id, sample_pos, sample_barcode FROM ({RUNS})
QUALIFY row_number() OVER (PARTITION BY {_subject('sample_barcode')} ORDER BY sample_pos) = 1
"""

_MISSING_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c, num)}) AS n_missing, count(*) AS n_rows FROM clinical"
    for c, num in CLINICAL_COLUMNS
)

CLINICAL_MISSING_PROFILE = f"""
SELECT column_name, n_missing, 100.0 * n_missing / n_rows AS pct_missing FROM ({_MISSING_COUNTS})
"""

CLINICAL_SPARSE_COLUMNS = f"""
SELECT column_name, n_missing / n_rows AS missing_share, n_missing / n_rows <= 0.40 AS kept FROM ({_MISSING_COUNTS})
"""

CLINICAL_MEDIAN_FILLED = """
WITH m AS (
  SELECT median(age_at_index) AS a, median(days_to_last_follow_up) AS d, median(tumor_size_mm) AS t FROM clinical)
SELECT DISTINCT sample_barcode AS sample_id,
  coalesce(age_at_index, m.a) AS age_at_index,
  coalesce(days_to_last_follow_up, m.d) AS days_to_last_follow_up,
  coalesce(tumor_size_mm, m.t) AS tumor_size_mm
FROM clinical, m
"""

CLINICAL_TEXT_FILLED = """
SELECT DISTINCT sample_barcode AS sample_id,
  coalesce(gender, 'Unknown') AS gender,
  coalesce(ajcc_pathologic_stage, 'Unknown') AS ajcc_pathologic_stage,
  coalesce(notes, 'Unknown') AS notes,
  coalesce(er_ihc_status, 'Unknown') AS er_ihc_status
FROM clinical
"""

PREPARED_SUBJECTS = f"""
WITH prim AS (
  SELECT sample_pos, sample_barcode, {_subject('sample_barcode')} AS subject_id FROM ({RUNS})
  WHERE {_primary('sample_barcode')}),
joined AS (
  SELECT p.subject_id, p.sample_barcode, p.sample_pos, l.label, s.os_time, s.os
  FROM prim p
  JOIN (SELECT DISTINCT sample_barcode FROM clinical) c USING (sample_barcode)
  LEFT JOIN survival_times s ON s.sample = p.sample_barcode
  JOIN ({LABELS_BY_SUBJECT}) l USING (subject_id))
SELECT subject_id, sample_barcode, sample_pos, label, os_time, os FROM joined
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY sample_pos) = 1
"""

PREPARED_CLASS_COUNTS = f"SELECT label, count(*) AS n FROM ({PREPARED_SUBJECTS}) GROUP BY label"

PREPARATION_ATTRITION = f"""
WITH f AS (
  SELECT subject_id, {_primary('sample_barcode')} AS prim,
    sample_barcode IN (SELECT sample_barcode FROM clinical) AS clin,
    subject_id IN (SELECT subject_id FROM ({LABELS_BY_SUBJECT})) AS lab
  FROM (SELECT sample_pos, sample_barcode, {_subject('sample_barcode')} AS subject_id FROM ({RUNS})))
SELECT 1 AS step, 'runs' AS name, count(*) AS n_rows FROM f
UNION ALL SELECT 2, 'primary', count(*) FILTER (WHERE prim) FROM f
UNION ALL SELECT 3, 'with_clinical', count(*) FILTER (WHERE prim AND clin) FROM f
UNION ALL SELECT 4, 'with_survival_left', count(*) FILTER (WHERE prim AND clin) FROM f
UNION ALL SELECT 5, 'with_label', count(*) FILTER (WHERE prim AND clin AND lab) FROM f
UNION ALL SELECT 6, 'one_per_subject', count(DISTINCT subject_id) FILTER (WHERE prim AND clin AND lab) FROM f
"""

MATRIX_CELLS = """
SELECT sample_pos, feature_pos, sample_barcode, feature_id,
  CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS DOUBLE) END AS value
FROM expr_matrix
"""

PROBE_CELLS = """
SELECT probe_pos, sample_id, Hugo_Symbol AS feature, Entrez_Gene_Id AS entrez,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM ext_probes
"""

FEATURE_DICTIONARY = """
SELECT id AS feature_id, gene AS symbol FROM feature_map
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
"""

LABEL_ROWS = f"""
SELECT line_no, bcr_patient_barcode AS raw_key, {_subject('bcr_patient_barcode')} AS subject_id, SUBTYPE AS label
FROM subtype_labels
"""

FEATURE_NAMES = f"""
WITH named AS (
  SELECT i.feature_id, d.symbol FROM (SELECT DISTINCT feature_id FROM expr_matrix) i
  LEFT JOIN ({FEATURE_DICTIONARY}) d USING (feature_id)),
per AS (SELECT symbol, count(*) AS n FROM named WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT feature_id,
  CASE WHEN named.symbol IS NULL THEN feature_id WHEN per.n > 1 THEN named.symbol || ':' || feature_id
       ELSE named.symbol END AS feature,
  named.symbol IS NOT NULL AS mapped
FROM named LEFT JOIN per ON per.symbol = named.symbol
"""

PRIMARY_CELLS = f"""
SELECT e.sample_pos, n.feature, CASE WHEN isnan(e.value) THEN NULL ELSE CAST(e.value AS DOUBLE) END AS value
FROM expr_matrix e
JOIN (SELECT feature_id, min(feature_pos) AS feature_pos FROM expr_matrix GROUP BY feature_id) k
  USING (feature_id, feature_pos)
JOIN ({FEATURE_NAMES}) n USING (feature_id)
"""

FEATURE_MOMENTS = f"""
SELECT feature, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance
FROM ({PRIMARY_CELLS}) GROUP BY feature
"""

KEPT_FEATURES = f"""
SELECT feature, mean, variance FROM (
  SELECT feature, avg(value) AS mean, var_samp(value) AS variance
  FROM ({PRIMARY_CELLS}) c JOIN ({PREPARED_SUBJECTS}) p USING (sample_pos) GROUP BY feature)
WHERE variance > 0.01 AND mean > 1.0
"""

COLLAPSED_PROBES = """
SELECT Hugo_Symbol AS feature, sample_id, avg(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value,
  count(*) AS n_probes
FROM ext_probes WHERE Hugo_Symbol IS NOT NULL GROUP BY Hugo_Symbol, sample_id
"""

DUPLICATE_NAMES = f"""
SELECT 'primary_ids' AS source, count(*) AS n_names, count(DISTINCT feature_id) AS n_distinct,
  count(*) - count(DISTINCT feature_id) AS n_extra
FROM (SELECT DISTINCT feature_pos, feature_id FROM expr_matrix)
UNION ALL
SELECT 'primary_symbols', count(*), count(DISTINCT symbol), count(*) - count(DISTINCT symbol)
FROM (SELECT DISTINCT feature_id FROM expr_matrix) i JOIN ({FEATURE_DICTIONARY}) d USING (feature_id)
WHERE symbol IS NOT NULL
UNION ALL
SELECT 'external_symbols', count(*), count(DISTINCT Hugo_Symbol), count(*) - count(DISTINCT Hugo_Symbol)
FROM (SELECT DISTINCT probe_pos, Hugo_Symbol FROM ext_probes) WHERE Hugo_Symbol IS NOT NULL
"""

_EXTERNAL_LABEL = (
    "CASE WHEN CLAUDIN_SUBTYPE IN ('LumA', 'LumB', 'Her2', 'Basal', 'Normal') THEN 'BRCA_' || CLAUDIN_SUBTYPE END"
)
_EXTERNAL_EVENT = "CAST(split_part(OS_STATUS, ':', 1) AS INTEGER)"

EXTERNAL_LABELS = f"SELECT PATIENT_ID AS patient_id, {_EXTERNAL_LABEL} AS label FROM ext_clinical"

EXTERNAL_EVENTS = f"SELECT PATIENT_ID AS patient_id, {_EXTERNAL_EVENT} AS event FROM ext_clinical"

EXTERNAL_SAMPLES = f"""
SELECT sample_id, raw_label, label, duration, event,
  label IS NOT NULL AND duration IS NOT NULL AND event IS NOT NULL AS used
FROM (
  SELECT s.sample_id, c.CLAUDIN_SUBTYPE AS raw_label, {_EXTERNAL_LABEL} AS label,
    c.OS_MONTHS AS duration, {_EXTERNAL_EVENT} AS event
  FROM (SELECT DISTINCT sample_id FROM ext_probes) s JOIN ext_clinical c ON c.PATIENT_ID = s.sample_id)
"""

MISSING_SIGNATURE_GENES = """
WITH ids AS (SELECT DISTINCT upload_id FROM uploaded_profiles WHERE row_no = 0),
present AS (SELECT DISTINCT upload_id, column_name FROM uploaded_profiles WHERE row_no = 0),
miss AS (
  SELECT i.upload_id, g.gene, g.position FROM ids i, signature_genes g
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.upload_id = i.upload_id AND p.column_name = g.gene))
SELECT i.upload_id, CAST(count(m.gene) AS INTEGER) AS n_missing,
  coalesce((list(m.gene ORDER BY m.position) FILTER (WHERE m.gene IS NOT NULL))[1:5], []) AS first_missing
FROM ids i LEFT JOIN miss m USING (upload_id) GROUP BY i.upload_id
"""

KAPLAN_MEIER_BY_LABEL = f"""
WITH r AS (
  SELECT label, os_time AS time, os AS event FROM ({PREPARED_SUBJECTS})
  WHERE os_time IS NOT NULL AND os IS NOT NULL),
t AS (
  SELECT label, time, count(*) AS m, sum(event) AS d FROM r GROUP BY label, time
  UNION ALL SELECT DISTINCT label, 0.0, 0, 0 FROM r),
g AS (SELECT label, time, sum(m) AS m, sum(d) AS d FROM t GROUP BY label, time),
n AS (SELECT *, sum(m) OVER (PARTITION BY label ORDER BY time DESC) AS n FROM g),
s AS (
  SELECT *, product(1 - d / n) OVER (PARTITION BY label ORDER BY time) AS sv,
    sum(CASE WHEN n > d THEN d / (n * (n - d)) ELSE 0 END) OVER (PARTITION BY label ORDER BY time) AS gw
  FROM n)
SELECT label, time, n AS n_at_risk, d AS events, m - d AS censored, sv AS survival,
  CASE WHEN sv > 0 AND sv < 1 THEN pow(sv, exp(1.959964 * sqrt(gw) / abs(ln(sv)))) ELSE sv END AS lower,
  CASE WHEN sv > 0 AND sv < 1 THEN pow(sv, exp(-1.959964 * sqrt(gw) / abs(ln(sv)))) ELSE sv END AS upper
FROM s
"""
