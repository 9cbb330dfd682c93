"""Readers that bring delivered tables into the engine's long, keyed form.

Matrices are kept long (one row per cell) with their file positions as
ordinals, so "first in file order" stays well defined after any shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.barcodes import subject_id

SAMPLE_KEY_CANDIDATES = ("sample", "sampleID", "submitter_id.samples", "_PATIENT")
SAMPLE_KEY_PATTERN = "sample|id$"
LABEL_KEY_CANDIDATES = ("Patient ID", "PATIENT_ID", "_PATIENT", "bcr_patient_barcode", "sample")
LABEL_COLUMN_CANDIDATES = ("SUBTYPE", "Subtype", "PAM50")
# Columns of a prepared wide table that are clinical attributes by name.
CLINICAL_COLUMNS = (
    "gender",
    "age_at_index",
    "vital_status",
    "ajcc_pathologic_stage",
    "days_to_last_follow_up",
    "sample_type",
    "notes",
    "os",
    "os_time",
)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def clean_value(col: str = "value") -> F.Column:
    """A measurement as double, with NaN turned into null."""
    v = F.col(col).cast("double")
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def read_matrix(matrix: DataFrame) -> DataFrame:
    """Long cells of a feature-by-sample matrix; values as double, NaN as null.

    Nothing is dropped: repeated barcodes and repeated ids stay as delivered.
    """
    return matrix.select(
        F.col("sample_pos").cast("bigint").alias("sample_pos"),
        F.col("feature_pos").cast("int").alias("feature_pos"),
        "sample_barcode",
        "feature_id",
        clean_value("value").alias("value"),
    )


def read_annotated_matrix(
    probes: DataFrame,
    feature_col: str = "Hugo_Symbol",
    annotation_col: str = "Entrez_Gene_Id",
) -> DataFrame:
    """Long cells of a probe matrix whose rows carry a symbol and an Entrez id."""
    return probes.select(
        F.col("probe_pos").cast("int").alias("probe_pos"),
        "sample_id",
        F.col(feature_col).alias("feature"),
        F.col(annotation_col).cast("bigint").alias("entrez"),
        clean_value("value").alias("value"),
    )


def read_feature_map(feature_map: DataFrame, id_col: str = "id", symbol_col: str = "gene", order_col: str = "line_no") -> DataFrame:
    """Id-to-symbol dictionary; for a repeated id the last line wins, even when its symbol is null."""
    return feature_map.groupBy(F.col(id_col).alias("feature_id")).agg(
        F.max_by(F.col(symbol_col), F.col(order_col)).alias("symbol")
    )


def resolve_column(columns: Sequence[str], names: Sequence[str], pattern: str | None = None) -> str:
    """The column that plays a role: by the preference of ``names``, then by ``pattern``.

    The pattern ignores case; each of its alternatives is preferred to the next.
    """
    ranked = [(names.index(c), 0, c) for c in columns if c in names]
    for place, wanted in enumerate(pattern.split("|") if pattern else ()):
        ranked += [(len(names) + place, at, c) for at, c in enumerate(columns) if re.search(wanted, c, re.IGNORECASE)]
    if not ranked:
        raise ValueError(f"none of {list(columns)} is named like {list(names)}" + (f" or matches {pattern}" if pattern else ""))
    return min(ranked)[2]


def read_sample_table(table: DataFrame, candidates: Sequence[str] = SAMPLE_KEY_CANDIDATES) -> tuple[DataFrame, str]:
    """Rename the detected key column to ``sample_id``; returns the table and the chosen name."""
    key = resolve_column(table.columns, candidates, SAMPLE_KEY_PATTERN)
    return table.withColumnRenamed(key, "sample_id"), key


def sample_key_counts(table: DataFrame, source: str) -> DataFrame:
    """Rows per key value of a sample table, with the detected key column's name."""
    renamed, key = read_sample_table(table)
    return renamed.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(source).alias("source"), F.lit(key).alias("key_column"), "sample_id", "n_rows"
    )


def read_label_table(
    labels: DataFrame,
    key_candidates: Sequence[str] = LABEL_KEY_CANDIDATES,
    label_candidates: Sequence[str] = LABEL_COLUMN_CANDIDATES,
    order_col: str = "line_no",
) -> DataFrame:
    """Subject labels with key and label columns found by name; null labels kept."""
    key = resolve_column(labels.columns, key_candidates)
    label = resolve_column(labels.columns, label_candidates)
    return labels.select(
        F.col(order_col).cast("bigint").alias("line_no"),
        F.col(key).alias("raw_key"),
        subject_id(F.col(key)).alias("subject_id"),
        F.col(label).alias("label"),
    )


def column_roles(
    table: DataFrame,
    id_columns: Sequence[str] = ("sample_barcode", "sample_id", "subject_id", "label"),
    clinical_columns: Sequence[str] = CLINICAL_COLUMNS,
) -> DataFrame:
    """Role of each column of a wide table: 'id', 'clinical' or 'feature'.

    Clinical columns are those named in ``clinical_columns`` (exact,
    case-sensitive) and every non-numeric column; numeric others are features.
    """
    rows = []
    for field in table.schema.fields:
        if field.name in id_columns:
            role = "id"
        elif field.name in clinical_columns or not isinstance(field.dataType, NUMERIC_TYPES):
            role = "clinical"
        else:
            role = "feature"
        rows.append((field.name, role))
    return table.sparkSession.createDataFrame(rows, "column_name string, role string")
