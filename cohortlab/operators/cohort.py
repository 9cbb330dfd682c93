"""Cohort preparation: sample-type filter, joins to side tables, one run per subject.

A *run* is one column of the primary matrix (``sample_pos``).  A subject can
have several runs; the pooled reference sample is run once per batch under
one barcode, so grouping is always by ``sample_pos`` or ``subject_id`` and
uses partial aggregates (``min_by``) that combine map-side, never by
collecting a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.barcodes import is_primary_tumour, subject_id
from .joins import bounded

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def sample_runs(matrix: DataFrame) -> DataFrame:
    """Distinct ``(sample_pos, sample_barcode)`` of a long matrix."""
    # Picking a text per group sorts all rows, so the cells are counted by run first.
    counted = matrix.groupBy("sample_pos", "sample_barcode").agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("sample_pos").agg(F.max_by("sample_barcode", "_n").alias("sample_barcode"))


def filter_sample_type(runs: DataFrame, barcode: str = "sample_barcode") -> DataFrame:
    """Keep primary-tumour runs: fourth barcode field starting with '01'."""
    return runs.where(is_primary_tumour(barcode))


def with_subject(df: DataFrame, barcode: str = "sample_barcode", out: str = "subject_id") -> DataFrame:
    """Attach the subject key derived from a barcode."""
    return df.withColumn(out, subject_id(barcode))


def distinct_clinical(clinical: DataFrame, key: str = "sample_barcode") -> DataFrame:
    """One clinical row per sample; repeated rows are identical copies."""
    return clinical.dropDuplicates([key])


def join_clinical(runs: DataFrame, clinical: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Runs having a clinical row (inner join on the barcode)."""
    side = distinct_clinical(clinical).select("sample_barcode", *columns)
    return runs.join(side, "sample_barcode", "inner")


def join_survival(runs: DataFrame, survival: DataFrame) -> DataFrame:
    """Attach ``os_time`` and ``os`` where a survival row exists (left join)."""
    side = survival.select(
        F.col("sample").alias("sample_barcode"),
        F.col("os_time").cast("double").alias("os_time"),
        F.col("os").cast("int").alias("os"),
    )
    return runs.join(side, "sample_barcode", "left")


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(subset=list(columns))


def labels_by_subject(labels: DataFrame, key: str = "bcr_patient_barcode", label: str = "SUBTYPE") -> DataFrame:
    """One label per subject: null labels dropped, the first line kept.

    The key may be a subject id or a shortened barcode; both reduce to the
    subject with the same rule.
    """
    return (
        labels.where(F.col(label).isNotNull())
        .withColumn("subject_id", subject_id(key))
        .groupBy("subject_id")
        .agg(F.min_by(F.col(label), F.col("line_no")).alias("label"))
    )


def join_labels(runs: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach subject labels through the derived subject key (inner join)."""
    if "subject_id" not in runs.columns:
        runs = with_subject(runs)
    return runs.join(labels_by_subject(labels), "subject_id", "inner")


def keep_first(df: DataFrame, key: str = "subject_id", order: str = "sample_pos") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    ``min_by`` over a struct is a partial aggregate, so a subject with very
    many runs is combined map-side instead of landing whole in one task.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def is_missing(df: DataFrame, name: str) -> F.Column:
    field = df.schema[name]
    c = F.col(name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _missing_counts(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)
    ]
    stack = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(cols))
    return df.agg(*aggs).selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, n_missing)")


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count and percentage per column, in one pass over the table.

    Empty text is a value, not a gap; NaN counts as missing.
    """
    return _missing_counts(df, columns).select(
        "column_name",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("_rows")).alias("pct_missing"),
    )


def sparse_columns(df: DataFrame, columns: Sequence[str] | None = None, max_missing: float = 0.40) -> DataFrame:
    """Missing share per column and whether it is kept (share <= max_missing)."""
    share = F.col("n_missing") / F.col("_rows")
    return _missing_counts(df, columns).select(
        "column_name", share.alias("missing_share"), (share <= F.lit(max_missing)).alias("kept")
    )


def drop_sparse_columns(df: DataFrame, columns: Sequence[str], max_missing: float = 0.40) -> DataFrame:
    """Drop the listed columns that are more than ``max_missing`` missing."""
    shares = sparse_columns(df, columns, max_missing)
    dropped = [r.column_name for r in shares.where(~F.col("kept")).collect()]
    return df.drop(*dropped)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


#: Ranges that the values around a median are counted in, per pass.
VALUE_RANGES = 1024


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact, interpolated median of each column over its finite values.

    Values are counted in ranges, and each pass looks only into the range that
    holds the middle, until one value is left.  No task holds all distinct values.
    """
    if not columns:
        return {}
    values = [F.when(~is_missing(df, c), F.col(c).cast("double")) for c in columns]
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), v.alias("value")) for i, v in enumerate(values)])
    cells = df.select(F.inline(pairs)).where(F.abs("value") < float("inf"))
    counts = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).persist()
    totals = counts.groupBy("column").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    # Per column and middle rank: the range that holds it, and the number of values below that range.
    middle = {(r.column, rank): (r.low, r.high, 0) for r in totals for rank in {(r.n - 1) // 2, r.n // 2}}
    while wide := [(*key, low, high) for key, (low, high, _) in middle.items() if low < high]:
        ranges = df.sparkSession.createDataFrame(wide, "column int, rank long, low double, high double")
        inside = counts.join(bounded(ranges), "column").where(F.col("value").between(F.col("low"), F.col("high")))
        share = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        place = F.least(F.floor(share * VALUE_RANGES), F.lit(VALUE_RANGES - 1)).alias("place")
        found = inside.groupBy("column", "rank", place).agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for key, own in groupby(found.orderBy("column", "rank", "place").collect(), key=lambda r: (r.column, r.rank)):
            below = middle[key][2]
            for r in own:
                if r.rank < below + r.n:
                    middle[key] = (r.low, r.high, below)
                    break
                below += r.n
    counts.unpersist()
    ends = {i: [low for (column, _), (low, _, _) in middle.items() if column == i] for i in range(len(columns))}
    return {c: sum(ends[i]) / len(ends[i]) if ends[i] else None for i, c in enumerate(columns)}


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill gaps in numeric columns with each column's exact median; all-null columns stay null."""
    medians = column_medians(df, columns)
    out = df
    for c in columns:
        filled = F.col(c).cast("double")
        if medians[c] is not None:
            filled = F.when(is_missing(df, c), F.lit(medians[c])).otherwise(filled)
        out = out.withColumn(c, filled)
    return out


def impute_constant(df: DataFrame, columns: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Fill gaps in text columns with a constant; other values unchanged."""
    return df.na.fill(value, subset=list(columns)) if columns else df


def prepared_runs(matrix: DataFrame, clinical: DataFrame, survival: DataFrame, labels: DataFrame) -> DataFrame:
    """Runs that pass every filter and join of cohort preparation, before one-per-subject."""
    runs = filter_sample_type(sample_runs(matrix))
    runs = join_clinical(runs, clinical)
    runs = join_survival(runs, survival)
    return join_labels(with_subject(runs), labels)


def prepare_subjects(matrix: DataFrame, clinical: DataFrame, survival: DataFrame, labels: DataFrame) -> DataFrame:
    """One clean, labelled run per subject: the first primary-tumour run in file order."""
    runs = prepared_runs(matrix, clinical, survival, labels)
    kept = keep_first(runs.select("subject_id", "sample_barcode", "sample_pos", "label", "os_time", "os"))
    return kept.select("subject_id", "sample_barcode", "sample_pos", "label", "os_time", "os")


def attrition(matrix: DataFrame, clinical: DataFrame, survival: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows left after each filter and join, from one flagged run table and one aggregate."""
    runs = with_subject(sample_runs(matrix))
    has_clin = distinct_clinical(clinical).select("sample_barcode", F.lit(True).alias("_clin"))
    has_label = labels_by_subject(labels).select("subject_id", F.lit(True).alias("_lab"))
    flagged = (
        runs.withColumn("_prim", is_primary_tumour("sample_barcode"))
        .join(has_clin, "sample_barcode", "left")
        .join(has_label, "subject_id", "left")
    )
    ok_clin = F.col("_prim") & F.col("_clin").isNotNull()
    ok_lab = ok_clin & F.col("_lab").isNotNull()
    counts = flagged.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(F.col("_prim")).alias("s2"),
        F.count_if(ok_clin).alias("s3"),
        F.count_if(ok_clin).alias("s4"),
        F.count_if(ok_lab).alias("s5"),
        F.count_distinct(F.when(ok_lab, F.col("subject_id"))).alias("s6"),
    )
    names = ["runs", "primary", "with_clinical", "with_survival_left", "with_label", "one_per_subject"]
    stack = ", ".join(f"{i + 1}, '{n}', s{i + 1}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack(6, {stack}) as (step, name, n_rows)").select(
        F.col("step").cast("int"), "name", F.col("n_rows").cast("bigint")
    )


def class_counts(subjects: DataFrame, label: str = "label") -> DataFrame:
    """Distinct labels and their sizes."""
    return subjects.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
