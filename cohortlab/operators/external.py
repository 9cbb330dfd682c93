"""External cohort: probe collapse, clinical join, label recoding, panel alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import EXTERNAL_SUBTYPE_LABELS, event_flag, harmonise
from .joins import bounded
from .matrix import collapse_probes


def external_samples(probes: DataFrame, clinical: DataFrame, mapping: dict[str, str] = EXTERNAL_SUBTYPE_LABELS) -> DataFrame:
    """Matrix samples joined to clinical rows: ``sample_id, raw_label, label, duration, event, used``."""
    ids = probes.select("sample_id").distinct()
    clin = clinical.select(
        F.col("PATIENT_ID").alias("sample_id"),
        F.col("CLAUDIN_SUBTYPE").alias("raw_label"),
        harmonise("CLAUDIN_SUBTYPE", mapping).alias("label"),
        F.col("OS_MONTHS").cast("double").alias("duration"),
        event_flag("OS_STATUS").alias("event"),
    )
    joined = ids.join(clin, "sample_id", "inner")
    used = F.col("label").isNotNull() & F.col("duration").isNotNull() & F.col("event").isNotNull()
    return joined.withColumn("used", used)


def collapsed_cells(probes: DataFrame) -> DataFrame:
    """Probe values averaged per (symbol, sample), NaN treated as null."""
    from ..sources.readers import read_annotated_matrix

    return collapse_probes(read_annotated_matrix(probes))


def panel_coverage(panel: DataFrame, symbols: DataFrame) -> DataFrame:
    """Panel features present among ``symbols`` (exact match), in rank order."""
    present = symbols.select(F.col("feature").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    flagged = panel.join(present, panel["feature"] == present["_s"], "left")
    return flagged.select("feature", F.col("rank").cast("int"), F.col("_s").isNotNull().alias("present"))


def align_panel(z_cells: DataFrame, samples: DataFrame, panel: DataFrame) -> DataFrame:
    """Every (sample, panel feature) with its within-cohort z; 0 when absent or null.

    Built from one array per sample exploded against the capped panel, so
    every panel position appears for every sample without a grid join.
    """
    arrays = z_arrays(z_cells, samples, panel)
    return arrays.select("sample_id", F.posexplode("z").alias("pos", "z")).join(
        bounded(panel.select("feature", (F.col("rank") - 1).alias("pos"))), "pos", "inner"
    ).select("sample_id", "feature", F.coalesce("z", F.lit(0.0)).alias("z"))


def z_arrays(z_cells: DataFrame, samples: DataFrame, panel: DataFrame) -> DataFrame:
    """One z array per sample in panel order; absent features and null cells are null."""
    from .matrix import panel_arrays

    n = panel.count()
    arrays = panel_arrays(z_cells.withColumnRenamed("z", "_z"), panel, key="sample_id", value="_z", out="z")
    empty = F.array_repeat(F.lit(None).cast("double"), n) if n else F.array().cast("array<double>")
    return samples.select("sample_id").join(arrays, "sample_id", "left").select(
        "sample_id", F.coalesce("z", empty).alias("z")
    )
