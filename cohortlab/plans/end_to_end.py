"""The whole study from raw tables, each stage writing its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import embedding, explanation, preparation, selection, survival, training, validation
from .study import Study


def study_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare, select, train, explain, analyse survival and validate externally.

    Returns one row per stage output with its row count, a manifest of what
    the run wrote.
    """
    s = Study.of(spark, folder)
    steps = [
        ("prepare", "prepared_samples", preparation.prepare_cohort),
        ("prepare", "kept_features", preparation.filter_features),
        ("select", "panel", selection.select_features),
        ("train", "model_comparison", training.train_and_select),
        ("train", "test_predictions", lambda sp, f: s.test_predictions()),
        ("survival", "by_prediction", survival.survival_by_prediction),
        ("explain", "top_features", explanation.explain_model),
        ("validate", "zero_fill", validation.validate_zero_fill),
        ("validate", "restricted", validation.validate_restricted),
        ("validate", "gap", validation.generalisation_gap),
        ("embed", "pca", embedding.pca_embedding),
    ]
    has_external = s.has_table("ext_probes") and s.has_table("ext_clinical")
    rows = []
    for stage, name, job in steps:
        if stage == "validate" and not has_external:
            continue
        written = s.stage(f"results/{stage}_{name}", lambda job=job: job(spark, folder))
        rows.append((stage, name, written.count()))
    return spark.createDataFrame(rows, "stage string, output string, n_rows bigint")
