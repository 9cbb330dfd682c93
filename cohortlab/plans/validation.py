"""External validation jobs: a second cohort scored by the model, and the comparison.

The second cohort is collapsed from probes to symbols, joined to its
clinical table, recoded into the training vocabulary and standardised with
its own moments.  The stored model scores it with absent panel features set
to zero; a boosted model retrained on the shared features scores it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import event_flag, harmonise, looks_noncoding
from ..operators import metrics as MT
from ..operators.external import panel_coverage as coverage_of
from ..operators.scaling import zscore_long
from .study import Study
from .survival import by_prediction


def harmonise_labels(spark: SparkSession, folder: str) -> DataFrame:
    """External subtype names recoded into the training vocabulary."""
    clin = Study.of(spark, folder).table("ext_clinical")
    return clin.select(F.col("PATIENT_ID").alias("patient_id"), harmonise("CLAUDIN_SUBTYPE").alias("label"))


def derive_event_flag(spark: SparkSession, folder: str) -> DataFrame:
    """External status text as a 0/1 event flag."""
    clin = Study.of(spark, folder).table("ext_clinical")
    return clin.select(F.col("PATIENT_ID").alias("patient_id"), event_flag("OS_STATUS").alias("event"))


def join_external_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix samples joined to clinical rows with recoded label, duration, event and use flag."""
    return Study.of(spark, folder).ext_samples().select("sample_id", "raw_label", "label", "duration", "event", "used")


def collapse_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Probe values averaged per symbol and sample."""
    from ..operators.external import collapsed_cells

    return collapsed_cells(Study.of(spark, folder).table("ext_probes")).select(
        "feature", "sample_id", "value", F.col("n_probes").cast("bigint")
    )


def ingest_external_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Kept external samples with label, outcomes and number of measured symbols.

    Writes the collapsed cells of the kept samples and the joined, excluded
    and used counts.
    """
    s = Study.of(spark, folder)
    cells = s.ext_cells()
    s.value(
        "ext_counts",
        lambda: s.ext_samples().agg(
            F.count(F.lit(1)).alias("joined"),
            F.count_if(F.col("label").isNull()).alias("excluded"),
            F.count_if(F.col("label").isNotNull()).alias("used"),
        ).first().asDict(),
    )
    measured = cells.where(F.col("value").isNotNull()).groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_features"))
    return s.ext_kept().join(measured, "sample_id", "left").select(
        "sample_id", "label", "duration", "event", F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features")
    )


def zscore_within_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Every collapsed external cell standardised with the cohort's own moments."""
    s = Study.of(spark, folder)
    return zscore_long(s.ext_cells(), s.ext_moments()).select("sample_id", "feature", "z")


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Panel features and whether the external cohort measures them."""
    return Study.of(spark, folder).coverage().select("feature", "rank", "present")


def count_noncoding_features(spark: SparkSession, folder: str) -> DataFrame:
    """Absent panel features, and how many of them look non-coding by name."""
    cov = Study.of(spark, folder).coverage().where(~F.col("present"))
    return cov.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_absent"),
        F.count_if(looks_noncoding("feature")).cast("bigint").alias("n_noncoding"),
    )


def align_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept external sample over every panel feature, z or 0."""
    from ..operators.external import align_panel as align

    s = Study.of(spark, folder)
    from ..operators.joins import bounded

    cells = s.ext_cells().join(bounded(s.panel().select("feature")), "feature", "left_semi")
    return align(zscore_long(cells, s.ext_moments()), s.ext_kept(), s.panel())


def validate_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Stored model on the external cohort: sample count, panel coverage and scores."""
    s = Study.of(spark, folder)
    pred = s.ext_full_predictions()
    s.stage("ext_full_class_report", lambda: MT.class_report(pred.select("actual", "predicted")))
    s.stage("panel_present", lambda: s.coverage().where("present").select("feature", "rank"))
    s.stage("panel_absent", lambda: s.coverage().where(~F.col("present")).select("feature", "rank"))
    n_present = len(s.shared_features())
    n_absent = len(s.panel_features()) - n_present
    scores = _scores(pred)
    return scores.select(
        "n_samples",
        F.lit(n_present).cast("int").alias("n_present"),
        F.lit(n_absent).cast("int").alias("n_absent"),
        "accuracy",
        "macro_f1",
        "weighted_f1",
    )


def _scores(pred: DataFrame) -> DataFrame:
    """n_samples with accuracy and F1s; one row even for an empty cohort."""
    counts = pred.agg(F.count(F.lit(1)).cast("bigint").alias("n_samples"), F.lit(1).alias("_k"))
    overall = MT.overall_metrics(pred.select("actual", "predicted")).withColumn("_k", F.lit(1))
    return counts.join(overall, "_k", "left").drop("_k")


def validate_restricted(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees retrained on the shared features, scored internally and externally."""
    s = Study.of(spark, folder)
    pred = s.restricted_predictions()
    ext = pred.where(F.col("cohort") == "external")
    s.stage("ext_restricted_class_report", lambda: MT.class_report(ext.select("actual", "predicted")))
    outcomes = s.ext_kept().select("sample_id", "duration", "event")
    s.stage("ext_survival_by_prediction", lambda: by_prediction(s, ext.select("sample_id", "predicted"), outcomes, "ext"))
    counts = pred.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("n_samples"))
    scores = MT.overall_metrics(pred.select("cohort", "actual", "predicted"), ["cohort"])
    cohorts = spark.createDataFrame([("internal",), ("external",)], "cohort string")
    both = cohorts.join(counts, "cohort", "left").join(scores, "cohort", "left")
    internal = both.where(F.col("cohort") == "internal").select(
        F.col("accuracy").alias("_ia"), F.col("macro_f1").alias("_if"), F.lit(1).alias("_k")
    )
    both = both.withColumn("_k", F.lit(1)).join(internal, "_k", "left")
    return both.select(
        "cohort",
        F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
        F.lit(len(s.shared_features())).cast("int").alias("n_features"),
        "accuracy",
        "macro_f1",
        (F.col("accuracy") - F.col("_ia")).alias("delta_accuracy"),
        (F.col("macro_f1") - F.col("_if")).alias("delta_macro_f1"),
    )


def generalisation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Internal and external scores of the full and restricted models, and which drops more."""
    s = Study.of(spark, folder)
    full = s.test_predictions().select(F.lit("internal").alias("cohort"), "actual", "predicted").unionByName(
        s.ext_full_predictions().select(F.lit("external").alias("cohort"), "actual", "predicted")
    ).withColumn("model", F.lit("full"))
    restricted = s.restricted_predictions().select("cohort", "actual", "predicted").withColumn("model", F.lit("restricted"))
    scores = MT.overall_metrics(full.unionByName(restricted), ["model", "cohort"])
    wide = scores.groupBy("model").agg(
        F.max(F.when(F.col("cohort") == "internal", F.col("accuracy"))).alias("internal_accuracy"),
        F.max(F.when(F.col("cohort") == "external", F.col("accuracy"))).alias("external_accuracy"),
        F.max(F.when(F.col("cohort") == "internal", F.col("macro_f1"))).alias("internal_macro_f1"),
        F.max(F.when(F.col("cohort") == "external", F.col("macro_f1"))).alias("external_macro_f1"),
    )
    wide = wide.withColumn("delta_accuracy", F.col("external_accuracy") - F.col("internal_accuracy")).withColumn(
        "delta_macro_f1", F.col("external_macro_f1") - F.col("internal_macro_f1")
    )
    from pyspark.sql import Window

    # Two rows (one per model): the larger drop is the more negative change.
    w = Window.partitionBy(F.lit(0))
    lowest = F.min("delta_macro_f1").over(w)
    n_lowest = F.sum(F.when(F.col("delta_macro_f1") == lowest, 1).otherwise(0)).over(w)
    return wide.select(
        "model",
        "internal_accuracy",
        "external_accuracy",
        "internal_macro_f1",
        "external_macro_f1",
        "delta_accuracy",
        "delta_macro_f1",
        F.coalesce((F.col("delta_macro_f1") == lowest) & (n_lowest == 1), F.lit(False)).alias("drops_more"),
    )


def class_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Label shares of the primary and external cohorts side by side."""
    from pyspark.sql import Window

    s = Study.of(spark, folder)
    primary = s.subjects().select(F.lit("primary").alias("cohort"), "label")
    external = s.ext_kept().select(F.lit("external").alias("cohort"), "label")
    counts = primary.unionByName(external).groupBy("cohort", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("cohort")))


def external_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole external run in one table: counts, coverage, both models' scores and survival.

    One row per figure: ``section, name, value``.
    """
    s = Study.of(spark, folder)
    ingest_external_cohort(spark, folder).count()
    counts = s.value("ext_counts", lambda: {})
    rows = [("cohort", k, float(v)) for k, v in counts.items()]
    zf = validate_zero_fill(spark, folder).first()
    rows += [("zero_fill", k, None if zf[k] is None else float(zf[k])) for k in zf.asDict()]
    for r in validate_restricted(spark, folder).collect():
        for k in ("n_samples", "n_features", "accuracy", "macro_f1", "delta_accuracy", "delta_macro_f1"):
            rows.append((f"restricted_{r.cohort}", k, None if r[k] is None else float(r[k])))
    for r in generalisation_gap(spark, folder).collect():
        figures = {k: v for k, v in r.asDict().items() if k != "model"}
        rows += [(f"comparison_{r.model}", k, None if v is None else float(v)) for k, v in figures.items()]
    surv = s.stage("ext_survival_by_prediction", lambda: None).select("chi2", "log10_p").first()
    if surv is not None:
        rows += [("external_survival", "chi2", surv.chi2), ("external_survival", "log10_p", surv.log10_p)]
    return spark.createDataFrame(rows, "section string, name string, value double")
