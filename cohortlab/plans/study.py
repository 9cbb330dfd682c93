"""A study run: the stages of the analysis, each materialised as tables.

Every stage writes its tables under a work folder in the cluster's shared
checkpoint location, keyed by a digest of the input files and parameters.
Later stages, and later jobs in the same session, read those tables back
instead of recomputing: that cuts lineage (a lost executor recomputes from
the last written table, not from raw input) and lets the many reports of a
study share one trained model.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import logging
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import tune, work_root
from ..sources.storage import absolute, exists, has_text, read_text, write_text
from ..sources.tables import EXTERNAL_TABLES, PRIMARY_TABLES, fingerprint, read_table, table_path


@dataclasses.dataclass(frozen=True)
class StudyParams:
    """Thresholds and settings of a study; defaults follow the published analysis."""

    seed: int = 42
    test_fraction: float = 0.2
    n_folds: int = 5
    alpha: float = 0.01
    max_features: int = 300
    min_variance: float = 0.01
    min_mean: float = 1.0
    max_missing: float = 0.40
    lr_max_iter: int = 2000
    rf_trees: int = 300
    rf_max_depth: int = 30
    gbt_rounds: int = 100
    gbt_depth: int = 6
    gbt_rate: float = 0.3
    explain_rows: int = 300
    neighbours: int = 15
    #: Random partitions to search for neighbours; 0 searches exactly.
    neighbour_trees: int = 0
    layout_epochs: int = 50
    #: Tasks of every training step, at every cohort size: about the cores that a fit should use.
    fit_partitions: int = 8

    def digest(self) -> str:
        return hashlib.sha1(json.dumps(dataclasses.asdict(self), sort_keys=True).encode()).hexdigest()[:10]


#: Part of the work folder's name.  Raise it when a stage's logic changes, so that older tables aren't read.
STAGE_VERSION = 4

_RUNS: dict[tuple, "Study"] = {}
_PARAMS: dict[str, StudyParams] = {}
log = logging.getLogger("cohortlab")


def use_params(folder: str, params: StudyParams) -> None:
    """Let all jobs on ``folder`` in this process run with ``params``."""
    _PARAMS[absolute(folder)] = params


def params_of(folder: str) -> StudyParams:
    """Parameters that jobs on ``folder`` run with."""
    return _PARAMS.get(absolute(folder)) or StudyParams()


class Study:
    """Stage tables of one study folder under one set of parameters."""

    def __init__(self, spark: SparkSession, folder: str, params: StudyParams | None = None):
        self.spark = spark
        self.folder = folder
        self.params = params or StudyParams()
        tune(spark)
        names = tuple(n for n in PRIMARY_TABLES + EXTERNAL_TABLES + ("signature_genes",) if exists(spark, table_path(folder, n)))
        key = fingerprint(spark, folder, names) + f"-{self.params.digest()}-v{STAGE_VERSION}"
        self.workspace = os.path.join(work_root(spark), "cohortlab", key)
        self._memo: dict[str, DataFrame] = {}
        self._values: dict[str, dict] = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str, params: StudyParams | None = None) -> "Study":
        """The study run of ``folder`` in this session, created once."""
        p = params or params_of(folder)
        k = (spark.sparkContext.applicationId, absolute(folder), p)
        if k not in _RUNS:
            _RUNS[k] = cls(spark, folder, p)
        return _RUNS[k]

    # -- plumbing ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def has_table(self, name: str) -> bool:
        return exists(self.spark, table_path(self.folder, name))

    def path(self, name: str) -> str:
        return os.path.join(self.workspace, name)

    def done(self, name: str) -> bool:
        return exists(self.spark, os.path.join(self.path(name), "_SUCCESS"))

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build, write and read back a stage table, or read the one already written."""
        if name in self._memo:
            return self._memo[name]
        if not self.done(name):
            started = time.time()
            build().write.mode("overwrite").parquet(self.path(name))
            log.info("stage %s written in %.1f s", name, time.time() - started)
        df = self.spark.read.parquet(self.path(name))
        self._memo[name] = df
        return df

    def value(self, name: str, build: Callable[[], dict]) -> dict:
        """A small JSON record kept beside the stage tables (counts, chosen model)."""
        p = self.path(name) + ".json"
        if name in self._values:
            return self._values[name]
        if not has_text(self.spark, p):
            write_text(self.spark, p, json.dumps(build()))
        rec = json.loads(read_text(self.spark, p))
        self._values[name] = rec
        return rec

    # -- preparation ------------------------------------------------------
    def feature_names(self) -> DataFrame:
        """Name of every matrix feature id (symbol, ``symbol:id`` or the id)."""
        from ..operators.matrix import feature_names

        return self.stage("feature_names", lambda: feature_names(self.table("expr_matrix"), self.table("feature_map")))

    def cells(self) -> DataFrame:
        """The canonical primary cells table, one row per (run, feature)."""
        from ..operators.matrix import primary_cells

        return self.stage("cells", lambda: primary_cells(self.table("expr_matrix"), self.feature_names()))

    def subjects(self) -> DataFrame:
        """Prepared sample table: one labelled primary-tumour run per subject."""
        from ..operators.cohort import prepare_subjects

        return self.stage(
            "subjects",
            lambda: prepare_subjects(
                self.table("expr_matrix"), self.table("clinical"), self.table("survival_times"), self.table("subtype_labels")
            ),
        )

    def clinical_clean(self) -> DataFrame:
        """Clinical attributes of the prepared subjects: sparse columns dropped, gaps imputed.

        Outcomes are not imputed; they stay as delivered on the subject table.
        """
        from ..operators.cohort import (
            distinct_clinical,
            drop_sparse_columns,
            impute_constant,
            impute_median,
            numeric_columns,
            text_columns,
        )

        def build() -> DataFrame:
            subj = self.subjects().select("subject_id", "sample_barcode")
            clin = subj.join(distinct_clinical(self.table("clinical")), "sample_barcode", "inner")
            keys = ("subject_id", "sample_barcode")
            attrs = [c for c in clin.columns if c not in keys]
            clin = drop_sparse_columns(clin, attrs, self.params.max_missing)
            clin = impute_median(clin, numeric_columns(clin, keys))
            return impute_constant(clin, text_columns(clin, keys))

        return self.stage("clinical_clean", build)

    def subject_cells(self) -> DataFrame:
        """Cells of the prepared runs, keyed by subject (all features)."""
        from ..operators.matrix import primary_cells

        runs = self.table("expr_matrix").join(self.subjects().select("subject_id", "sample_pos"), "sample_pos")
        return primary_cells(runs, self.feature_names(), "subject_id").select("subject_id", "feature", "value")

    def kept_features(self) -> DataFrame:
        """Features with variance and mean above the thresholds over the prepared cohort."""
        from ..operators.matrix import filter_features

        return self.stage(
            "kept_features",
            lambda: filter_features(self.subject_cells(), self.params.min_variance, self.params.min_mean),
        )

    def prepared_cells(self) -> DataFrame:
        """Prepared cells, kept features only: ``subject_id, feature, value, label, split``.

        Run, label and split are resolved on the subjects first and written, so
        the cells meet one small table of known size and aren't shuffled.
        """
        from ..operators.matrix import primary_cells

        runs = self.stage(
            "labelled_runs",
            lambda: self.subjects().select("subject_id", "sample_pos").join(self.split(), "subject_id")
            .select("sample_pos", "subject_id", "label", "split"),
        )

        def build() -> DataFrame:
            names = self.feature_names().join(self.kept_features().select("feature"), "feature", "left_semi")
            cells = primary_cells(self.table("expr_matrix").join(runs, "sample_pos"), names, "subject_id", "label", "split")
            return cells.select("subject_id", "feature", "value", "label", "split")

        return self.stage("prepared_cells", build)

    # -- selection --------------------------------------------------------
    def split(self) -> DataFrame:
        from ..operators.sampling import stratified_split

        return self.stage(
            "split", lambda: stratified_split(self.subjects(), self.params.seed, self.params.test_fraction)
        )

    def train_subjects(self) -> DataFrame:
        return self.split().where(F.col("split") == "train").select("subject_id", "label")

    def test_subjects(self) -> DataFrame:
        return self.split().where(F.col("split") == "test").select("subject_id", "label")

    def train_cells(self) -> DataFrame:
        """Cells of the training subjects with their label."""
        return self.prepared_cells().where(F.col("split") == "train").drop("split")

    def tested_features(self) -> DataFrame:
        """Kept features that are not constant on the training rows."""
        from ..operators.matrix import non_constant_features

        return self.stage("tested_features", lambda: non_constant_features(self.train_cells()))

    def class_labels(self) -> list[str]:
        """Training labels in code order (sorted by code point)."""
        rec = self.value(
            "class_labels",
            lambda: {"labels": sorted(r.label for r in self.train_subjects().select("label").distinct().collect())},
        )
        return rec["labels"]

    def rank_tests(self) -> DataFrame:
        """Kruskal-Wallis result per tested feature."""
        from ..operators.selection import kruskal_wallis

        def build() -> DataFrame:
            cells = self.train_cells().join(self.tested_features(), "feature", "left_semi")
            return kruskal_wallis(cells, None, len(self.class_labels()))

        return self.stage("rank_tests", build)

    def adjusted(self) -> DataFrame:
        from ..operators.selection import adjust_fdr

        return self.stage("adjusted", lambda: adjust_fdr(self.rank_tests(), self.params.alpha))

    def panel(self) -> DataFrame:
        """The selected panel: ``feature, rank, statistic, log10_p, log10_p_adj``."""
        from ..operators.selection import top_features

        return self.stage(
            "panel",
            lambda: top_features(self.adjusted(), self.params.max_features).select(
                "feature", F.col("rank").cast("int"), "statistic", "log10_p", "log10_p_adj"
            ),
        )

    def panel_features(self) -> list[str]:
        """Panel names in rank order (at most ``max_features``)."""
        rec = self.value(
            "panel_features",
            lambda: {"features": [r.feature for r in self.panel().orderBy("rank").collect()]},
        )
        return rec["features"]

    def design(self) -> DataFrame:
        """One row per prepared subject: label, split and panel values in rank order."""
        from ..operators.matrix import panel_arrays

        def build() -> DataFrame:
            p = len(self.panel_features())
            arrays = panel_arrays(self.prepared_cells(), self.panel(), key="subject_id")
            empty = F.array_repeat(F.lit(None).cast("double"), p) if p else F.array().cast("array<double>")
            return (
                self.split()
                .join(arrays, "subject_id", "left")
                .select("subject_id", "label", "split", F.coalesce(F.col("values"), empty).alias("values"))
            )

        return self.stage("design", build)

    def folds(self) -> DataFrame:
        from ..operators.sampling import stratified_folds

        return self.stage(
            "folds", lambda: stratified_folds(self.train_subjects(), self.params.n_folds, self.params.seed)
        )

    def selection_counts(self) -> dict:
        """Features tested, significant and kept, recorded with the stage tables."""

        def build() -> dict:
            row = self.adjusted().agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("significant")).alias("s")).first()
            return {"n_tested": row.t, "n_significant": row.s, "n_kept": len(self.panel_features())}

        return self.value("selection_counts", build)

    # -- training ---------------------------------------------------------
    def scaling(self):
        """Training moments of the panel features (saved as a table)."""
        from ..operators.scaling import Scaling

        table = self.stage(
            "scaling",
            lambda: Scaling.fit(self.design().where(F.col("split") == "train"), self.panel_features()).table(self.spark),
        )
        if "scaling_obj" not in self._values:
            self._values["scaling_obj"] = Scaling.from_table(table)
        return self._values["scaling_obj"]

    def model_rows(self, df: DataFrame | None = None) -> DataFrame:
        """Design rows with standardised ``z``, the ``features`` vector and the label ``code``."""
        from ..operators.models import encode, to_features

        d = self.design() if df is None else df
        sc = self.scaling()
        return d.withColumn("z", sc.z("values")).withColumn("features", to_features("z")).withColumn(
            "code", encode(self.class_labels())
        )

    def fit(self, kind: str, rows: DataFrame):
        from ..operators.models import fit_model

        return fit_model(kind, rows, self.class_labels(), len(self.panel_features()), self.params)

    def fold_predictions(self, kinds: tuple[str, ...]) -> DataFrame:
        """Held-out predictions of models on every fold: ``model, fold, subject_id, actual, predicted``.

        Each model and fold is a table of its own; those already written are read back, not refitted.
        The boosted models of all folds are grown together.
        """
        from ..operators.models import fit_boosted_folds, training_rows

        tasks = [(m, f) for f in range(self.params.n_folds) for m in kinds]
        name = "cv_parts/{}_{}".format
        missing = [t for t in tasks if not self.done(name(*t))]
        if missing:
            rows = self.model_rows(self.design().where(F.col("split") == "train")).join(
                self.folds().select("subject_id", "fold"), "subject_id", "inner"
            )
            boosted = [fold for kind, fold in missing if kind == "boosted_trees"]

            def write(kind: str, fold: int, model) -> None:
                held = model.predict(train.where(F.col("fold") == fold))
                held.select(
                    F.lit(kind).alias("model"), F.lit(fold).alias("fold"), "subject_id",
                    F.col("label").alias("actual"), "predicted",
                ).write.mode("overwrite").parquet(self.path(name(kind, fold)))

            def fit_one(task: tuple[str, int]) -> None:
                started = time.time()
                write(*task, self.fit(task[0], train.where(F.col("fold") != task[1])))
                log.info("fold %d of %s fitted and scored in %.1f s", task[1], task[0], time.time() - started)

            def fit_boosted() -> None:
                # The model on all training rows grows in the same passes as those of the folds.
                started = time.time()
                whole = [] if self.has_bundle("boosted_trees") else [None]
                models = fit_boosted_folds(train, self.class_labels(), len(self.panel_features()), self.params, boosted + whole)
                for fold, model in zip(boosted, models):
                    write("boosted_trees", fold, model)
                if whole:
                    save_bundle(self, models[-1], self.path("bundle_boosted_trees"))
                log.info("boosted trees of %d folds fitted and scored in %.1f s", len(boosted), time.time() - started)

            columns = rows.select("subject_id", "label", "fold", "features", "code")
            with training_rows(columns, self.params.fit_partitions) as train, ThreadPoolExecutor(max_workers=8) as pool:
                together = [pool.submit(fit_boosted)] if boosted else []
                together += [pool.submit(fit_one, t) for t in missing if t[0] != "boosted_trees"]
                for fit in together:
                    fit.result()
        return self.spark.read.parquet(*[self.path(name(*t)) for t in tasks])

    def cv_predictions(self) -> DataFrame:
        """Held-out predictions of all models."""
        from ..operators.models import MODEL_ORDER

        return self.fold_predictions(MODEL_ORDER)

    def fold_scores(self, *kinds: str) -> DataFrame:
        """Accuracy and macro F1 per fold of the named models only."""
        from ..operators.metrics import overall_metrics

        return overall_metrics(self.fold_predictions(kinds), ["model", "fold"]).select(
            "model", F.col("fold").cast("int"), "accuracy", "macro_f1"
        )

    def cv_scores(self) -> DataFrame:
        """Accuracy and macro F1 per (model, fold)."""
        from ..operators.models import MODEL_ORDER

        return self.stage("cv_scores", lambda: self.fold_scores(*MODEL_ORDER))

    def chosen(self) -> str:
        """Model with the highest mean macro F1, baseline excluded; earlier declared wins a tie."""
        from ..operators.models import MODEL_ORDER

        def build() -> dict:
            means = {r.model: r.f for r in self.cv_scores().groupBy("model").agg(F.avg("macro_f1").alias("f")).collect()}
            cands = [m for m in MODEL_ORDER[1:] if m in means]
            best = max(cands, key=lambda m: (means[m], -MODEL_ORDER.index(m)))
            return {"model": best}

        return self.value("chosen", build)["model"]

    def has_bundle(self, kind: str) -> bool:
        from ..operators.models import FittedModel

        return FittedModel.saved(self.spark, os.path.join(self.path(f"bundle_{kind}"), "model"))

    def bundle(self, kind: str | None = None):
        """The chosen (or named) model refit on all training rows, saved with scaling, labels and panel."""
        from ..operators.models import FittedModel

        kind = kind or self.chosen()
        path = self.path(f"bundle_{kind}")
        key = f"bundle_obj_{kind}"
        if key in self._values:
            return self._values[key]
        if not self.has_bundle(kind):
            from ..operators.models import training_rows

            rows = self.model_rows(self.design().where(F.col("split") == "train")).select("subject_id", "features", "code")
            with training_rows(rows, self.params.fit_partitions) as train:
                model = self.fit(kind, train)
            save_bundle(self, model, path)
        model = FittedModel.load(os.path.join(path, "model"))
        self._values[key] = model
        return model

    def test_predictions(self) -> DataFrame:
        """Chosen model on the test rows: ``subject_id, actual, predicted, probability``."""

        def build() -> DataFrame:
            rows = self.model_rows(self.design().where(F.col("split") == "test"))
            pred = self.bundle().predict(rows)
            return pred.select("subject_id", F.col("label").alias("actual"), "predicted", "probability")

        return self.stage("test_predictions", build)


    # -- external cohort --------------------------------------------------
    def ext_samples(self) -> DataFrame:
        """External matrix samples joined to their clinical rows, labels recoded."""
        from ..operators.external import external_samples

        return self.stage("ext_samples", lambda: external_samples(self.table("ext_probes"), self.table("ext_clinical")))

    def ext_kept(self) -> DataFrame:
        return self.ext_samples().where(F.col("label").isNotNull())

    def ext_cells(self) -> DataFrame:
        """Collapsed external cells (mean per symbol and sample) of the kept samples."""
        from ..operators.external import collapsed_cells

        return self.stage(
            "ext_cells",
            lambda: collapsed_cells(
                self.table("ext_probes").join(self.ext_kept().select("sample_id"), "sample_id", "left_semi")
            ),
        )

    def ext_symbols(self) -> DataFrame:
        """Distinct non-null external symbols."""
        return self.stage(
            "ext_symbols",
            lambda: self.table("ext_probes").where(F.col("Hugo_Symbol").isNotNull()).select(
                F.col("Hugo_Symbol").alias("feature")
            ).distinct(),
        )

    def coverage(self) -> DataFrame:
        """Panel features present in and absent from the external cohort, rank order."""
        from ..operators.external import panel_coverage

        return self.stage("coverage", lambda: panel_coverage(self.panel(), self.ext_symbols()))

    def shared_features(self) -> list[str]:
        rec = self.value(
            "shared_features",
            lambda: {"features": [r.feature for r in self.coverage().where("present").orderBy("rank").collect()]},
        )
        return rec["features"]

    def ext_z_arrays(self, panel: DataFrame) -> DataFrame:
        """Kept external samples as z arrays over ``panel`` (within-cohort moments)."""
        from ..operators.external import z_arrays
        from ..operators.joins import bounded
        from ..operators.scaling import zscore_long

        cells = self.ext_cells().join(bounded(panel.select("feature")), "feature", "left_semi")
        return z_arrays(zscore_long(cells, self.ext_moments()), self.ext_kept(), panel)

    def ext_moments(self) -> DataFrame:
        """Mean and deviation per external symbol, written first so that joins know its size."""
        from ..operators.scaling import moments

        return self.stage("ext_moments", lambda: moments(self.ext_cells()))

    def ext_full_predictions(self) -> DataFrame:
        """Stored model on the external cohort, absent features and gaps filled with 0 after z-scoring."""
        from ..operators.models import to_features

        def build() -> DataFrame:
            rows = self.ext_z_arrays(self.panel()).join(self.ext_kept().select("sample_id", "label"), "sample_id")
            rows = rows.withColumn("features", to_features("z"))
            pred = self.bundle().predict(rows)
            return pred.select("sample_id", F.col("label").alias("actual"), "predicted", "probability")

        return self.stage("ext_full_predictions", build)

    def restricted_panel(self) -> DataFrame:
        from ..operators.matrix import panel_from_list

        return panel_from_list(self.spark, self.shared_features())

    def restricted_bundle(self):
        """Boosted trees retrained on the shared features, with training scaling; saved."""
        from ..operators.models import FittedModel, fit_model, to_features, training_rows
        from ..operators.scaling import Scaling

        key = "restricted_bundle_obj"
        if key in self._values:
            return self._values[key]
        path = self.path("bundle_restricted")
        if not FittedModel.saved(self.spark, os.path.join(path, "model")):
            rows = self.restricted_rows("train").select("subject_id", "features", "code")
            with training_rows(rows, self.params.fit_partitions) as train:
                model = fit_model("boosted_trees", train, self.class_labels(), len(self.shared_features()), self.params)
            self.restricted_scaling().table(self.spark).write.mode("overwrite").parquet(os.path.join(path, "scaling"))
            self.restricted_panel().write.mode("overwrite").parquet(os.path.join(path, "panel"))
            self.spark.createDataFrame(
                [(lab, i) for i, lab in enumerate(self.class_labels())], "label string, code int"
            ).write.mode("overwrite").parquet(os.path.join(path, "labels"))
            # The model goes last: its metadata marks the bundle complete.
            model.save(os.path.join(path, "model"))
        model = FittedModel.load(os.path.join(path, "model"))
        self._values[key] = model
        return model

    def restricted_scaling(self):
        from ..operators.scaling import Scaling

        full = self.scaling()
        idx = [full.features.index(f) for f in self.shared_features()]
        return Scaling([full.features[i] for i in idx], [full.mean[i] for i in idx], [full.std[i] for i in idx])

    def restricted_rows(self, split: str) -> DataFrame:
        """Design rows of one split over the shared features, with training scaling."""
        from ..operators.models import encode, to_features

        full = self.scaling()
        idx = [full.features.index(f) for f in self.shared_features()]
        d = self.design().where(F.col("split") == split)
        sliced = F.array(*[F.col("values")[i] for i in idx]) if idx else F.array().cast("array<double>")
        d = d.withColumn("values", sliced.cast("array<double>"))
        sc = self.restricted_scaling()
        return d.withColumn("z", sc.z("values")).withColumn("features", to_features("z")).withColumn(
            "code", encode(self.class_labels())
        )

    def restricted_predictions(self) -> DataFrame:
        """Restricted model on internal test rows and on the external cohort: ``cohort, id, actual, predicted``."""
        from ..operators.models import to_features

        def build() -> DataFrame:
            model = self.restricted_bundle()
            internal = model.predict(self.restricted_rows("test")).select(
                F.lit("internal").alias("cohort"), F.col("subject_id").alias("sample_id"),
                F.col("label").alias("actual"), "predicted", "probability",
            )
            ext = self.ext_z_arrays(self.restricted_panel()).join(self.ext_kept().select("sample_id", "label"), "sample_id")
            ext = model.predict(ext.withColumn("features", to_features("z"))).select(
                F.lit("external").alias("cohort"), "sample_id", F.col("label").alias("actual"), "predicted", "probability"
            )
            return internal.unionByName(ext)

        return self.stage("restricted_predictions", build)

    # -- explanation ------------------------------------------------------
    def explained_kind(self) -> str:
        """The chosen model when it is a tree ensemble, otherwise the boosted model."""
        from ..operators.models import TREE_MODELS

        chosen = self.chosen()
        return chosen if chosen in TREE_MODELS else "boosted_trees"

    def attribution_rows(self, kind: str) -> DataFrame:
        """Attributions of ``kind`` over all training rows, written and read back."""
        from ..operators.explain import attributions

        def build() -> DataFrame:
            model = self.bundle(kind)
            rows = self.model_rows(self.design().where(F.col("split") == "train")).select("subject_id", "z")
            path = os.path.join(self.path(f"bundle_{kind}"), "model")
            if model.constant is not None:
                return self.spark.createDataFrame(
                    [], "subject_id string, feature string, class string, shap double, kind string, base double, output double"
                )
            return attributions(rows, model, path, self.panel_features())

        return self.stage(f"attributions_{kind}", build)



def save_bundle(study: "Study", model, path: str) -> None:
    """Model, scaling table, label order and panel, side by side, for a later job.

    The model goes last: its metadata marks the bundle complete.
    """
    study.scaling().table(study.spark).write.mode("overwrite").parquet(os.path.join(path, "scaling"))
    study.spark.createDataFrame(
        [(lab, i) for i, lab in enumerate(study.class_labels())], "label string, code int"
    ).write.mode("overwrite").parquet(os.path.join(path, "labels"))
    study.panel().write.mode("overwrite").parquet(os.path.join(path, "panel"))
    model.save(os.path.join(path, "model"))
