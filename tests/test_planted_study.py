"""Registered jobs on a small study with a planted class signal (all values are made up for the test)."""

import itertools
import os

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators.models import encode, fit_model, to_features, training_rows
from cohortlab.plans import comparison, embedding, end_to_end, explanation, preparation, scoring, selection, survival, training, validation
from cohortlab.plans.study import Study, StudyParams, use_params

LABELS = ["BRCA_Basal", "BRCA_LumA", "BRCA_LumB"]
SIGNAL = [f"GENE{i}" for i in range(8)]
TWINS = {"ID.8": "TWIN", "ID.9": "TWIN"}
PANEL = {*SIGNAL, "TWIN:ID.8", "TWIN:ID.9"}
EXTERNAL = [g for g in SIGNAL if g != "GENE1"]
PARAMS = StudyParams(
    n_folds=3, lr_max_iter=50, rf_trees=5, rf_max_depth=4, gbt_rounds=3, gbt_depth=2, neighbours=5, layout_epochs=2, fit_partitions=2
)


def levels(rng, classes, n_features):
    """Values whose mean differs by class, up for even features and down for odd ones."""
    sign = np.where(np.arange(n_features) % 2, -1.0, 1.0)
    return 6 + 1.5 * np.asarray(classes)[:, None] * sign + rng.normal(0, 0.6, (len(classes), n_features))


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("study")), np.random.default_rng(5)
    save = lambda name, rows, columns: pd.DataFrame(rows, columns=columns).to_parquet(os.path.join(folder, f"{name}.parquet"))
    classes = np.arange(120) % 3
    barcodes = [f"SYN-AA-{i:04d}-01A" for i in range(120)]
    genes = {**{f"ID.{i}": g for i, g in enumerate(SIGNAL)}, **TWINS, "ID.10": "NOISE1", "ID.11": "NOISE2", "ID.12": "LOW"}
    values = np.hstack([levels(rng, classes, 10), rng.normal(5, 1, (120, 2)), rng.normal(0.2, 0.3, (120, 1))])
    cells = [(f, k, b, i, np.float32(values[i, k])) for k, f in enumerate(genes) for i, b in enumerate(barcodes)]
    save("expr_matrix", cells, ["feature_id", "feature_pos", "sample_barcode", "sample_pos", "value"])
    save("feature_map", [(f, g, "chr1", 1, 2, "+", i) for i, (f, g) in enumerate(genes.items())], ["id", "gene", "chrom", "chromStart", "chromEnd", "strand", "line_no"])
    save("signature_genes", [("GENE0", 1), ("TWIN", 2), ("ABSENT", 3)], ["gene", "position"])
    clinical = [(b, f"c{i}", b[:11], "d", "Breast", "female", "Alive", "Stage I", "Primary", None, 20.0 + i, 50.0, 9.0) for i, b in enumerate(barcodes)]
    save("clinical", clinical, ["sample_barcode", "case_id", "submitter_id", "disease_type", "primary_site", "gender", "vital_status", "ajcc_pathologic_stage", "sample_type", "notes", "tumor_size_mm", "age_at_index", "days_to_last_follow_up"])
    save("survival_times", [(b, b[:11], i % 4 // 3 ^ 1, float(100 + 7 * i * (1 + classes[i]))) for i, b in enumerate(barcodes)], ["sample", "patient", "os", "os_time"])
    save("subtype_labels", [(b[:11], LABELS[c], "BRCA", i) for i, (b, c) in enumerate(zip(barcodes, classes))], ["bcr_patient_barcode", "SUBTYPE", "CANCER_TYPE_ACRONYM", "line_no"])
    outer = np.arange(48) % 3
    outer_values = levels(rng, outer, 8) * 2 + 1
    probes = [(g, 1.0 + k, k, f"EXT-{i:03d}", outer_values[i, SIGNAL.index(g)]) for k, g in enumerate(EXTERNAL) for i in range(48)]
    save("ext_probes", probes, ["Hugo_Symbol", "Entrez_Gene_Id", "probe_pos", "sample_id", "value"])
    names = ["Basal", "LumA", "LumB"]
    status = ["0:LIVING", "1:DECEASED"]
    save("ext_clinical", [(f"EXT-{i:03d}", "NC" if i > 44 else names[c], 5.0 + i, status[i % 2], 60.0, 1, "Post") for i, c in enumerate(outer)], ["PATIENT_ID", "CLAUDIN_SUBTYPE", "OS_MONTHS", "OS_STATUS", "AGE_AT_DIAGNOSIS", "COHORT", "INFERRED_MENOPAUSAL_STATE"])
    profile = dict(zip([*SIGNAL, "TWIN:ID.8", "TWIN:ID.9"], values[3]))
    uploads = [(1, g, v) for g, v in profile.items()] + [(2, g, v) for g, v in profile.items() if g != "GENE3"]
    when = pd.Timestamp("2026-01-05", tz="UTC")
    frame = pd.DataFrame([(u, 0, when, f"u{u}.csv", g, v) for u, g, v in uploads], columns=["upload_id", "row_no", "received_at", "file_name", "column_name", "value"])
    frame.astype({"row_no": "int32", "received_at": "datetime64[us, UTC]"}).to_parquet(os.path.join(folder, "uploaded_profiles.parquet"))
    use_params(folder, PARAMS)
    return folder, pd.DataFrame(values[:, :10], index=[b[:11] for b in barcodes], columns=[*SIGNAL, "TWIN:ID.8", "TWIN:ID.9"]), dict(zip([b[:11] for b in barcodes], classes))


@pytest.fixture(scope="module")
def job(spark, study):
    return lambda f: f(spark, study[0]).toPandas()


def test_tables_are_read_by_role(job):
    keys = job(preparation.read_sample_table)
    assert set(keys.key_column[keys.source == "clinical"]) == {"sample_barcode"} and (keys.n_rows == 1).all() and len(keys) == 240
    roles = dict(job(preparation.read_wide_table).itertuples(index=False))
    assert {c for c, r in roles.items() if r == "feature"} == {"tumor_size_mm"} and roles["sample_barcode"] == "id" and roles["os"] == "clinical"


def test_panel_holds_the_planted_features(job, study):
    panel = job(selection.select_features).sort_values("rank")
    assert set(panel.feature) == PANEL and panel["rank"].tolist() == list(range(1, 11))
    assert panel.log10_p_adj.is_monotonic_increasing
    assert job(selection.top_features).sort_values("rank").feature.tolist() == panel.feature.tolist()
    tested = set(job(selection.drop_constant_features).feature)
    assert tested == PANEL | {"NOISE1", "NOISE2"}
    assert job(selection.selection_summary).iloc[0].tolist() == [12, 10, 10]
    values = job(selection.project_panel).set_index("subject_id")["values"]
    for subject, row in study[1][panel.feature].iterrows():
        assert np.allclose(values[subject], row, atol=1e-5)


def test_written_and_wide_tables_keep_the_cells(job, study):
    assert job(preparation.write_table).same.all()
    wide = job(preparation.to_wide).sort_values("sample_pos")
    assert np.allclose([v[0] for v in wide["values"]], study[1]["GENE0"], atol=1e-5) and all(v[1] is None or np.isnan(v[1]) for v in wide["values"])


def test_samples_come_from_the_right_rows(job, study):
    split = job(selection.stratified_split).set_index("subject_id")
    assert set(job(selection.sample_rows).subject_id) == set(split.index[split.split == "train"])
    picked = job(selection.sample_per_class)
    assert [study[2][s] for s in picked.sort_values("label").subject_id] == [0, 1, 2]


def test_counts_are_reported_with_the_prepared_cohort(spark, job, study):
    assert len(job(preparation.prepare_cohort)) == 120
    written = Study.of(spark, study[0]).spark.read.parquet(Study.of(spark, study[0]).path("attrition")).toPandas()
    assert written.sort_values("step").n_rows.tolist() == [120] * 6


def test_codes_follow_sorted_labels_and_unseen_labels_fail(spark, job):
    assert job(training.encode_labels).values.tolist() == [[x, i] for i, x in enumerate(LABELS)]
    rows = spark.createDataFrame([("BRCA_Her2",)], "label string")
    with pytest.raises(Exception, match="outside the training classes: BRCA_Her2"):
        rows.select(encode(LABELS)).collect()


def test_models_are_compared_on_folds_and_the_best_is_kept(job, study):
    folds = job(training.cross_validate)
    assert folds.groupby("model").fold.nunique().tolist() == [3] * 4
    base = folds[folds.model == "majority_baseline"]
    summary = job(training.cv_summary).set_index("metric")
    assert np.allclose(summary.loc["accuracy"].astype(float), [base.accuracy.mean(), base.accuracy.std(ddof=0)])
    means = folds[folds.model != "majority_baseline"].groupby("model").macro_f1.mean()
    best = job(training.best_model).iloc[0]
    assert means[best.model] == means.max() and np.isclose(best.cv_macro_f1_mean, means.max())
    table = job(training.train_and_select).set_index("model")
    assert table.index[table.chosen].tolist() == [best.model] and table.test_accuracy[best.model] > 0.9
    scored = job(training.score_profiles).set_index("subject_id")
    right = [LABELS[study[2][s]] == p for s, p in scored.predicted.items()]
    assert scored.agrees.tolist() == right and np.mean(right) > 0.9
    attached = job(training.attach_columns)
    assert len(attached) == 24 and all(a.label == LABELS[study[2][a.subject_id]] and a.predicted == scored.predicted[a.subject_id] for a in attached.itertuples())


def test_seeded_fits_don_t_depend_on_the_former_partitions(spark, study):
    s = Study.of(spark, study[0])
    rows = s.model_rows(s.design()).select("subject_id", "features", "code")
    fitted = []
    for before in (1, 7):
        with training_rows(rows.repartition(before), 3) as train:
            fitted.append(fit_model("random_forest", train, LABELS, 10, PARAMS).parts[0].toDebugString.split("\n", 1)[1])
    assert fitted[0] == fitted[1]


def test_survival_groups_cover_the_test_subjects(job):
    groups = job(survival.survival_by_prediction)
    assert groups.n.sum() == 24 and (groups.events <= groups.n).all() and groups.chi2.nunique() == 1


def test_importance_tables_follow_from_the_attributions(job):
    shap = job(explanation.tree_attributions)
    assert len(shap) == 96 * 10 * 3 and job(explanation.attribution_totals).gap.max() < 1e-6
    mean = shap.assign(a=shap["shap"].abs()).groupby("feature").a.mean()
    got = job(explanation.global_importance).set_index("feature").importance
    assert np.allclose(got.sort_index(), mean.sort_index())
    order = sorted(mean.index, key=lambda f: (-got[f], f))
    assert job(explanation.top_importance).sort_values("rank").feature.tolist() == order
    per = shap.assign(a=shap["shap"].abs()).groupby(["class", "feature"]).a.mean()
    ranked = job(explanation.class_importance)
    assert len(ranked) == 30 and np.allclose(ranked.importance, [per[r[0], r[2]] for r in ranked.itertuples(index=False)])
    flagged = job(explanation.signature_overlap)
    assert set(flagged.feature[flagged.in_signature]) == {"GENE0"}
    explained = job(explanation.explain_model)
    assert set(explained.feature[explained.in_signature]) == {"GENE0", "TWIN:ID.8", "TWIN:ID.9"}


def test_external_cohort_is_aligned_and_scored(job):
    coverage = job(validation.panel_coverage).set_index("feature").present
    assert set(coverage.index[coverage]) == set(EXTERNAL) and len(coverage) == 10
    aligned = job(validation.align_panel).pivot(index="sample_id", columns="feature", values="z")
    assert aligned.shape == (45, 10) and (aligned[["GENE1", "TWIN:ID.8", "TWIN:ID.9"]] == 0).all(axis=None)
    assert np.allclose(aligned[EXTERNAL].mean(), 0) and np.allclose(aligned[EXTERNAL].std(ddof=0), 1)
    filled = job(validation.validate_zero_fill).iloc[0]
    assert (filled.n_samples, filled.n_present, filled.n_absent) == (45, 7, 3) and filled.accuracy > 0.6
    restricted = job(validation.validate_restricted).set_index("cohort")
    assert restricted.n_samples.to_dict() == {"internal": 24, "external": 45} and (restricted.n_features == 7).all()
    shares = job(validation.class_shift)
    assert np.allclose(shares.share, 1 / 3) and shares.n.sum() == 165


def test_comparison_of_both_models_is_part_of_the_report(job):
    gap = job(validation.generalisation_gap).set_index("model")
    assert np.allclose(gap.delta_macro_f1, gap.external_macro_f1 - gap.internal_macro_f1) and gap.drops_more.sum() <= 1
    report = job(validation.external_validation_report).set_index(["section", "name"]).value
    for model, name in itertools.product(("full", "restricted"), ("internal_accuracy", "delta_macro_f1", "drops_more")):
        assert np.isclose(report[f"comparison_{model}", name], float(gap.loc[model, name]))


def test_components_equal_a_singular_value_decomposition(spark, job, study):
    found = job(embedding.pca_embedding)
    z = study[1].loc[found.subject_id].to_numpy()
    z = (z - z.mean(0)) / z.std(0)
    values = np.linalg.svd(z, compute_uv=False) ** 2
    assert np.allclose(found[["ratio_1", "ratio_2"]].iloc[0], values[:2] / values.sum(), atol=1e-4)


def test_complete_uploads_are_scored_and_explained(job):
    ranked = job(scoring.rank_probabilities)
    assert set(ranked.upload_id) == {1} and ranked.sort_values("position").probability.is_monotonic_decreasing
    assert np.isclose(ranked.probability.sum(), 1) and ranked.label[ranked.position == 1].item() == LABELS[0]
    local = job(scoring.top_local_attributions).sort_values("rank")
    assert set(local.upload_id) == {1} and set(local.feature) == PANEL and local["shap"].abs().is_monotonic_decreasing


def test_whole_study_writes_each_result(spark, job, study):
    steps = job(end_to_end.study_end_to_end)
    s = Study.of(spark, study[0])
    assert (steps.n_rows > 0).all() and all(s.done(f"results/{r.stage}_{r.output}") for r in steps.itertuples())


def test_cohorts_are_compared_over_the_features_of_both(job):
    shift = job(comparison.platform_shift)
    assert set(EXTERNAL) <= set(shift.feature) and shift.distance.between(0, 1).all()
    found = job(comparison.prognostic_features)
    assert set(found.feature) == set(shift.feature) and found.p_primary.dropna().between(0, 1).all()
    corrected = job(comparison.batch_correct_cohorts)
    apart = corrected.groupby(["feature", "cohort"])[["value", "corrected"]].mean().unstack().dropna()
    gap = {c: (apart[c, "primary"] - apart[c, "external"]).abs().mean() for c in ("value", "corrected")}
    assert gap["corrected"] < gap["value"]


def test_external_classes_are_found_with_and_without_a_model(spark, job, study):
    nearest = job(comparison.centroid_subtypes)
    assert nearest.sample_id.is_unique and set(nearest.predicted.dropna()) <= set(LABELS)
    fixed = job(comparison.correct_class_shift)
    assert len(fixed) and np.allclose([sum(x) for x in fixed.adjusted], 1) and np.allclose([sum(x) for x in fixed.raw], 1)
    s = Study.of(spark, study[0])
    shares = spark.read.parquet(s.path("class_shares")).toPandas()
    assert set(shares.label) == set(LABELS) and np.allclose(shares[["trained", "estimated", "known"]].sum(), 1)
    assert {r.stage for r in spark.read.parquet(s.path("shift_reports")).collect()} == {"before", "after"}
