"""Prepared tables and patient profiles that arrive as CSV files."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.explain import attributions, split_outputs
from ..operators.joins import bounded
from ..operators.matrix import non_constant_features, panel_arrays
from ..operators.models import encode, fit_model, to_features, training_rows
from ..operators.sampling import stratified_split
from ..operators.scaling import Scaling
from ..operators.selection import adjust_fdr, kruskal_wallis, top_features
from ..session import tune, work_root
from ..sources.delimited import NUMBER, csv_fields, split_csv
from ..sources.sinks import write_csv
from ..sources.tables import read_table
from .study import StudyParams, params_of

KEY, LABEL, REFERENCE = "patient_id", "subtype", "patient_ref"
OUTCOMES = ("OS", "OS.time")
#: Parts of the names of clinical columns.
CLINICAL_PARTS = "demographic|diagnoses|samples|annotations|_PATIENT"
LOCAL_FEATURES = 10


class Output:
    """A new folder for the tables of one run."""

    def __init__(self, spark: SparkSession, what: str):
        self.spark, self.path = spark, os.path.join(work_root(spark), what, uuid.uuid4().hex)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        path = os.path.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def field(name: str) -> Column:
    """Text of the named column; null where it is empty or the file lacks the column."""
    return F.nullif(F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1), F.lit(""))


def named_fields(lines: DataFrame, *keys: str) -> DataFrame:
    """One row per line and column: ``keys``, ``column`` and ``text`` (null where empty).

    Of columns with the same name, the first counts.
    """
    pairs = F.arrays_zip(F.col("header").alias("column"), F.col("fields").alias("text"))
    first = F.filter(pairs, lambda pair, i: F.array_position("header", pair["column"]) == i + 1)
    repeats = F.size(F.array_distinct("header")) < F.size("header")
    return lines.select(*keys, F.inline(F.when(repeats, first).otherwise(pairs))).withColumn("text", F.nullif("text", F.lit("")))


@dataclass
class Reduced:
    """Patients with their split, the panel, and panel values as arrays in panel order."""

    patients: DataFrame
    panel: DataFrame
    design: DataFrame


def reduce_table(lines: DataFrame, out: Output, params: StudyParams) -> Reduced:
    """Split prepared patients, select the panel on the training rows and write the reduced tables.

    A line with a faulty number of fields goes to ``quarantine``.  Lines without
    a key or label are dropped, and of a patient's lines the first counts.
    Columns are matched by name.  ``tests`` holds the result of every tested
    feature; ``train`` and ``test`` are CSV files with the key, the label, the
    clinical columns and the panel.
    """
    split = split_csv(lines)
    out.write("quarantine", split.where("fault is not null").select("file_name", "line_no", F.col("fault").alias("reason")))
    sound = split.where("fault is null").select(field(KEY).alias(KEY), field(LABEL).alias(LABEL), "line_no", "header", "fields")
    labelled = sound.where(F.col(KEY).isNotNull() & F.col(LABEL).isNotNull())
    first = labelled.groupBy(KEY).agg(F.min("line_no").alias("line_no"))
    cells = out.write(
        "cells", named_fields(labelled.join(first, [KEY, "line_no"], "left_semi"), KEY, LABEL).where(~F.col("column").isin(KEY, LABEL))
    )
    column = F.col("column")
    named = column.isin(*OUTCOMES) | column.rlike(CLINICAL_PARTS)
    worded = named_fields(sound, "line_no").where(~column.isin(KEY, LABEL)).groupBy("column").agg(
        F.coalesce(F.bool_or(~F.col("text").rlike(NUMBER)), F.lit(False)).alias("worded")
    )
    roles = out.write("roles", worded.select("column", F.when(named | F.col("worded"), "clinical").otherwise("feature").alias("role")))

    subjects = cells.select(F.col(KEY).alias("subject_id"), F.col(LABEL).alias("label")).distinct()
    patients = out.write("patients", stratified_split(subjects, params.seed, params.test_fraction))
    values = cells.join(roles.where("role = 'feature'"), "column", "left_semi").select(
        F.col(KEY).alias("subject_id"), column.alias("feature"), F.col(LABEL).alias("label"), F.col("text").cast("double").alias("value")
    )
    train = out.write(
        "train-cells", values.join(patients.where("split = 'train'"), "subject_id", "left_semi")
    )
    tested = train.join(non_constant_features(train), "feature", "left_semi")
    ranked = adjust_fdr(out.write("rank-tests", kruskal_wallis(tested, None, subjects.select("label").distinct().count())), params.alpha)
    tests = out.write("tests", ranked)
    panel = out.write("panel", top_features(tests, params.max_features).select("feature", F.col("rank").cast("int")))

    n = panel.count()
    empty = F.array_repeat(F.lit(None).cast("double"), n)
    arrays = panel_arrays(values, panel, key="subject_id")
    design = out.write(
        "design", patients.join(arrays, "subject_id", "left").withColumn("values", F.coalesce("values", empty))
    )
    clinical = [r["column"] for r in roles.where("role = 'clinical'").orderBy("column").collect()]
    attributes = cells.where(column.isin(*clinical)).groupBy(F.col(KEY).alias("subject_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias("clinical")
    )
    names = [r.feature for r in panel.orderBy("rank").collect()]
    wide = design.join(attributes, "subject_id", "left").select(
        F.col("subject_id").alias(KEY),
        F.col("label").alias(LABEL),
        "split",
        *[F.try_element_at("clinical", F.lit(c)).alias(c) for c in clinical],
        *[F.get("values", F.lit(i)).alias(f) for i, f in enumerate(names)],
    )
    for part in ("train", "test"):
        write_csv(wide.where(F.col("split") == part).drop("split"), os.path.join(out.path, part))
    return Reduced(patients, panel, design)


def reduce_prepared_table(spark: SparkSession, folder: str) -> DataFrame:
    """Panel values of every patient in prepared CSV files, with split, label and the feature's rank."""
    tune(spark)
    reduced = reduce_table(read_table(spark, folder, "prepared_lines"), Output(spark, "reduced"), params_of(folder))
    values = reduced.design.select("subject_id", "label", "split", F.posexplode("values").alias("place", "value"))
    return values.join(bounded(reduced.panel), F.col("place") + 1 == F.col("rank")).select(
        F.col("subject_id").alias(KEY), "feature", "split", F.col("label").alias(LABEL), "rank", "value"
    )


def score_profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted subtype of every profile file, beside the patient's known one.

    The first data row of a file counts.  A file without one, or without a
    column for every panel feature, is rejected.  Writes ``rejected`` (count and
    first five missing features), ``probabilities`` (highest first) and
    ``attributions`` (the ten largest toward the predicted class).
    """
    tune(spark)
    out, params = Output(spark, "profiles"), params_of(folder)
    reduced = reduce_table(read_table(spark, folder, "prepared_lines"), out, params)
    panel = [r.feature for r in reduced.panel.orderBy("rank").collect()]
    labels = sorted(r.label for r in reduced.patients.where("split = 'train'").select("label").distinct().collect())
    training = reduced.design.where("split = 'train'")
    scaling = Scaling.fit(training, panel)
    prepared = lambda df: df.withColumn("z", scaling.z("values")).withColumn("features", to_features("z"))
    with training_rows(prepared(training).select("subject_id", "features", encode(labels).alias("code")), params.fit_partitions) as rows:
        model = fit_model("boosted_trees", rows, labels, len(panel), params)

    profiles = read_table(spark, folder, "profile_lines")
    sound = split_csv(profiles).where("fault is null")
    first = sound.groupBy("file_name").agg(F.min_by(F.struct("header", "fields"), "line_no").alias("row"))
    wanted = F.array(*[F.lit(f) for f in panel]).cast("array<string>")
    files = out.write(
        "files",
        file_headers(profiles)
        .withColumn("missing", F.array_except(wanted, "columns"))
        .join(first, "file_name", "left")
        .select("file_name", "missing", F.col("row").isNotNull().alias("has_row"), "row.header", "row.fields")
        .withColumn("reference", field(REFERENCE)),
    )
    accepted = F.col("has_row") & (F.size("missing") == 0)
    out.write(
        "rejected",
        files.where(~accepted).select("file_name", F.size("missing").alias("n_missing"), F.slice("missing", 1, 5).alias("first_missing")),
    )
    text = lambda name: F.get("fields", F.array_position("header", name).cast("int") - 1)
    values = files.where(accepted).select("file_name", F.transform(wanted, lambda f: text(f).try_cast("double")).alias("values"))
    scored = out.write("scored", model.predict(prepared(values)).select("file_name", "z", "probability", "predicted"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in labels]).alias("label"), F.col("probability").alias("probability"))
    order = Window.partitionBy("file_name").orderBy(F.desc("probability"), "label")
    out.write("probabilities", scored.select("file_name", F.inline(pairs)).withColumn("position", F.row_number().over(order)))
    if model.constant is None:
        saved = os.path.join(out.path, "model")
        model.save(saved)
        shap = split_outputs(attributions(scored.select("file_name", "z"), model, saved, panel, key="file_name"), key="file_name")[0]
        largest = Window.partitionBy("file_name").orderBy(F.desc(F.abs("shap")), "feature")
        toward = shap.join(scored.select("file_name", F.col("predicted").alias("class")), ["file_name", "class"])
        out.write("attributions", toward.withColumn("position", F.row_number().over(largest)).where(F.col("position") <= LOCAL_FEATURES))

    known = reduced.patients.select(F.col("subject_id").alias("reference"), F.col("label").alias("known_label"))
    return (
        files.select("file_name", accepted.alias("accepted"), F.size("missing").cast("int").alias("n_missing"), "reference")
        .join(scored.select("file_name", "predicted", F.array_max("probability").alias("probability")), "file_name", "left")
        .join(known, "reference", "left")
        .select(
            "file_name", "accepted", "n_missing", "predicted", "probability", "known_label",
            (F.col("predicted") == F.col("known_label")).alias("agrees"),
        )
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Column names of every file, those without data lines included."""
    first = lines.groupBy("file_name").agg(F.min_by("line", "line_no").alias("line"))
    return first.select("file_name", F.coalesce(csv_fields(F.col("line")), F.array().cast("array<string>")).alias("columns"))
