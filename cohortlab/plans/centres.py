"""Deliveries of partner centres: text files to labelled cells."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import harmonise
from ..session import work_root
from ..sources.delimited import fault_of, field, present, split_lines
from ..sources.tables import read_table

MATRIX_FILE = r"^(.*)_expression\.tsv$"
CLINICAL_FILE = r"^(.*)_clinical\.txt$"
ANNOTATIONS = ["Hugo_Symbol", "Entrez_Gene_Id"]


def centre_cells(matrix: DataFrame) -> DataFrame:
    """Mean value per centre, sample and symbol of sound matrix lines; null where all are missing."""
    value = F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))
    return (
        matrix.select("centre", field("Hugo_Symbol").alias("feature"), F.explode(value).alias("cell"))
        .where(F.col("feature").isNotNull() & ~F.col("cell.name").isin(*ANNOTATIONS))
        .groupBy("centre", F.col("cell.name").alias("sample_id"), "feature")
        .agg(F.avg(present(F.col("cell.value")).cast("double")).alias("value"))
    )


def centre_labels(clinical: DataFrame) -> DataFrame:
    """Recoded label of every patient of a centre; the first line counts."""
    return (
        clinical.select("centre", "line_no", field("PATIENT_ID").alias("sample_id"), harmonise(field("CLAUDIN_SUBTYPE")).alias("label"))
        .where(F.col("sample_id").isNotNull())
        .groupBy("centre", "sample_id")
        .agg(F.min_by(F.struct("label"), "line_no").alias("first"))
        .select("centre", "sample_id", "first.label")
    )


def ingest_centre_files(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled cells of all partner centres: ``centre, sample_id, feature, label, value``.

    Writes three tables to a new folder of the work folder: the cells,
    ``quarantine`` (faulty lines with the reason) and ``samples`` (joined,
    excluded and used samples of each centre).
    """
    out = os.path.join(work_root(spark), "centres", uuid.uuid4().hex)

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    lines = split_lines(read_table(spark, folder, "centre_lines"))
    of = lambda pattern: lines.where(F.col("file_name").rlike(pattern)).withColumn("centre", F.regexp_extract("file_name", pattern, 1))
    matrix = of(MATRIX_FILE).withColumn("fault", fault_of(ANNOTATIONS))
    clinical = of(CLINICAL_FILE).withColumn("fault", fault_of())
    faulty = [t.where("fault is not null").select("file_name", "line_no", F.col("fault").alias("reason")) for t in (matrix, clinical)]
    written(faulty[0].unionByName(faulty[1]), "quarantine")
    labels = written(centre_labels(clinical.where("fault is null")), "labels")
    cells = written(centre_cells(matrix.where("fault is null")).join(labels, ["centre", "sample_id"]), "joined")
    written(
        cells.select("centre", "sample_id", "label").distinct().groupBy("centre").agg(
            F.count(F.lit(1)).alias("joined"),
            F.count_if(F.col("label").isNull()).alias("excluded"),
            F.count("label").alias("used"),
        ),
        "samples",
    )
    used = cells.where(F.col("label").isNotNull()).select("centre", "sample_id", "feature", "label", "value")
    return written(used, "cells")
