"""Studies delivered as text files: two wide matrices and the tables that describe their samples."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import tune, work_root
from ..sources.readers import SAMPLE_KEY_CANDIDATES, SAMPLE_KEY_PATTERN, clean_value, resolve_column
from ..sources.tables import table_path
from ..sources.text_files import matrix_cells, numbered_lines, text_table
from .study import Study

#: Tables whose files may hold comment lines.
COMMENTED = ("subtype_labels", "ext_clinical")


def import_study(spark: SparkSession, files: Mapping[str, str]) -> str:
    """Read a study's text files into the tables of a new study folder; returns the folder.

    ``files`` gives the path of each table: ``expr_matrix`` (feature ids, then a
    column per sample), ``ext_probes`` (symbol and Entrez id, then samples),
    ``feature_map``, ``clinical``, ``survival_times``, ``subtype_labels`` and
    ``ext_clinical``.  All are tab-separated and have a header.
    """
    tune(spark)
    folder = os.path.join(work_root(spark), "imported", uuid.uuid4().hex)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(table_path(folder, name))
        return spark.read.schema(df.schema).parquet(table_path(folder, name))

    lines = {name: numbered_lines(spark, path, write, name, "#" if name in COMMENTED else None) for name, path in files.items()}
    primary, external = matrix_cells(lines["expr_matrix"], 1), matrix_cells(lines["ext_probes"], 2)
    place = lambda c, name: F.col(c).cast("int").alias(name)
    write(
        "expr_matrix",
        primary.select(
            F.col("annotations")[0].alias("feature_id"), place("row_no", "feature_pos"), F.col("column").alias("sample_barcode"),
            F.col("column_no").cast("bigint").alias("sample_pos"), "value",
        ),
    )
    write(
        "ext_probes",
        external.select(
            F.col("annotations")[0].alias("Hugo_Symbol"), F.col("annotations")[1].try_cast("bigint").alias("Entrez_Gene_Id"),
            place("row_no", "probe_pos"), F.col("column").alias("sample_id"), "value",
        ),
    )
    write("feature_map", text_table(lines["feature_map"]))
    write("subtype_labels", text_table(lines["subtype_labels"]))
    clinical = text_table(lines["clinical"])
    key = resolve_column(clinical.columns[1:], SAMPLE_KEY_CANDIDATES, SAMPLE_KEY_PATTERN)
    write("clinical", text_table(lines["clinical"], numeric=True, text_columns=(key,)).drop("line_no"))
    survival = text_table(lines["survival_times"]).drop("line_no")
    write("survival_times", survival.withColumns({"os": F.col("os").cast("double").cast("int"), "os_time": F.col("os_time").cast("double")}))
    outer = text_table(lines["ext_clinical"]).drop("line_no")
    write("ext_clinical", outer.withColumn("OS_MONTHS", F.col("OS_MONTHS").cast("double")))
    return folder


def load_study(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Prepare both cohorts of a study from its text files; one row per kept sample.

    Returns ``cohort, sample_id, label, duration, event``, and the number and sum
    of the values in the sample's matrix column.  Writes the prepared cells of both.
    """
    study = Study.of(spark, import_study(spark, files))
    study.prepared_cells()
    study.ext_cells()
    value = clean_value()
    sums = lambda table, key: study.table(table).groupBy(key).agg(F.count(value).alias("n_values"), F.sum(value).alias("value_sum"))
    columns = ["label", "duration", "event", "n_values", "value_sum"]
    primary = study.subjects().withColumns({"duration": F.col("os_time").cast("double"), "event": F.col("os").cast("int")})
    primary = primary.join(sums("expr_matrix", "sample_pos"), "sample_pos").select(
        F.lit("primary").alias("cohort"), F.col("sample_barcode").alias("sample_id"), *columns
    )
    external = study.ext_kept().join(sums("ext_probes", "sample_id"), "sample_id")
    return primary.unionByName(external.select(F.lit("external").alias("cohort"), "sample_id", *columns))
