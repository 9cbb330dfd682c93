"""Access to the Parquet tables of a study folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PRIMARY_TABLES = ("expr_matrix", "feature_map", "clinical", "survival_times", "subtype_labels")
EXTERNAL_TABLES = ("ext_probes", "ext_clinical")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a study folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def fingerprint(spark: SparkSession, folder: str, names: tuple[str, ...]) -> str:
    """A short digest of the input files, so stage tables follow their inputs."""
    import hashlib

    from .storage import absolute, exists, files_digest

    h = hashlib.sha1(absolute(folder).encode())
    present = [n for n in names if exists(spark, table_path(folder, n))]
    h.update(",".join(present).encode())
    h.update(str(files_digest(spark, [table_path(folder, n) for n in present])).encode())
    return h.hexdigest()[:16]
