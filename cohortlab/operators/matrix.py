"""Long-matrix operators: feature naming, canonical cells, moments and panels.

Cells stay long (``sample_pos, feature, value``).  Per-feature statistics
shuffle by feature with map-side partial aggregates; per-sample arrays are
built only over a capped panel, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.readers import clean_value, read_feature_map
from .joins import bounded


def matrix_features(matrix: DataFrame) -> DataFrame:
    """One row per matrix feature id with the file row that counts (the lowest)."""
    return matrix.groupBy("feature_id").agg(F.min("feature_pos").alias("feature_pos"))


def feature_names(matrix: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Name each matrix feature id.

    The symbol is the gene of the id's last map line.  The name is the symbol
    when one matrix id carries it, ``symbol:id`` when several do (so names
    never collide), and the id itself when it is unmapped or its symbol null.
    Returns ``feature_id, feature_pos, symbol, feature, mapped``.
    """
    ids = matrix_features(matrix)
    named = ids.join(read_feature_map(feature_map), "feature_id", "left")
    # Ids sharing the symbol, as a window over the (genome-sized) id table, so
    # the plan stays one chain and the matrix is scanned once.
    named = named.withColumn("_ids", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    feature = (
        F.when(F.col("symbol").isNull(), F.col("feature_id"))
        .when(F.col("_ids") > 1, F.concat_ws(":", "symbol", "feature_id"))
        .otherwise(F.col("symbol"))
    )
    return named.select(
        "feature_id", "feature_pos", "symbol", feature.alias("feature"), F.col("symbol").isNotNull().alias("mapped")
    )


def primary_cells(matrix: DataFrame, names: DataFrame, *others: str) -> DataFrame:
    """Canonical cells: one row per (run, named feature); repeated feature rows left out.

    ``names`` has one row per feature id, bounded by the genome; ``others`` are
    further columns of ``matrix`` to keep.
    """
    return matrix.join(names.select("feature_id", "feature_pos", "feature"), ["feature_id", "feature_pos"], "inner").select(
        F.col("sample_pos").cast("bigint").alias("sample_pos"),
        "feature",
        "sample_barcode",
        "feature_id",
        clean_value("value").alias("value"),
        *others,
    )


def quarantined_rows(matrix: DataFrame, names: DataFrame) -> DataFrame:
    """Matrix rows of an id that repeats on a later file row; they are set aside."""
    return matrix.join(names.select("feature_id", "feature_pos"), ["feature_id", "feature_pos"], "left_anti")


def unmapped_ids(names: DataFrame) -> DataFrame:
    return names.where(~F.col("mapped")).select("feature_id", "feature_pos")


def feature_moments(cells: DataFrame, key: str = "feature") -> DataFrame:
    """n, mean and sample variance (n - 1) of the non-null values per feature."""
    return cells.groupBy(key).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
    )


def filter_features(cells: DataFrame, min_variance: float = 0.01, min_mean: float = 1.0) -> DataFrame:
    """Features with sample variance > min_variance and mean > min_mean (strict)."""
    m = feature_moments(cells)
    return m.where((F.col("variance") > min_variance) & (F.col("mean") > min_mean)).select("feature", "mean", "variance")


def non_constant_features(cells: DataFrame) -> DataFrame:
    """Features whose smallest non-null value is below the largest."""
    return cells.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).where(
        F.col("lo") < F.col("hi")
    ).select("feature")


def collapse_probes(cells: DataFrame) -> DataFrame:
    """Mean of a symbol's probes per sample, skipping nulls; null symbols dropped."""
    # Few probes share a symbol, so combining them before the shuffle would only
    # fill each task's memory with as many groups as it has rows.
    placed = cells.where(F.col("feature").isNotNull()).select("feature", "sample_id", "value").repartition("feature", "sample_id")
    return (
        placed.groupBy("feature", "sample_id")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_probes"))
    )


def name_audit(names: DataFrame, source: str, col: str) -> DataFrame:
    """Names, distinct names and names beyond their first occurrence."""
    return names.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n_names"), F.count_distinct(col).alias("n_distinct")
    ).select(
        F.lit(source).alias("source"),
        "n_names",
        "n_distinct",
        (F.col("n_names") - F.col("n_distinct")).alias("n_extra"),
    )


def duplicate_audit(matrix: DataFrame, feature_map: DataFrame, probes: DataFrame) -> DataFrame:
    """Repeated feature names in three places: primary ids, primary symbols, external symbols."""
    rows = matrix.select("feature_pos", "feature_id").distinct()
    ids = matrix.select("feature_id").distinct()
    symbols = ids.join(read_feature_map(feature_map), "feature_id", "inner")
    probe_rows = probes.select("probe_pos", "Hugo_Symbol").distinct()
    return (
        name_audit(rows, "primary_ids", "feature_id")
        .unionByName(name_audit(symbols, "primary_symbols", "symbol"))
        .unionByName(name_audit(probe_rows, "external_symbols", "Hugo_Symbol"))
    )


def panel_arrays(
    cells: DataFrame,
    panel: DataFrame,
    key: str = "sample_pos",
    feature: str = "feature",
    rank: str = "rank",
    value: str = "value",
    out: str = "values",
) -> DataFrame:
    """One array per ``key`` with one element per panel feature in rank order.

    ``panel`` holds ``feature`` and a 1-based dense ``rank``; it is capped
    by construction and broadcast.  A feature without a cell gives null.
    Each group holds at most one entry per panel feature.
    """
    p = panel.select(F.col(feature).alias("_f"), F.col(rank).cast("int").alias("_r"))
    size = p.count()
    joined = cells.join(bounded(p), cells[feature] == F.col("_f"), "inner")
    grouped = joined.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_r", value))).alias("_m"))
    return grouped.select(
        key,
        F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.try_element_at(F.col("_m"), i)).cast("array<double>").alias(out)
        if size > 0
        else F.array().cast("array<double>").alias(out),
    )


def panel_from_list(spark, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, rank int")
