"""Seeded, partition-independent sampling: stratified split, folds, subsets.

Random order is ``md5(seed:id)``, so membership depends only on the seed
and the ids, never on partitioning or task order.  Ranks within a label are
computed inside hash-prefix buckets plus bucket offsets, so a label holding
most of the rows is still ranked by many tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import bounded

BUCKET_CHARS = 2  # 256 buckets per label


def random_key(seed: int | str, key: str = "subject_id") -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def rank_within(df: DataFrame, group: str, order: F.Column, tie: str = "subject_id", out: str = "_rank") -> DataFrame:
    """1-based rank of each row within ``group`` by ``order`` (a hex digest).

    Rows are numbered inside (group, digest prefix) windows, and each bucket
    adds the sizes of the buckets before it in its group.
    """
    keyed = df.withColumn("_o", order).withColumn("_b", F.substring("_o", 1, BUCKET_CHARS))
    sizes = keyed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_b", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(group, "_b").orderBy("_o", tie)
    ranked = keyed.withColumn("_rn", F.row_number().over(w)).join(offsets, [group, "_b"], "inner")
    return ranked.withColumn(out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_o", "_b", "_rn", "_off")


def split_quotas(subjects: DataFrame, test_fraction: float = 0.2, label: str = "label") -> DataFrame:
    """Training rows per label: floor(n_c * n_train / n), leftovers to the largest remainders.

    ``n_test = ceil(test_fraction * n)``; remainder ties go to the smaller label.
    The table has one row per label.
    """
    sizes = subjects.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    # One row per label: totals come from a window over these K rows.
    w_all = Window.partitionBy(F.lit(0))
    q = sizes.withColumn("n", F.sum("n_c").over(w_all))
    q = q.withColumn("n_test", F.ceil(F.col("n") * F.lit(test_fraction)).cast("bigint")).withColumn(
        "n_train", F.col("n") - F.col("n_test")
    )
    q = q.withColumn("base", F.expr("(n_c * n_train) div n").cast("bigint")).withColumn(
        "rem", (F.col("n_c") * F.col("n_train")) % F.col("n")
    )
    q = q.withColumn("left", F.col("n_train") - F.sum("base").over(w_all))
    w_rem = Window.partitionBy(F.lit(0)).orderBy(F.desc("rem"), F.asc(label))
    q = q.withColumn("_order", F.row_number().over(w_rem))
    return q.select(
        label,
        "n_c",
        (F.col("base") + F.when(F.col("_order") <= F.col("left"), 1).otherwise(0)).cast("bigint").alias("n_train_c"),
    )


def stratified_split(subjects: DataFrame, seed: int = 42, test_fraction: float = 0.2, label: str = "label") -> DataFrame:
    """Exact-quota 80/20 split: ``subject_id, label, split`` ('train' or 'test')."""
    quotas = split_quotas(subjects, test_fraction, label)
    ranked = rank_within(subjects.select("subject_id", label), label, random_key(f"split-{seed}"))
    return ranked.join(bounded(quotas.select(label, "n_train_c")), label, "inner").select(
        "subject_id",
        label,
        F.when(F.col("_rank") <= F.col("n_train_c"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42, label: str = "label") -> DataFrame:
    """Deal each label's rows round-robin into k folds, continuing across labels.

    Within a label fold sizes differ by at most one, and because each label
    starts where the previous one stopped, overall sizes do too.
    """
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    w = Window.partitionBy(F.lit(0)).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, F.coalesce(F.sum("n_c").over(w), F.lit(0)).alias("_start"))
    ranked = rank_within(train.select("subject_id", label), label, random_key(f"fold-{seed}"))
    return ranked.join(bounded(offsets), label, "inner").select(
        "subject_id", label, F.pmod(F.col("_start") + F.col("_rank") - 1, F.lit(k)).cast("int").alias("fold")
    )


def sample_rows(df: DataFrame, n: int = 300, seed: int = 42, key: str = "subject_id") -> DataFrame:
    """At most ``n`` distinct rows, the first ``n`` in a seeded order (a top-k, not a scan cap)."""
    return df.orderBy(random_key(f"rows-{seed}", key), key).limit(n)


def sample_per_class(df: DataFrame, seed: int = 42, label: str = "label", key: str = "subject_id") -> DataFrame:
    """One seeded example per label (a partial aggregate per label)."""
    return df.groupBy(label).agg(F.min_by(F.col(key), F.struct(random_key(f"example-{seed}", key), F.col(key))).alias(key))
