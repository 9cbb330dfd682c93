"""Feature selection: tie-corrected Kruskal-Wallis, Benjamini-Hochberg, top-k.

The rank test never sorts raw cells.  Cells are first counted per
``(feature, value, label)`` (ties are frequent, values have three decimals),
mid-ranks come from a running sum of those counts in the order of values, and
rank sums per label are one more partial aggregate.  The feature-level
tables that follow have one row per feature, a number fixed by the genome
rather than by the cohort size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import LN10, chi2_log_sf


def kruskal_wallis(cells: DataFrame, labels: DataFrame | None, n_classes: int | None = None) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H of each feature across labels.

    ``cells``: ``subject_id, feature, value`` (training rows);
    ``labels``: ``subject_id, label``, or None when the cells carry ``label``.  K is the number of labels among
    ``labels`` unless given.  A feature with a null value (or a missing cell)
    among the rows, or a degenerate one, gets H null and p = 1.
    Returns ``feature, n, statistic, p_value, log10_p``.
    """
    joined = cells if labels is None else cells.join(labels.select("subject_id", "label"), "subject_id", "inner")
    k = n_classes if n_classes is not None else (cells if labels is None else labels).select("label").distinct().count()
    # One shuffle by feature serves all that follows: equal rows are counted where
    # they arrive, and the windows run over one row per (feature, value, label).
    placed = joined.select("feature", "value", "label").repartition("feature")
    counted = placed.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("c"))
    present = F.col("value").isNotNull()
    # Rows up to and with a value, and rows of that value; nulls take no rank.
    upto = F.sum(F.when(present, F.col("c")).otherwise(0)).over(Window.partitionBy("feature").orderBy("value"))
    equal = F.sum("c").over(Window.partitionBy("feature", "value"))
    ranks = counted.withColumn("upto", upto).withColumn("t", equal.cast("double"))
    mid = F.col("upto") - (F.col("t") - 1) / 2
    per_label = ranks.groupBy("feature", "label").agg(
        F.sum(F.when(present, F.col("c") * mid)).alias("R"),
        F.sum(F.when(present, F.col("c"))).alias("ng"),
        F.sum(F.when(~present, F.col("c"))).alias("nulls"),
        # The t rows of a value add up to its tie term, t^3 - t.
        F.sum(F.when(present, F.col("c") * (F.col("t") * F.col("t") - 1)).otherwise(0.0)).alias("tie"),
    )
    stats = per_label.groupBy("feature").agg(
        F.sum(F.when(F.col("ng") > 0, F.col("R") * F.col("R") / F.col("ng"))).alias("S"),
        F.sum("tie").alias("tie"),
        F.coalesce(F.sum("ng"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls"),
    )
    N = F.col("n").cast("double")
    h_raw = F.lit(12.0) / (N * (N + 1)) * F.col("S") - 3 * (N + 1)
    denom = F.lit(1.0) - F.col("tie") / (N * N * N - N)
    ok = (F.col("nulls") == 0) & (F.col("n") > 1) & (denom > 0) & F.lit(k > 1)
    h = F.when(ok, h_raw / denom)
    out = stats.select("feature", "n", h.alias("statistic"))
    log_p = F.when(F.col("statistic").isNull(), F.lit(0.0)).otherwise(chi2_log_sf(F.col("statistic"), F.lit(max(k - 1, 1))))
    return out.select(
        "feature",
        F.col("n").cast("bigint").alias("n"),
        "statistic",
        F.exp(log_p).alias("p_value"),
        (log_p / F.lit(LN10)).alias("log10_p"),
    )


def adjust_fdr(tests: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values and reject flags over all tests.

    ``p_adj(i) = min(1, min_{j >= i} p(j) m / j)`` with p ascending, as a
    running minimum from the largest p down; tied p share p_adj.  The
    adjustment is carried in log space too so that tiny values keep their
    digits.  One row per feature, m of them, in one sorted window.
    """
    m = tests.count()
    w_rank = Window.orderBy("log10_p", F.desc_nulls_last("statistic"), "feature")
    ranked = tests.withColumn("_i", F.row_number().over(w_rank))
    scaled_log = F.col("log10_p") + F.lit(math.log10(max(m, 1))) - F.log10(F.col("_i").cast("double"))
    scaled = F.col("p_value") * F.lit(float(m)) / F.col("_i")
    w_down = Window.orderBy(F.desc("_i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adj = ranked.withColumn("_pa", F.least(F.lit(1.0), F.min(scaled).over(w_down))).withColumn(
        "_la", F.least(F.lit(0.0), F.min(scaled_log).over(w_down))
    )
    return adj.select(
        "feature",
        "statistic",
        "log10_p",
        F.col("_pa").alias("p_adj"),
        F.col("_la").alias("log10_p_adj"),
        (F.col("_pa") <= F.lit(alpha)).alias("significant"),
    )


def top_features(adjusted: DataFrame, k: int = 300) -> DataFrame:
    """Significant features by ascending p_adj, then H descending, then name; first k, ranked from 1."""
    w = Window.orderBy("log10_p_adj", F.desc_nulls_last("statistic"), "feature")
    sig = adjusted.where(F.col("significant"))
    return sig.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
