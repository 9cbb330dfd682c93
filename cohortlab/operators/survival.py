"""Survival analysis: Kaplan-Meier curves and the K-group log-rank test.

Subjects are first reduced to one row per (group, distinct time), so the
windows that follow run over distinct times, a number bounded by the time
resolution rather than by the cohort size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import LN10, chi2_log_sf_scalar

Z95 = 1.959964


def _at_times(df: DataFrame, group: str, time: str, event: str) -> DataFrame:
    return df.groupBy(F.col(group).alias("group"), F.col(time).cast("double").alias("time")).agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col(event).cast("long")).alias("d")
    )


def kaplan_meier(df: DataFrame, group: str = "label", time: str = "duration", event: str = "event", z: float = Z95) -> DataFrame:
    """Survival curve per group with a 95% log-log band, including an origin at time 0.

    At each distinct time, n counts durations >= t (rows censored at t
    included), d counts events; S = prod(1 - d/n); the band is
    S^exp(+-z sqrt(G)/|ln S|) with G = sum d/(n(n - d)); both bounds are S
    when S is 0 or 1.
    """
    rows = df.where(F.col(time).isNotNull() & F.col(event).isNotNull())
    at = _at_times(rows, group, time, event)
    origin = at.select("group").distinct().select("group", F.lit(0.0).alias("time"), F.lit(0).cast("bigint").alias("m"), F.lit(0).cast("bigint").alias("d"))
    at = at.unionByName(origin).groupBy("group", "time").agg(F.sum("m").alias("m"), F.sum("d").alias("d"))
    # Times are cut into ranges: windows run within a range, and what earlier or later ranges add is one row each.
    at = _ranged(at)
    key, later = ["group", "_range"], Window.partitionBy("group").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    after = at.groupBy(*key).agg(F.sum("m").alias("m")).select(*key, F.coalesce(F.sum("m").over(later), F.lit(0)).alias("after"))
    downward = Window.partitionBy(*key).orderBy(F.desc("time"))
    at = at.join(after, key).withColumn("n", F.sum("m").over(downward) + F.col("after"))
    n, d = F.col("n").cast("double"), F.col("d").cast("double")
    at = at.withColumn("_kept", 1.0 - d / n).withColumn("_g", F.when(n > d, d / (n * (n - d))).otherwise(0.0))
    earlier = Window.partitionBy("group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = at.groupBy(*key).agg(F.product("_kept").alias("S"), F.sum("_g").alias("G")).select(
        *key, F.coalesce(F.product("S").over(earlier), F.lit(1.0)).alias("_s0"), F.coalesce(F.sum("G").over(earlier), F.lit(0.0)).alias("_g0")
    )
    upward = Window.partitionBy(*key).orderBy("time")
    at = at.join(before, key).withColumns(
        {"S": F.col("_s0") * F.product("_kept").over(upward), "G": F.col("_g0") + F.sum("_g").over(upward)}
    )
    ln_s = F.abs(F.log(F.col("S")))
    interior = (F.col("S") > 0) & (F.col("S") < 1)
    spread = F.lit(z) * F.sqrt(F.col("G")) / ln_s
    lower = F.when(interior, F.pow(F.col("S"), F.exp(spread))).otherwise(F.col("S"))
    upper = F.when(interior, F.pow(F.col("S"), F.exp(-spread))).otherwise(F.col("S"))
    return at.select(
        F.col("group").alias(group),
        "time",
        F.col("n").cast("bigint").alias("n_at_risk"),
        F.col("d").cast("bigint").alias("events"),
        (F.col("m") - F.col("d")).cast("bigint").alias("censored"),
        F.col("S").alias("survival"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


TIME_RANGES = 256


def _ranged(times: DataFrame) -> DataFrame:
    """``times`` with the number of the range that each time falls into."""
    top = times.agg(F.max("time")).first()[0] or 1.0
    return times.withColumn("_range", F.floor(F.col("time") / F.lit(float(top)) * TIME_RANGES))


def at_risk(times: DataFrame, counts: list[str], out: list[str]) -> DataFrame:
    """Sums of ``counts`` over each row's time and all later ones.

    Times are cut into ranges; rows are summed within their range and the
    totals of later ranges added, so no task holds all times.
    """
    ranged = _ranged(times)
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}") for c in counts])
    after = Window.partitionBy(F.lit(0)).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    later = totals.select("_range", *[F.coalesce(F.sum(f"_{c}").over(after), F.lit(0)).alias(f"_{c}") for c in counts])
    within = Window.partitionBy("_range").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.join(later, "_range")
    for c, o in zip(counts, out, strict=True):
        summed = summed.withColumn(o, (F.sum(c).over(within) + F.col(f"_{c}")).cast("double"))
    return summed.drop("_range", *[f"_{c}" for c in counts])


def log_rank_parts(df: DataFrame, groups: list, group: str = "label", time: str = "duration", event: str = "event") -> DataFrame:
    """Observed-minus-expected and covariance sums of the log-rank test, as one row.

    Times are pivoted into one row per distinct time with a column per group,
    so every group has an at-risk count at every event time, including times
    where it has no row of its own.
    """
    rows = df.where(F.col(time).isNotNull() & F.col(event).isNotNull())
    at = _at_times(rows, group, time, event)
    k = len(groups)
    wide = at.groupBy("time").pivot("group", groups).agg(F.sum("m").alias("m"), F.sum("d").alias("d"))
    names = {}
    for i, g in enumerate(groups):
        names[f"{g}_m"] = f"m{i}"
        names[f"{g}_d"] = f"d{i}"
    for old, new in names.items():
        wide = wide.withColumnRenamed(old, new)
    if k == 1:
        wide = wide.withColumnRenamed("m", "m0").withColumnRenamed("d", "d0")
    for i in range(k):
        wide = wide.withColumn(f"m{i}", F.coalesce(F.col(f"m{i}"), F.lit(0))).withColumn(
            f"d{i}", F.coalesce(F.col(f"d{i}"), F.lit(0))
        )
    wide = at_risk(wide, [f"m{i}" for i in range(k)], [f"n{i}" for i in range(k)])
    n = sum((F.col(f"n{i}") for i in range(k)), F.lit(0.0))
    d = sum((F.col(f"d{i}").cast("double") for i in range(k)), F.lit(0.0))
    wide = wide.withColumn("_n", n).withColumn("_d", d).where(F.col("_d") > 0)
    wt = F.when(F.col("_n") > 1, F.col("_d") * (F.col("_n") - F.col("_d")) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    aggs = [F.count(F.lit(1)).alias("_times")]
    for i in range(k):
        p_i = F.col(f"n{i}") / F.col("_n")
        aggs.append(F.sum(F.col(f"d{i}") - F.col("_d") * p_i).alias(f"z{i}"))
        aggs.append(F.sum(F.col(f"d{i}")).alias(f"o{i}"))
        for j in range(k):
            p_j = F.col(f"n{j}") / F.col("_n")
            delta = 1.0 if i == j else 0.0
            aggs.append(F.sum(wt * p_i * (F.lit(delta) - p_j)).alias(f"v{i}_{j}"))
    return wide.agg(*aggs)


def log_rank(df: DataFrame, group: str = "label", time: str = "duration", event: str = "event") -> DataFrame:
    """K-group log-rank test: ``n_groups, n, chi2, p_value, log10_p`` as one row.

    Only the K observed-minus-expected sums and the K x K covariance leave
    the cluster; chi2 = Z' V+ Z over the first K - 1 groups.
    """
    spark = df.sparkSession
    rows = df.where(F.col(time).isNotNull() & F.col(event).isNotNull())
    info = rows.groupBy(group).agg(F.count(F.lit(1)).alias("c")).collect()
    groups = sorted(r[group] for r in info)
    total = sum(r.c for r in info)
    k = len(groups)
    chi2 = None
    if k >= 2:
        parts = log_rank_parts(rows, groups, group, time, event).first()
        zv = np.array([parts[f"z{i}"] or 0.0 for i in range(k)])
        vm = np.array([[parts[f"v{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)])
        chi2 = float(zv[:-1] @ np.linalg.pinv(vm[:-1, :-1]) @ zv[:-1])
    log_p = chi2_log_sf_scalar(chi2, k - 1) if chi2 is not None else None
    p = math.exp(log_p) if log_p is not None else None
    l10 = log_p / LN10 if log_p is not None else None
    return spark.createDataFrame(
        [(k, total, chi2, p, l10)], "n_groups int, n bigint, chi2 double, p_value double, log10_p double"
    )
