"""Two cohorts measured on different platforms, compared and aligned feature by feature.

Cells are long: ``cohort, sample_id, feature, value``.  What is learnt from them
is one row per cohort and feature, so only the cells themselves are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import LN10, chi2_log_sf
from .selection import adjust_fdr

PRIMARY, EXTERNAL = "primary", "external"
FIXED_POINT_STEPS = 1000
#: Standardised values this close are equal but for rounding errors.
SAME = 1e-9


def distribution_distance(cells: DataFrame) -> DataFrame:
    """Kolmogorov-Smirnov distance between the cohorts per feature, each standardised on its own.

    Returns ``feature, n_primary, n_external, distance`` for the features with
    values in both.  Equal values are counted before the only shuffle, which is
    by feature; a constant feature is 0 throughout.  Values that differ by a
    rounding error once standardised count together.
    """
    counted = (
        cells.where(F.col("value").isNotNull())
        .groupBy("feature", "cohort", "value")
        .agg(F.count(F.lit(1)).alias("c"))
        .repartition("feature")
    )
    own = Window.partitionBy("feature", "cohort")
    size, mean = F.sum("c").over(own), F.sum(F.col("c") * F.col("value")).over(own) / F.sum("c").over(own)
    centred = counted.select(
        "feature",
        "cohort",
        "c",
        size.alias("n"),
        (F.col("value") - mean).alias("centred"),
        (F.min("value").over(own) == F.max("value").over(own)).alias("constant"),
    )
    deviation = F.sqrt(F.sum(F.col("c") * F.col("centred") * F.col("centred")).over(own) / F.col("n"))
    z = F.when(F.col("constant"), 0.0).otherwise(F.try_divide("centred", deviation))
    share = F.when(F.col("cohort") == PRIMARY, F.col("c") / F.col("n")).otherwise(-F.col("c") / F.col("n"))
    ordered = Window.partitionBy("feature").orderBy("z")
    # The distributions are compared after the last of several equal values.
    ends = F.coalesce(F.lead("z").over(ordered) - F.col("z") > SAME, F.lit(True))
    sizes = [F.max(F.when(F.col("cohort") == c, F.col("n"))).alias(f"n_{c}") for c in (PRIMARY, EXTERNAL)]
    return (
        centred.select("feature", "cohort", "n", z.alias("z"), share.alias("share"))
        .withColumn("gap", F.when(ends, F.abs(F.sum("share").over(ordered))))
        .groupBy("feature")
        .agg(*sizes, F.least(F.max("gap"), F.lit(1.0)).alias("distance"))
        .where("n_primary is not null and n_external is not null")
    )


def platform_effects(cells: DataFrame) -> DataFrame:
    """Location and scale that each cohort adds to a feature, shrunk towards its other features.

    Returns ``cohort, feature, pooled_mean, pooled_deviation, shift, spread`` for
    the features with two distinct values in both cohorts.  The raw effects of a
    feature are the mean and variance of its standardised values in a cohort.
    An empirical Bayes prior (normal for means, inverse gamma for variances),
    fitted on all features of the cohort, shrinks them.  Where the features of a
    cohort don't differ in their variances, or there is one only, all take the
    common one; the same holds for means.
    """
    value = F.col("value")
    own = cells.groupBy("cohort", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        (F.min(value) < F.max(value)).alias("varies"),
    )
    both = Window.partitionBy("feature")
    n = F.col("n")
    pooled = (
        own.where("varies")
        .withColumn("cohorts", F.count(F.lit(1)).over(both))
        .where("cohorts = 2")
        .withColumn("pooled_mean", F.sum(n * F.col("mean")).over(both) / F.sum("n").over(both))
        .withColumn("pooled_deviation", F.sqrt(F.sum(n * F.col("variance")).over(both) / F.sum("n").over(both)))
        .withColumn("g", (F.col("mean") - F.col("pooled_mean")) / F.col("pooled_deviation"))
        .withColumn("d", F.col("variance") * n / (n - 1) / F.pow("pooled_deviation", F.lit(2)))
    )
    priors = pooled.groupBy("cohort").agg(
        F.avg("g").alias("mean_g"),
        F.coalesce(F.var_samp("g"), F.lit(0.0)).alias("var_g"),
        F.avg("d").alias("mean_d"),
        F.coalesce(F.var_samp("d"), F.lit(0.0)).alias("var_d"),
    )
    return pooled.join(F.broadcast(priors), "cohort").select(
        "cohort", "feature", "pooled_mean", "pooled_deviation", _shrunk().alias("effect")
    ).select("cohort", "feature", "pooled_mean", "pooled_deviation", "effect.shift", "effect.spread")


def _shrunk() -> Column:
    """Posterior mean and variance of a feature, each computed from the other until they stay."""
    n, g, d, mean_g, var_g, mean_d, var_d = (F.col(c) for c in ("n", "g", "d", "mean_g", "var_g", "mean_d", "var_d"))
    # Shape and scale of the inverse gamma with the mean and variance of the features' variances.
    shape = F.try_divide(2 * var_d + mean_d * mean_d, var_d)
    scale = mean_d * (shape - 1)

    def shift(spread: Column) -> Column:
        return (n * var_g * g + spread * mean_g) / (n * var_g + spread)

    def step(state: Column, _: Column) -> Column:
        at = shift(state["spread"])
        squares = (n - 1) * d + n * (g - at) * (g - at)
        spread = F.when(var_d > 0, (scale + squares / 2) / (n / 2 + shape - 1)).otherwise(mean_d)
        return F.struct(at.alias("shift"), spread.alias("spread"))

    start = F.struct(g.alias("shift"), d.alias("spread"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FIXED_POINT_STEPS)),
        start,
        step,
        lambda last: F.struct(shift(last["spread"]).alias("shift"), last["spread"].alias("spread")),
    )


def remove_platform_effects(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """``cells`` of the features in ``effects`` with ``corrected``; null values stay null."""
    scale = F.col("pooled_deviation")
    z = (F.col("value") - F.col("pooled_mean")) / scale
    corrected = F.col("pooled_mean") + scale * (z - F.col("shift")) / F.sqrt("spread")
    return cells.join(effects, ["cohort", "feature"]).select(
        "cohort", "sample_id", "feature", "value", corrected.alias("corrected")
    )


def survival_scores(cells: DataFrame) -> DataFrame:
    """Score test of every feature for an effect on survival: ``cohort, feature, z, log_p``.

    ``cells`` carry ``duration`` and ``event``.  This is the score test of a
    proportional-hazards model at no effect: at each death the values of those
    who died are compared with all who were still at risk.  z is null where no
    risk set holds differing values.  Rows are summed by time before the window.
    """
    value, died = F.col("value"), F.col("event") == 1
    present = cells.where(value.isNotNull() & F.col("duration").isNotNull() & F.col("event").isNotNull())
    times = (
        present.repartition("cohort", "feature")
        # Values are taken from their mean, which changes no result but keeps digits.
        .withColumn("value", value - F.avg("value").over(Window.partitionBy("cohort", "feature")))
        .groupBy("cohort", "feature", "duration")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.sum("value").alias("s"),
            F.sum(value * value).alias("q"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if(died).alias("deaths"),
            F.coalesce(F.sum(F.when(died, value)), F.lit(0.0)).alias("dead_sum"),
        )
    )
    later = Window.partitionBy("cohort", "feature").orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, 0)
    risk = times.select(
        "cohort",
        "feature",
        "deaths",
        "dead_sum",
        (F.sum("s").over(later) / F.sum("c").over(later)).alias("m"),
        (F.sum("q").over(later) / F.sum("c").over(later)).alias("q"),
        (F.min("low").over(later) < F.max("high").over(later)).alias("differs"),
    ).where("deaths > 0 and differs")
    m = F.col("m")
    sums = risk.groupBy("cohort", "feature").agg(
        F.sum(F.col("dead_sum") - F.col("deaths") * m).alias("score"),
        F.sum(F.col("deaths") * F.greatest(F.col("q") - m * m, F.lit(0.0))).alias("information"),
    )
    z = F.try_divide(F.col("score"), F.sqrt("information"))
    return sums.select("cohort", "feature", z.alias("z")).withColumn("log_p", chi2_log_sf(F.col("z") * F.col("z"), 1))


def confirmed_effects(features: DataFrame, scores: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Primary findings per feature, adjusted for their number, and whether the external cohort agrees."""
    of = lambda c: scores.where(F.col("cohort") == c).select(
        "feature", F.col("z").alias(f"z_{c}"), F.exp("log_p").alias(f"p_{c}"), F.col("log_p").alias(f"log_p_{c}")
    )
    both = features.join(of(PRIMARY), "feature", "left").join(of(EXTERNAL), "feature", "left")
    tests = both.where(F.col("p_primary").isNotNull()).select(
        "feature",
        F.abs("z_primary").alias("statistic"),
        F.col("p_primary").alias("p_value"),
        (F.col("log_p_primary") / LN10).alias("log10_p"),
    )
    adjusted = adjust_fdr(tests, alpha).select("feature", "p_adj")
    agrees = (
        (F.col("p_adj") <= alpha)
        & (F.col("p_external") <= alpha)
        & (F.signum("z_primary") == F.signum("z_external"))
    )
    return both.join(adjusted, "feature", "left").select(
        "feature", "z_primary", "p_primary", "p_adj", "z_external", "p_external",
        F.coalesce(agrees, F.lit(False)).alias("confirmed"),
    )


def nearest_centroids(cells: DataFrame, centroids: DataFrame) -> DataFrame:
    """Label whose centroid a sample correlates with best: ``sample_id, predicted, correlation, margin``.

    ``cells``: ``sample_id, feature, z``; ``centroids``: ``label, feature, centre``,
    a small table (classes x signature genes).  Spearman's correlation over the
    genes that both have.  Twice the mid-ranks are whole numbers, so equal
    correlations come out equal; a tie goes to the alphabetically first label.
    Samples without a defined correlation are left out.
    """
    pairs = (
        cells.where(F.col("z").isNotNull())
        .join(F.broadcast(centroids.where(F.col("centre").isNotNull())), "feature")
        .repartition("sample_id")
    )

    def rank(column: str) -> Column:
        group = Window.partitionBy("sample_id", "label")
        equal = F.count(F.lit(1)).over(Window.partitionBy("sample_id", "label", column))
        return 2 * F.rank().over(group.orderBy(column)) + equal - 1

    ranked = pairs.select("sample_id", "label", rank("z").cast("long").alias("x"), rank("centre").cast("long").alias("y"))
    total = lambda c: F.sum(c).cast("double")
    n, x, y = total(F.lit(1)), total("x"), total("y")
    spread = lambda c: n * total(F.col(c) * F.col(c)) - total(c) * total(c)
    correlation = F.try_divide(n * total(F.col("x") * F.col("y")) - x * y, F.sqrt(spread("x")) * F.sqrt(spread("y")))
    best = (
        ranked.groupBy("sample_id", "label")
        .agg(correlation.alias("correlation"))
        .where(F.col("correlation").isNotNull())
        .groupBy("sample_id")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("correlation")).alias("minus"), "label"))).alias("order"))
    )
    first, second = F.get("order", F.lit(0)), F.get("order", F.lit(1))
    return best.select(
        "sample_id",
        first["label"].alias("predicted"),
        (-first["minus"]).alias("correlation"),
        (second["minus"] - first["minus"]).alias("margin"),
    )


def shifted_shares(probabilities: DataFrame, trained: list[float], tolerance: float = 1e-6) -> list[float]:
    """Class shares of the samples behind ``probability`` arrays, by expectation-maximisation.

    ``trained`` are the class shares that the model was trained on.  Each step
    is one aggregate over the samples; only the shares reach the driver.
    Without samples, the training shares stay.
    """
    rows = probabilities.select("probability").persist()
    try:
        shares = list(trained)
        while True:
            weights = reweighted(F.col("probability"), trained, shares)
            new = rows.select(weights.alias("w")).agg(*[F.avg(F.get("w", F.lit(k))) for k in range(len(trained))]).first()
            if not len(trained) or new[0] is None:
                return shares
            moved = max(abs(a - b) for a, b in zip(new, shares, strict=True))
            shares = list(new)
            if moved <= tolerance:
                return shares
    finally:
        rows.unpersist()


def reweighted(probability: Column, trained: list[float], shares: list[float]) -> Column:
    """Class probabilities as they would be if classes had ``shares`` instead of the ``trained`` ones."""
    ratio = F.array(*[F.lit(q / p if p else 0.0) for p, q in zip(trained, shares, strict=True)])
    weights = F.zip_with(probability, ratio, lambda p, r: p * r)
    total = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
    return F.transform(weights, lambda w: F.try_divide(w, total))
