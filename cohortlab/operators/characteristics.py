"""Description of a cohort by group: a study's first table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import chi2_log_sf
from .cohort import column_medians, is_missing
from .selection import kruskal_wallis

MEDIAN = "median"


def describe_groups(subjects: DataFrame, numeric: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Medians of the numeric and shares of the text columns per label, with a test of difference.

    ``subjects`` has one row per subject, with a ``label`` out of a few.  Returns
    one row per variable, level and label, also where no subject has the level:
    ``n``, ``missing``, ``value`` (median or share) and ``p_value``.  A numeric
    variable is tested by Kruskal-Wallis, a text by Pearson's chi-square test.
    """
    totals = {r.label: r["count"] for r in subjects.groupBy("label").count().collect()}
    columns = "variable string, level string, label string, n long, missing long, value double, p_value double"
    if not totals:
        return subjects.sparkSession.createDataFrame([], columns)
    sizes = subjects.sparkSession.createDataFrame(sorted(totals.items()), "label string, size long")
    return _medians(subjects, numeric, sizes).unionByName(_shares(subjects, texts, sizes))


def _medians(subjects: DataFrame, columns: Sequence[str], sizes: DataFrame) -> DataFrame:
    labels = [r.label for r in sizes.collect()]
    slots = {f"{i}_{k}": (c, label) for i, c in enumerate(columns) for k, label in enumerate(labels)}
    medians = column_medians(subjects.select(*[F.when(F.col("label") == x, F.col(c)).alias(s) for s, (c, x) in slots.items()]), list(slots))
    found = sizes.sparkSession.createDataFrame(
        [(*slots[s], None if m is None else float(m)) for s, m in medians.items()], "variable string, label string, value double"
    )
    cells = subjects.select(
        "label",
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.when(~is_missing(subjects, c), F.col(c).cast("double")).alias("value")) for c in columns])),
    ).where(F.col("value").isNotNull())
    counted = cells.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n"))
    groups = counted.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("groups"))
    # Labels without values take no part, so the degrees of freedom differ between variables.
    tests = kruskal_wallis(cells, None, len(labels)).join(groups, "feature").select(
        F.col("feature").alias("variable"),
        F.when(F.col("groups") > 1, F.exp(chi2_log_sf(F.col("statistic"), F.greatest(F.col("groups") - 1, F.lit(1))))).alias("p_value"),
    )
    n = F.coalesce("n", F.lit(0).cast("long"))
    return (
        found.join(sizes, "label")
        .join(counted.withColumnRenamed("feature", "variable"), ["variable", "label"], "left")
        .join(tests, "variable", "left")
        .select("variable", F.lit(MEDIAN).alias("level"), "label", n.alias("n"), (F.col("size") - n).alias("missing"), "value", "p_value")
    )


def _shares(subjects: DataFrame, columns: Sequence[str], sizes: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("level")) for c in columns])
    counted = subjects.select("label", F.inline(pairs)).where(F.col("level").isNotNull()).groupBy("variable", "level", "label").agg(
        F.count(F.lit(1)).alias("n")
    )
    labels = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r["size"]).alias("size")) for r in sizes.collect()])
    cells = (
        counted.select("variable", "level").distinct()
        .select("variable", "level", F.inline(labels))
        .join(counted, ["variable", "level", "label"], "left")
        .fillna(0, "n")
    )
    of = lambda *keys: F.sum("n").over(Window.partitionBy("variable", *keys))
    table = cells.select("*", of("label").alias("present"), of("level").alias("held"), of().alias("total"))
    # Sum of observed^2 / expected is n^2 total / (row x column); labels without values add nothing.
    part = F.try_divide(F.col("n") * F.col("n"), F.col("present").cast("double") * F.col("held"))
    tests = table.groupBy("variable").agg(
        (F.max("total") * (F.sum(part) - 1)).alias("statistic"),
        F.count_distinct("level").cast("int").alias("levels"),
        F.count_distinct(F.when(F.col("present") > 0, F.col("label"))).cast("int").alias("labels"),
    )
    freedom = (F.col("levels") - 1) * (F.col("labels") - 1)
    p_value = F.when(freedom > 0, F.exp(chi2_log_sf(F.col("statistic"), F.greatest(freedom, F.lit(1)))))
    return table.join(tests.select("variable", p_value.alias("p_value")), "variable").select(
        "variable", "level", "label", "n", (F.col("size") - F.col("present")).alias("missing"),
        F.try_divide("n", "present").alias("value"), "p_value",
    )
