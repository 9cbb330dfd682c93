"""Standardisation with mean and population deviation.

Moments are learnt per panel feature on training rows (a partial aggregate
per position) and kept as one small table; applying them is an element-wise
array expression, so scoring never shuffles.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclasses.dataclass
class Scaling:
    """Per-feature mean and population deviation, in panel order."""

    features: list[str]
    mean: list[float | None]
    std: list[float | None]

    @classmethod
    def fit(cls, design: DataFrame, features: list[str], values: str = "values") -> "Scaling":
        """Learn moments from the ``values`` arrays of ``design`` (non-null values only)."""
        if not features:
            return cls([], [], [])
        cells = design.select(F.posexplode(values).alias("pos", "v"))
        rows = cells.groupBy("pos").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std")).collect()
        by_pos = {r.pos: r for r in rows}
        mean = [by_pos[i].mean if i in by_pos else None for i in range(len(features))]
        std = [by_pos[i].std if i in by_pos else None for i in range(len(features))]
        return cls(list(features), mean, std)

    def z(self, values: F.Column | str = "values") -> F.Column:
        """z = (v - mean) / std; 0 where std is 0; null cells (or unknown moments) stay null."""
        col = F.col(values) if isinstance(values, str) else values
        if not self.features:
            return F.array().cast("array<double>")
        means = F.array(*[F.lit(m).cast("double") for m in self.mean])
        stds = F.array(*[F.lit(s).cast("double") for s in self.std])

        def one(x, i):
            m = F.element_at(means, i + 1)
            s = F.element_at(stds, i + 1)
            return F.when(x.isNull() | m.isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise((x - m) / s)

        return F.transform(col, one)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.mean, self.std))],
            "feature string, rank int, mean double, std double",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaling":
        rows = sorted(df.collect(), key=lambda r: r["rank"])
        return cls([r.feature for r in rows], [r.mean for r in rows], [r.std for r in rows])


def moments(cells: DataFrame, key: str = "feature") -> DataFrame:
    """Mean and population deviation per feature."""
    return cells.groupBy(key).agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"))


def zscore_long(cells: DataFrame, by: DataFrame | None = None, key: str = "feature") -> DataFrame:
    """Standardise long cells per feature with that table's own moments.

    z is null for a null value and 0 where the deviation is 0.  ``by`` holds
    the output of :func:`moments`, if it is already written.
    """
    z = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(F.col("_std") == 0, F.lit(0.0)).otherwise(
        (F.col("value") - F.col("_mean")) / F.col("_std")
    )
    return cells.join(moments(cells, key) if by is None else by, key, "inner").withColumn("z", z).drop("_mean", "_std")
