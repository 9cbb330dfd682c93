"""Proportional-hazards regression on grouped survival data."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import chi2_log_sf_scalar

PENALTY = 0.01
#: Newton steps; the objective is concave, and a handful are enough.
MOST_STEPS = 50


def fit_hazards(rows: DataFrame, covariates: list[str], tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors that maximise Efron's log partial likelihood less a ridge penalty.

    ``rows``: ``duration, event, n`` and the covariates; ``n`` counts equal
    subjects.  Each step sums the subjects per time, runs those sums from the
    last time to the first, and brings a few numbers to the driver.
    """
    size = len(covariates)
    upper = [(j, k) for j in range(size) for k in range(j, size)]

    def objective(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        x = [F.col(c) for c in covariates]
        score = sum((float(v) * c for v, c in zip(b, x)), F.lit(0.0))
        weight = F.col("n") * F.exp(score)
        died = F.col("event") == 1
        terms = {"s": weight} | {f"s{j}": weight * x[j] for j in range(size)} | {f"s{j}_{k}": weight * x[j] * x[k] for j, k in upper}
        total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
        times = rows.groupBy("duration").agg(
            total(F.when(died, F.col("n"))).cast("long").alias("deaths"),
            total(F.when(died, F.col("n") * score)).alias("scores"),
            *[total(F.when(died, F.col("n") * x[j])).alias(f"x{j}") for j in range(size)],
            *[total(v).alias(name) for name, v in terms.items()],
            *[total(F.when(died, v)).alias("d" + name) for name, v in terms.items()],
        )
        later = Window.orderBy(F.desc("duration")).rowsBetween(Window.unboundedPreceding, 0)
        risk = times.select("*", *[F.sum(name).over(later).alias("r" + name) for name in terms]).where("deaths > 0")
        # Of d deaths at one time, the i-th leaves i/d of their weight out of the risk set.
        each = risk.select("*", F.explode(F.sequence(F.lit(0), F.col("deaths") - 1)).alias("i"))
        left = lambda name: F.col("r" + name) - F.col("i") / F.col("deaths") * F.col("d" + name)
        mean = [left(f"s{j}") / left("s") for j in range(size)]
        first = F.col("i") == 0
        found = each.agg(
            total(F.when(first, F.col("scores")).otherwise(0.0) - F.log(left("s"))),
            *[total(F.when(first, F.col(f"x{j}")).otherwise(0.0) - mean[j]) for j in range(size)],
            *[total(left(f"s{j}_{k}") / left("s") - mean[j] * mean[k]) for j, k in upper],
        ).first()
        information = np.zeros((size, size))
        for (j, k), value in zip(upper, found[1 + size :]):
            information[j, k] = information[k, j] = value
        return (
            found[0] - PENALTY * float(b @ b),
            np.array(found[1 : 1 + size]) - 2 * PENALTY * b,
            information + 2 * PENALTY * np.eye(size),
        )

    b = np.zeros(size)
    value, gradient, information = objective(b)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(information, gradient)
        if gradient @ step < tolerance:  # twice what the step can still gain
            b = b + step
            break
        new = objective(b + step)
        while new[0] < value - tolerance * (1 + abs(value)):
            step = step / 2
            new = objective(b + step)
        b, (value, gradient, information) = b + step, new
    return b, np.sqrt(np.diag(np.linalg.inv(information)))


def adjusted_label_effects(subjects: DataFrame, baseline: str) -> DataFrame:
    """Effect of age and of each label but ``baseline`` on survival, each adjusted for the others.

    ``subjects``: ``label, duration, event, age``; rows that lack time, event or
    age take no part.  Returns ``term, n, deaths, coefficient, std_error, p_value``.
    """
    complete = subjects.select("label", "event", *[F.col(c).cast("double").alias(c) for c in ("duration", "age")])
    grouped = (
        complete.dropna(subset=["duration", "event", "age"])
        .groupBy("label", "duration", "event", "age")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    counts = (
        grouped.groupBy("label")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.when(F.col("event") == 1, F.col("n")).otherwise(0)).alias("deaths"),
            F.sum(F.col("n") * F.col("age")).alias("age"),
        )
        .orderBy("label")
        .collect()
    )
    n = sum(r.n for r in counts)
    terms = {"age": (n, sum(r.deaths for r in counts))}
    terms |= {r.label: (r.n, r.deaths) for r in counts if r.label not in (None, baseline)}
    centre = sum(r.age for r in counts) / n if n else 0.0
    has = lambda label: F.coalesce(F.col("label") == label, F.lit(False)).cast("double")
    columns = {f"x_{i}": has(term) if i else F.col("age") - centre for i, term in enumerate(terms)}
    coefficients, errors = fit_hazards(grouped.withColumns(columns), [f"x_{i}" for i in range(len(terms))])
    grouped.unpersist()
    rows = [
        (term, *counted, float(b), float(e), math.exp(chi2_log_sf_scalar(float(b / e) ** 2, 1)))
        for (term, counted), b, e in zip(terms.items(), coefficients, errors)
    ]
    return subjects.sparkSession.createDataFrame(
        rows, "term string, n long, deaths long, coefficient double, std_error double, p_value double"
    )
