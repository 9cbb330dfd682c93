"""Chi-square upper tail as a native column expression.

Spark SQL has neither ``erf`` nor a gamma function, and p-values of strong
features reach 1e-98 and below, so the tail is computed in log space:

* even df = 2m:  Q = e^-h * sum_{j<m} h^j / j!
* odd df = 2m+1: Q = erfc(sqrt h) + e^-h * sum_{j=1..m} h^(j-1/2) / Gamma(j+1/2)

with h = x / 2.  ``erfc`` comes from its Taylor series for small arguments and
from its continued fraction for large ones, both written with ``aggregate``
over a ``sequence`` so that everything stays inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LN10 = math.log(10.0)
_HALF_LN_PI = 0.5 * math.log(math.pi)
_SERIES_TERMS = 90
_FRACTION_TERMS = 120
_SWITCH = 2.5


def _lit_col(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.col(v) if isinstance(v, str) else F.lit(v)


def _log_erfcx(y: Column) -> Column:
    """log(e^(y^2) * erfc(y)) for y >= 0."""
    # Taylor series of erf: 2/sqrt(pi) * sum (-1)^n y^(2n+1) / (n! (2n+1)).
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SERIES_TERMS)),
        F.struct(y.alias("t"), y.alias("s")),
        lambda acc, n: F.struct(
            (-acc["t"] * y * y / n).alias("t"),
            (acc["s"] + (-acc["t"] * y * y / n) / (2 * n + 1)).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    erfc_small = F.lit(1.0) - F.lit(2.0 / math.sqrt(math.pi)) * series
    log_small = F.log(erfc_small) + y * y
    # Continued fraction: erfc(y) = e^(-y^2)/sqrt(pi) / (y + (1/2)/(y + 1/(y + (3/2)/(y + ...)))).
    frac = F.aggregate(
        F.sequence(F.lit(_FRACTION_TERMS), F.lit(1), F.lit(-1)),
        y,
        lambda acc, n: y + (n / 2.0) / acc,
    )
    log_large = -F.log(frac) - F.lit(_HALF_LN_PI)
    return F.when(y < _SWITCH, log_small).otherwise(log_large)


def _log_sum_exp(start: Column, seq: Column, increment, exponent) -> Column:
    """log(e^start + sum_j e^(exponent(j) - g_j)), g_j = sum_{i<=j} increment(i).

    A running maximum keeps huge or tiny terms from overflowing; the running
    sum g carries factorial-like denominators from one term to the next.
    """

    def step(acc: Column, j: Column) -> Column:
        g = acc["g"] + increment(j)
        t = exponent(j) - g
        m = F.greatest(acc["m"], t)
        s = acc["s"] * F.exp(acc["m"] - m) + F.exp(t - m)
        return F.struct(m.alias("m"), s.alias("s"), g.alias("g"))

    return F.aggregate(
        seq,
        F.struct(start.alias("m"), F.lit(1.0).alias("s"), F.lit(0.0).alias("g")),
        step,
        lambda acc: acc["m"] + F.log(acc["s"]),
    )


def chi2_log_sf(x: Column | str | float, df: Column | str | int) -> Column:
    """Natural log of the chi-square upper tail Q(x, df); 0 for x <= 0."""
    x = _lit_col(x).cast("double")
    df = _lit_col(df).cast("int")
    h = x / 2.0
    ln_h = F.log(h)
    empty = F.array().cast("array<int>")
    m_even = (df / 2).cast("int")
    m_odd = ((df - 1) / 2).cast("int")
    # even: terms h^j / j! for j = 0 .. m-1 (the j = 0 term is the start, 1).
    even_seq = F.when(m_even > 1, F.sequence(F.lit(1), m_even - 1)).otherwise(empty)
    even_log = _log_sum_exp(F.lit(0.0), even_seq, lambda j: F.log(j.cast("double")), lambda j: j * ln_h)
    # odd: erfcx(sqrt h) plus terms h^(j-1/2) / Gamma(j+1/2) for j = 1 .. m.
    odd_seq = F.when(m_odd >= 1, F.sequence(F.lit(1), m_odd)).otherwise(empty)
    odd_log = _log_sum_exp(
        _log_erfcx(F.sqrt(h)),
        odd_seq,
        lambda j: F.log(j - 0.5),
        lambda j: (j - 0.5) * ln_h - F.lit(_HALF_LN_PI),
    )
    body = -h + F.when(df % 2 == 0, even_log).otherwise(odd_log)
    return (
        F.when(x.isNull() | df.isNull() | (df < 1), F.lit(None).cast("double"))
        .when(x <= 0, F.lit(0.0))
        .otherwise(F.least(body, F.lit(0.0)))
    )


def chi2_sf(x: Column | str | float, df: Column | str | int) -> Column:
    """Chi-square upper tail Q(x, df); underflows to 0 for huge x."""
    return F.exp(chi2_log_sf(x, df))


def chi2_log10_sf(x: Column | str | float, df: Column | str | int) -> Column:
    """Base-10 log of the chi-square upper tail."""
    return chi2_log_sf(x, df) / LN10


def chi2_log_sf_scalar(x: float, df: int) -> float:
    """Same tail on the driver, for results of a handful of numbers."""
    if x is None or df is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 0.0
    h = x / 2.0
    if df % 2 == 0:
        terms = [0.0]
        g = 0.0
        for j in range(1, df // 2):
            g += math.log(j)
            terms.append(j * math.log(h) - g)
    else:
        y = math.sqrt(h)
        terms = [math.log(math.erfc(y)) + h if y < 20 else -math.log(y) - _HALF_LN_PI]
        g = _HALF_LN_PI
        for j in range(1, (df - 1) // 2 + 1):
            g += math.log(j - 0.5)
            terms.append((j - 0.5) * math.log(h) - g)
    m = max(terms)
    return min(0.0, -h + m + math.log(sum(math.exp(t - m) for t in terms)))
