"""Distribution tails for test readouts, as vectorised pandas UDFs.

Spark SQL has no normal, Student-t or chi-square distribution function. The
counts and moments behind a test are aggregated in Spark; only the final tail
probability of a handful of statistics is computed here, row by row inside an
Arrow batch. The math is the textbook one: the normal tail via ``erfc``, the
Student-t tail via the regularised incomplete beta function (evaluated by its
continued fraction), the chi-square tail with one degree of freedom via
``erfc``.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


# Ship these functions to executors by value, so Python workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def normal_two_sided(z: float | None) -> float | None:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def student_t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` (not necessarily whole) degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def chi_square_1_upper(x: float | None) -> float | None:
    """P(X >= x) for a chi-square variable with one degree of freedom."""
    if x is None or math.isnan(x):
        return None
    return math.erfc(math.sqrt(max(x, 0.0) / 2.0))


def _map(f, *cols: pd.Series) -> pd.Series:
    out = []
    for vals in zip(*cols):
        clean = [None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in vals]
        out.append(None if any(v is None for v in clean) else f(*clean))
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _normal_p(z: pd.Series) -> pd.Series:
    return _map(normal_two_sided, z)


@pandas_udf(DoubleType())
def _student_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map(student_t_two_sided, t, df)


@pandas_udf(DoubleType())
def _chi2_p(x: pd.Series) -> pd.Series:
    return _map(chi_square_1_upper, x)


def normal_p_value(z: Column) -> Column:
    """Two-sided standard normal tail of a z statistic column."""
    return _normal_p(z)


def student_t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student-t tail of a t statistic column."""
    return _student_p(t, df)


def chi_square_p_value(x: Column) -> Column:
    """Upper chi-square tail (one degree of freedom) of a statistic column."""
    return _chi2_p(x)


def beta_win_probability(a_c: float, b_c: float, a_v: float, b_v: float, points: int = 4001) -> float:
    """P(V > C) for independent C ~ Beta(a_c, b_c) and V ~ Beta(a_v, b_v).

    Integrates the density of C against the upper tail of V with Simpson's rule
    over the range holding C's mass (12 standard deviations each side).
    """
    mean = a_c / (a_c + b_c)
    sd = math.sqrt(a_c * b_c / ((a_c + b_c) ** 2 * (a_c + b_c + 1.0)))
    lo, hi = max(0.0, mean - 12.0 * sd), min(1.0, mean + 12.0 * sd)
    n = points if points % 2 == 1 else points + 1
    h = (hi - lo) / (n - 1)
    ln_norm = math.lgamma(a_c + b_c) - math.lgamma(a_c) - math.lgamma(b_c)
    total = 0.0
    for i in range(n):
        x = lo + i * h
        if x <= 0.0 or x >= 1.0:
            dens = 0.0
        else:
            dens = math.exp(ln_norm + (a_c - 1.0) * math.log(x) + (b_c - 1.0) * math.log1p(-x))
        w = 1.0 if i in (0, n - 1) else (4.0 if i % 2 == 1 else 2.0)
        total += w * dens * (1.0 - regularized_beta(a_v, b_v, x))
    return total * h / 3.0


@pandas_udf(DoubleType())
def _beta_win(a_c: pd.Series, b_c: pd.Series, a_v: pd.Series, b_v: pd.Series) -> pd.Series:
    return _map(beta_win_probability, a_c, b_c, a_v, b_v)


def beta_win_probability_col(a_c: Column, b_c: Column, a_v: Column, b_v: Column) -> Column:
    """Column form of ``beta_win_probability``."""
    return _beta_win(a_c, b_c, a_v, b_v)
