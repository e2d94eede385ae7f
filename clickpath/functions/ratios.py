"""Exact half-up rounding of ratios.

Rates are computed on integers rather than by rounding a floating quotient:
``round(n / d, p)`` half-up equals ``(2 * n * 10^p + d) div (2 * d) / 10^p`` for
``n >= 0``. ``div`` on ``DECIMAL(38,0)`` is exact, so no double rounding can
push a value across a half-way point, and the final division by ``10^p`` in
double precision is correctly rounded. A zero or NULL divisor gives NULL.

These are used after aggregation, on named columns, so they take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scaled_half_up(n: str, d: str, places: int, num_scale: int) -> str:
    """SQL for the integer ``round(n / d * 10^places)`` half away from zero."""
    shift = 10 ** (places - num_scale)
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"ELSE (CASE WHEN {n} < 0 THEN -1 ELSE 1 END) "
        f"* ((2 * abs({n}) * {shift} + {d}) div (2 * {d})) END"
    )


def _integers(num: str, den: str, num_scale: int) -> tuple[str, str]:
    n = f"CAST(`{num}` * {10 ** num_scale} AS DECIMAL(38,0))"
    d = f"CAST(`{den}` AS DECIMAL(38,0))"
    return n, d


def rate(num: str, den: str, places: int = 4) -> Column:
    """``num / den`` of two integer columns, rounded half-up to ``places`` decimals, as DOUBLE."""
    n, d = _integers(num, den, 0)
    return F.expr(f"({_scaled_half_up(n, d, places, 0)}) / {10 ** places}D")


def money_ratio(num: str, den: str, places: int = 6, as_decimal: bool = False) -> Column:
    """A money column (two decimals) over an integer column, rounded half-up.

    Returns DOUBLE, or ``DECIMAL(22, places)`` with ``as_decimal``.
    """
    if places < 2:
        raise ValueError("money ratios keep at least cents")
    n, d = _integers(num, den, 2)
    q = _scaled_half_up(n, d, places, 2)
    if as_decimal:
        return F.expr(f"CAST(CAST(({q}) AS DECIMAL(38,0)) / {10 ** places} AS DECIMAL(22,{places}))")
    return F.expr(f"({q}) / {10 ** places}D")
