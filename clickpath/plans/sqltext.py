"""Fragments for the DuckDB reference SQL that the tests compare the analyses with.

They mirror ``clickpath.functions.ratios``: half-up rounding on integers, so the
reference and the Spark result agree to the last bit.
"""

from __future__ import annotations


def rate_sql(n: str, d: str, places: int = 4) -> str:
    """``round(n / d, places)`` half-up for non-negative integers, NULL for a zero divisor."""
    s = 10**places
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
        f"ELSE ((2 * CAST({n} AS HUGEINT) * {s} + ({d})) // (2 * CAST({d} AS HUGEINT))) / {s}.0 END)"
    )


def money_sql(num: str, den: str, places: int = 6) -> str:
    """``round(num / den, places)`` half-up where ``num`` has cents, NULL for a zero divisor."""
    shift = 10 ** (places - 2)
    s = 10**places
    cents = f"CAST(round(({num}) * 100) AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE ((2 * {cents} * {shift} + ({den})) // (2 * CAST({den} AS HUGEINT))) / {s}.0 END)"
    )
