"""Time windows with explicit open or closed ends.

A date bound means midnight: ``<= 2012-07-28`` admits only the first instant of
that day. Bounds are ``TIMESTAMP_NTZ`` literals so comparisons stay zoneless
and are pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str) -> Column:
    """A zoneless timestamp literal from ``YYYY-MM-DD[ HH:MM:SS]``."""
    return F.lit(dt.datetime.fromisoformat(value))


@dataclass(frozen=True)
class TimeRange:
    """``start`` and ``end`` as ISO strings; ``None`` leaves that side open."""

    start: str | None = None
    end: str | None = None
    start_inclusive: bool = True
    end_inclusive: bool = False

    def contains(self, c: Column | str) -> Column:
        x = F.col(c) if isinstance(c, str) else c
        cond = F.lit(True)
        if self.start is not None:
            lo = ts(self.start)
            cond = cond & (x >= lo if self.start_inclusive else x > lo)
        if self.end is not None:
            hi = ts(self.end)
            cond = cond & (x <= hi if self.end_inclusive else x < hi)
        return cond


def before(end: str) -> TimeRange:
    return TimeRange(end=end)


def between_exclusive(start: str, end: str) -> TimeRange:
    return TimeRange(start, end, start_inclusive=False, end_inclusive=False)


def between_inclusive(start: str, end: str) -> TimeRange:
    return TimeRange(start, end, start_inclusive=True, end_inclusive=True)
