"""Calendar grains for zoneless timestamps.

All times in the shop's tables are ``TIMESTAMP_NTZ``. These helpers keep them
zoneless, so results never depend on the session time zone: ``date_trunc``
would return a zoned timestamp, so hours are rebuilt with
``make_timestamp_ntz`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of_year(c: ColumnOrName) -> Column:
    """Month number 1-12; the same month of different years is one value."""
    return F.month(_col(c))


def month_start(c: ColumnOrName) -> Column:
    """First day of the timestamp's calendar month, as a DATE (year kept)."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_of(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the timestamp's date."""
    d = F.to_date(_col(c))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def iso_weekday(c: ColumnOrName) -> Column:
    """Weekday number, 1 = Monday through 7 = Sunday."""
    return ((F.dayofweek(_col(c)) + 5) % 7) + 1


def hour_of_day(c: ColumnOrName) -> Column:
    return F.hour(_col(c))


def hour_start(c: ColumnOrName) -> Column:
    """Timestamp truncated to the hour, still zoneless."""
    x = _col(c)
    return F.make_timestamp_ntz(F.year(x), F.month(x), F.dayofmonth(x), F.hour(x), F.lit(0), F.lit(0))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (negative if end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))
