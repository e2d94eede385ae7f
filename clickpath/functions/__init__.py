"""Column expressions shared by the analyses. All run JVM-side inside codegen."""

from clickpath.functions.calendar import (
    day_of,
    hour_of_day,
    hour_start,
    iso_weekday,
    month_of_year,
    month_start,
    seconds_between,
    week_start,
)
from clickpath.functions.channels import canonical_tag, channel_group, is_paid_nonbrand
from clickpath.functions.ratios import money_ratio, rate
from clickpath.functions.windows import TimeRange, ts

__all__ = [
    "TimeRange",
    "canonical_tag",
    "channel_group",
    "day_of",
    "hour_of_day",
    "hour_start",
    "is_paid_nonbrand",
    "iso_weekday",
    "money_ratio",
    "month_of_year",
    "month_start",
    "rate",
    "seconds_between",
    "ts",
    "week_start",
]
