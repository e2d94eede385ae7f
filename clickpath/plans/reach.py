"""Visitors reached in any range of dates, answered from stored daily summaries.

Distinct visitors don't add up over days: who comes on Monday and on Tuesday is
one visitor. So each day and channel keeps a theta sketch of its visitors, and
a range is the union of its days' sketches. A sketch of up to ``2 ** LOG_SIZE``
visitors is exact. Beyond that its error is about 0.8%, whatever the range.

``rolling_reach`` answers the ranges that end on each date. It doubles the
length of the sketches' ranges (1, 2, 4, ... days); any length is then the union
of two of these that may overlap. A sketch is so copied a few times instead of
once for each day of the range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of
from clickpath.functions.channels import channel_group
from clickpath.sources.tables import read_table
from clickpath.sources.workspace import new_run_dir

LOG_SIZE = 14
ALL = "all"


def union(column: str = "visitors") -> F.Column:
    return F.theta_union_agg(column, LOG_SIZE).alias(column)


def add_visitor_summaries(sessions: DataFrame, path: str) -> DataFrame:
    """Append one summary per day and channel of these sessions to the table at ``path`` and return the table.

    Sessions may be added in any portions, late ones too, and more than once:
    a visitor who is in several summaries of a day counts once.
    """
    daily = sessions.groupBy(day_of("created_at").alias("day"), channel_group().alias("channel")).agg(
        F.theta_sketch_agg("user_id", LOG_SIZE).alias("visitors")
    )
    daily.write.mode("append").parquet(path)
    return read_visitor_summaries(sessions.sparkSession, path)


def read_visitor_summaries(spark: SparkSession, path: str) -> DataFrame:
    """(day, channel, visitors) as stored, and the channel ``all`` for each day."""
    stored = spark.read.parquet(path)
    both = F.explode(F.array("channel", F.lit(ALL)))
    return stored.select("day", both.alias("channel"), "visitors").groupBy("day", "channel").agg(union())


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated visitors per channel from ``first`` to ``last``, both included."""
    found = summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("channel").agg(union())
    return found.select("channel", F.theta_sketch_estimate("visitors").cast("long").alias("visitors"))


def _stretched(ranges: DataFrame, days: int) -> DataFrame:
    """Ranges that end on a date, each united with the one that ends so many days earlier."""
    if days == 0:
        return ranges
    ends = F.explode(F.array("day", F.date_add("day", days)))
    return ranges.select(ends.alias("day"), "channel", "visitors").groupBy("day", "channel").agg(union())


def rolling_reach(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """day, days, channel and visitors for the ranges of each length that end on each date up to the last one stored.

    A range without visitors of a channel has no row for it.
    """
    last = summaries.agg(F.max("day")).first()[0]
    ranges, width, answers = summaries, 1, []
    for days in sorted(set(lengths)):
        while 2 * width <= days:
            ranges, width = _stretched(ranges, width), 2 * width
        estimate = F.round(F.theta_sketch_estimate("visitors")).cast("long")
        answers.append(_stretched(ranges, days - width).select("day", F.lit(days).alias("days"), "channel", estimate.alias("visitors")))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionAll(more)
    return found.where(F.col("day") <= F.lit(last))


def visitor_reach_any_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Visitors per channel in the 1, 7 and 28 days up to each date, from summaries written to ``path``."""
    path = path or new_run_dir(spark, "visitor-summaries")
    return rolling_reach(add_visitor_summaries(read_table(spark, root, "website_sessions"), path))
