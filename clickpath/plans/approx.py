"""Approximate counts for cheap dashboards at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose registers
merge map-side, so no set of ids is ever shuffled. Groups whose estimate is
small are recounted exactly: small groups have few rows, so the exact pass is
cheap, and it removes the sketch's error where it matters most in relative
terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of, month_start
from clickpath.operators.sequence import distinct_views
from clickpath.sources.tables import read_table, read_web_tables

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"

# Sketch relative standard deviation, and the estimate below which a group is recounted exactly.
RSD = 0.01
EXACT_BELOW = 1000


def _null_safe_semi(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [df[k].eqNullSafe(small[k]) for k in keys]
    return df.join(small, cond, "left_semi")


def approx_distinct(df: DataFrame, keys: Sequence[str], targets: dict[str, str]) -> DataFrame:
    """Per group, an estimate of distinct values for each (output name, column); NULL keys are a group.

    Groups whose estimate is below ``EXACT_BELOW`` get their exact count instead.
    """
    est = df.groupBy(*keys).agg(*[F.approx_count_distinct(col, RSD).alias(name) for name, col in targets.items()])
    small = est.where(reduce(lambda a, b: a | b, [F.col(n) < EXACT_BELOW for n in targets])).select(*keys)
    exact = (
        _null_safe_semi(df, small, keys)
        .groupBy(*keys)
        .agg(*[F.count_distinct(col).alias(f"_x_{name}") for name, col in targets.items()])
    )
    e, x = est.alias("e"), exact.alias("x")
    joined = e.join(x, [F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys], "left")
    return joined.select(
        *[F.col(f"e.{k}").alias(k) for k in keys],
        *[F.coalesce(F.col(f"x._x_{name}"), F.col(f"e.{name}")).alias(name) for name in targets],
    )


def approx_monthly_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors and sessions per calendar month and source."""
    s = read_table(spark, root, "website_sessions").select(
        month_start("created_at").alias("month_start"), "utm_source", "user_id", SID
    )
    return approx_distinct(s, ["month_start", "utm_source"], {"visitors": "user_id", "sessions": SID})


def approx_daily_sessions_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily started and viewing sessions per source and campaign, with exact view counts.

    A session counts as started on the day of its own created_at, and as viewing
    on every day with one of its pageviews.
    """
    t = read_web_tables(spark, root)
    keys = ["day", "utm_source", "utm_campaign"]
    v = distinct_views(t.pageviews).select(PID, SID, day_of("created_at").alias("day"))
    # One row per session and day before the join, so a busy session stays small.
    per_day = v.groupBy(SID, "day").agg(F.count(F.lit(1)).alias("n"))
    viewing = per_day.join(t.sessions.select(SID, "utm_source", "utm_campaign"), SID)
    started = t.sessions.select(day_of("created_at").alias("day"), *keys[1:], F.col(SID).alias("started"))
    rows = started.unionByName(viewing.select(*keys, F.col(SID).alias("viewing"), "n"), allowMissingColumns=True)
    sessions = approx_distinct(rows, keys, {"sessions": "started", "viewing_sessions": "viewing"})
    views = rows.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("views"))
    a, b = sessions.alias("a"), views.alias("b")
    return a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]).select(
        *[F.col(f"a.{k}").alias(k) for k in keys], "sessions", "viewing_sessions", "views"
    )


def approx_top_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most viewed page paths (stored rows, repeats counted) with their view counts.

    Counting is one partially aggregated pass over the views; the top ``k`` is
    taken per partition and merged, so only ``k`` rows per task reach the end.
    """
    p = read_table(spark, root, "website_pageviews")
    counts = p.groupBy(URL).agg(F.count(F.lit(1)).alias("views"))
    top = counts.orderBy(F.desc("views"), F.asc(URL)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("views"), F.asc(URL))).cast("int").alias("rank"), URL, "views")
