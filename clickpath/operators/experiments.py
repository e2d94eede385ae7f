"""Building blocks for page A/B test readouts.

Boundaries found from the data (the first variant view, the last control
session) are one-row DataFrames used as scalar subqueries, so a readout is one
lazy plan and no number is copied by hand between steps.

Pageview ids stand in for time: the test starts at the first variant view id,
and the rollout point is the highest session id that still saw the control page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.ratios import money_ratio
from clickpath.functions.windows import TimeRange
from clickpath.operators.conversion import orders_by_session

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"
#: Rows that one count is unfolded to at a time.
UNFOLDED = 10_000


def first_view_id(pageviews: DataFrame, url: str, name: str = "start_pageview_id") -> DataFrame:
    """One row: the lowest pageview id with exactly ``url`` (NULL if never viewed)."""
    return pageviews.where(F.col(URL) == url).agg(F.min(PID).alias(name))


def test_cohort(
    sessions: DataFrame,
    pageviews: DataFrame,
    population: Column,
    start: DataFrame,
    window: TimeRange,
) -> DataFrame:
    """Sessions of ``population`` with a pageview of id >= ``start`` inside ``window``.

    One row per session with its lowest such id, ``first_pageview_id``. Empty when
    ``start`` is NULL. Views of sessions absent from ``sessions`` never qualify.
    """
    eligible = sessions.where(population).select(SID)
    return (
        pageviews.where(window.contains("created_at") & (F.col(PID) >= start.scalar()))
        .groupBy(SID)
        .agg(F.min(PID).alias("first_pageview_id"))
        .join(eligible, SID, "left_semi")
    )


def arm_views(cohort: DataFrame, pageviews: DataFrame, urls: Sequence[str]) -> DataFrame:
    """One row per stored view of an arm page by a cohort session, at any time.

    A session that saw both pages appears under both, and repeated views repeat.
    Views are counted per session and page before the join and unfolded after it,
    ``UNFOLDED`` at a time, so a busy session meets the cohort as one row.
    """
    counted = pageviews.where(F.col(URL).isin(list(urls))).groupBy(SID, URL).agg(F.count(F.lit(1)).alias("n"))
    kept = counted.join(cohort.select(SID), SID, "left_semi")
    parts = kept.withColumn("part", F.explode(F.expr(f"sequence(0L, (n - 1) div {UNFOLDED})")))
    return parts.select(SID, URL, F.explode(F.expr(f"sequence(1L, least({UNFOLDED}, n - part * {UNFOLDED}))"))).select(SID, URL)


def arm_first_view(cohort: DataFrame, pageviews: DataFrame, urls: Sequence[str]) -> DataFrame:
    """Each cohort session under the page of its first qualifying view, if that is an arm page."""
    first = cohort.select(SID, F.col("first_pageview_id").alias(PID))
    views = pageviews.where(F.col(URL).isin(list(urls))).select(PID, URL).distinct()
    return first.join(views, PID, "inner").select(SID, URL)


def arm_sessions(cohort: DataFrame, pageviews: DataFrame, urls: Sequence[str]) -> DataFrame:
    """Distinct (session, arm page) pairs of cohort sessions; views are reduced to pairs before the join."""
    seen = pageviews.where(F.col(URL).isin(list(urls))).select(SID, URL).distinct()
    return seen.join(cohort.select(SID), SID, "left_semi")


def exclusive_arms(
    cohort: DataFrame, pageviews: DataFrame, control_url: str, variant_url: str
) -> DataFrame:
    """Cohort sessions that viewed exactly one of the two pages: ``arm`` is 'control' or 'variant'."""
    seen = (
        pageviews.where(F.col(URL).isin(control_url, variant_url))
        .groupBy(SID)
        .agg(
            F.max(F.when(F.col(URL) == control_url, 1).otherwise(0)).alias("saw_control"),
            F.max(F.when(F.col(URL) == variant_url, 1).otherwise(0)).alias("saw_variant"),
        )
        .join(cohort.select(SID), SID, "left_semi")
    )
    return seen.where(F.col("saw_control") != F.col("saw_variant")).select(
        SID, F.when(F.col("saw_control") == 1, "control").otherwise("variant").alias("arm")
    )


def last_session_with_view(
    sessions: DataFrame,
    pageviews: DataFrame,
    population: Column,
    url: str,
    name: str = "last_control_session_id",
) -> DataFrame:
    """One row: the highest id of a ``population`` session that viewed ``url`` (NULL if none)."""
    viewers = pageviews.where(F.col(URL) == url).select(SID).distinct()
    return sessions.where(population).select(SID).join(viewers, SID, "left_semi").agg(F.max(SID).alias(name))


def sessions_after(sessions: DataFrame, population: Column, boundary: DataFrame, name: str = "sessions") -> DataFrame:
    """One row: ``population`` sessions with an id strictly above ``boundary`` (0 when it is NULL)."""
    return sessions.where(population & (F.col(SID) > boundary.scalar())).agg(F.count(F.lit(1)).alias(name))


def pair_revenue(views: DataFrame, orders: DataFrame, group: Sequence[str] = (URL,)) -> DataFrame:
    """Revenue per joined (view, order) row, per group of views.

    Each stored view pairs with every order of its session, or with none. A
    session with ``v`` views and ``n`` orders adds ``v * max(n, 1)`` pairs and ``v``
    times its priced revenue. Views are counted per session before the join, so
    the pairs are never materialised.

    Returns per group: ``sessions`` (distinct), ``pair_revenue`` (NULL when no
    price), ``pairs``.
    """
    per_view = views.groupBy(*group, SID).agg(F.count(F.lit(1)).alias("v"))
    per_order = orders_by_session(orders)
    joined = per_view.join(per_order, SID, "left")
    return joined.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("v") * F.col("revenue")).alias("pair_revenue"),
        F.sum(F.col("v") * F.greatest(F.coalesce(F.col("n_orders"), F.lit(0)), F.lit(1))).alias("pairs"),
    )


def pair_revenue_per_session(pairs: DataFrame, places: int = 6) -> Column:
    return money_ratio("pair_revenue", "pairs", places)
