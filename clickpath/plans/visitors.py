"""Visitor-level views: summaries, time to first order, retention and first-touch attribution.

A visitor is a ``user_id`` of the session table. Per-visitor reductions are
aggregates (``min`` over structs, counts), which Spark combines map-side, so a
visitor with a huge number of sessions (a bot cookie) is reduced before the
shuffle instead of being gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.calendar import month_start, seconds_between
from clickpath.functions.channels import channel_group
from clickpath.functions.ratios import rate
from clickpath.operators.conversion import orders_by_session
from clickpath.operators.sequence import with_successor
from clickpath.plans.sqltext import rate_sql
from clickpath.plans.traffic import CHANNEL_SQL
from clickpath.sources.tables import read_web_tables

SID = "website_session_id"
UID = "user_id"
MONEY = "decimal(22,2)"
DAY_SECONDS = 86400


def _whole_days(start: str, end: str) -> F.Column:
    return F.floor(seconds_between(start, end) / DAY_SECONDS).cast("long")


def user_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: sessions, first and last visit, orders, revenue and days until the second visit."""
    t = read_web_tables(spark, root)
    s = t.sessions.select(SID, UID, "created_at")
    followed = with_successor(s, key=UID, ts="created_at", id_col=SID, value=SID)
    first = followed.groupBy(UID).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("created_at").alias("first_visit"),
        F.max("created_at").alias("last_visit"),
        F.min(F.struct("created_at", SID, "next_at")).getField("next_at").alias("second_visit"),
    )
    orders = (
        orders_by_session(t.orders)
        .join(s.select(SID, UID), SID)
        .groupBy(UID)
        .agg(F.sum("n_orders").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )
    return (
        first.join(orders, UID, "left")
        .select(
            UID,
            "sessions",
            "first_visit",
            "last_visit",
            F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
            F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
            F.floor(seconds_between("first_visit", "second_visit") / DAY_SECONDS).cast("long").alias(
                "days_to_second_visit"
            ),
        )
    )


USER_VISIT_SUMMARY_SQL = """
WITH r AS (SELECT user_id, created_at, row_number() OVER (PARTITION BY user_id ORDER BY created_at) AS rn
           FROM website_sessions),
  s AS (SELECT user_id, count(*) AS sessions, min(created_at) AS first_visit, max(created_at) AS last_visit,
               max(CASE WHEN rn = 2 THEN created_at END) AS second_visit FROM r GROUP BY 1),
  o AS (SELECT ws.user_id, count(DISTINCT o.order_id) AS orders, sum(o.price_usd) AS revenue
        FROM web_orders o JOIN website_sessions ws USING (website_session_id) GROUP BY 1)
SELECT s.user_id, CAST(s.sessions AS BIGINT) AS sessions, s.first_visit, s.last_visit,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(coalesce(o.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(floor((epoch_us(s.second_visit) - epoch_us(s.first_visit)) / 1000000 / 86400) AS BIGINT)
         AS days_to_second_visit
FROM s LEFT JOIN o USING (user_id)
"""


def days_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of whole days from a visitor's first session to their first order."""
    t = read_web_tables(spark, root)
    s = t.sessions.select(SID, UID, "created_at")
    first_visit = s.groupBy(UID).agg(F.min("created_at").alias("first_visit"))
    first_order = (
        t.orders.select(SID, F.col("created_at").alias("ordered_at"))
        .join(s.select(SID, UID), SID)
        .groupBy(UID)
        .agg(F.min("ordered_at").alias("first_order"))
    )
    days = first_visit.join(first_order, UID).select(
        F.greatest(_whole_days("first_visit", "first_order"), F.lit(0).cast("long")).alias("days")
    )
    per = days.groupBy("days").agg(F.count(F.lit(1)).alias("buyers"))
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per.withColumn("_cum", F.sum("buyers").over(upto))
        .withColumn("_all", F.sum("buyers").over(Window.partitionBy()))
        .withColumn("cumulative_share", rate("_cum", "_all", 6))
        .drop("_cum", "_all")
    )


DAYS_TO_FIRST_ORDER_SQL = f"""
WITH fv AS (SELECT user_id, min(created_at) AS first_visit FROM website_sessions GROUP BY 1),
  fo AS (SELECT s.user_id, min(o.created_at) AS first_order FROM web_orders o JOIN website_sessions s USING (website_session_id)
         GROUP BY 1),
  d AS (SELECT greatest(CAST(floor((epoch_us(first_order) - epoch_us(first_visit)) / 1000000 / 86400) AS BIGINT), 0) AS days
        FROM fv JOIN fo USING (user_id)),
  per AS (SELECT days, count(*) AS buyers FROM d GROUP BY 1),
  c AS (SELECT days, buyers, sum(buyers) OVER (ORDER BY days) AS cum, sum(buyers) OVER () AS total FROM per)
SELECT days, CAST(buyers AS BIGINT) AS buyers, {rate_sql('cum', 'total', 6)} AS cumulative_share FROM c
"""


def monthly_visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-visit month's visitors active in each later month."""
    t = read_web_tables(spark, root)
    active = t.sessions.select(UID, month_start("created_at").alias("month")).distinct()
    cohort = active.groupBy(UID).agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    months_after = (F.year("month") * 12 + F.month("month") - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int")
    return (
        active.join(cohort, UID)
        .groupBy("cohort_month", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_month")
        .withColumn("retention", rate("active_users", "cohort_users", 6))
        .select("cohort_month", "months_after", "cohort_users", "active_users", "retention")
    )


MONTHLY_VISITOR_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM website_sessions),
  c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY 1),
  z AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
  g AS (SELECT c.cohort_month,
               CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
                 AS months_after,
               count(*) AS active_users
        FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_after, CAST(z.cohort_users AS BIGINT) AS cohort_users,
       CAST(g.active_users AS BIGINT) AS active_users, {rate_sql('g.active_users', 'z.cohort_users', 6)} AS retention
FROM g JOIN z USING (cohort_month)
"""


def first_touch_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by the channel of the visitor's first session and of the ordering session."""
    t = read_web_tables(spark, root)
    s = t.sessions.select(SID, UID, "created_at", channel_group().alias("channel"))
    first = s.groupBy(UID).agg(F.min(F.struct("created_at", SID, "channel")).alias("f")).select(
        UID, F.col("f.channel").alias("first_touch_channel")
    )
    orders = t.orders.select("order_id", SID, "price_usd").join(
        s.select(SID, UID, F.col("channel").alias("last_touch_channel")), SID
    )
    return (
        orders.join(first, UID)
        .groupBy("first_touch_channel", "last_touch_channel")
        .agg(F.count("order_id").alias("orders"), F.coalesce(F.sum("price_usd"), F.lit(0)).cast(MONEY).alias("revenue"))
    )


FIRST_TOUCH_ORDER_ATTRIBUTION_SQL = f"""
WITH s AS (SELECT s.*, {CHANNEL_SQL} AS channel FROM website_sessions s),
  f AS (SELECT user_id, arg_min(channel, (created_at, website_session_id)) AS first_touch_channel FROM s GROUP BY 1)
SELECT f.first_touch_channel, s.channel AS last_touch_channel, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(o.price_usd), 0) AS DECIMAL(22,2)) AS revenue
FROM web_orders o JOIN s ON s.website_session_id = o.website_session_id JOIN f ON f.user_id = s.user_id
GROUP BY 1, 2
"""
