"""What each channel brings in: how soon its visitors order, and its fair share of all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.channels import channel_group
from clickpath.sources.tables import read_web_tables

SID = "website_session_id"
UID = "user_id"

_CHANNELS_SQL = """
s AS (
  SELECT website_session_id AS sid, user_id, created_at,
    CASE WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand' WHEN utm_campaign = 'brand' THEN 'paid_brand'
         WHEN utm_source = 'social' THEN 'paid_social' WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
         WHEN utm_source IS NULL THEN 'direct' ELSE 'other' END AS channel
  FROM website_sessions)"""


def first_order_survival_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of visitors who have ordered by each day after their first visit, per channel of that visit.

    Visitors who came last week had little time to order yet. They count as long
    as they were followed, up to the latest session of the table, and not as
    visitors who never order (a Kaplan-Meier estimate). Orders are reduced to one
    row per session before they meet visitors.
    """
    t = read_web_tables(spark, root)
    sessions = t.sessions.select(SID, UID, "created_at", channel_group().alias("channel"))
    first_orders = t.orders.groupBy(SID).agg(F.min("created_at").alias("ordered_at"))
    first = F.min(F.struct("created_at", SID, "channel"))
    visitors = sessions.join(first_orders, SID, "left").groupBy(UID).agg(first.alias("first"), F.min("ordered_at").alias("ordered_at"))
    end = sessions.agg(F.max("created_at").alias("end")).scalar()
    followed = F.timestamp_diff("SECOND", F.col("first.created_at"), F.coalesce("ordered_at", end))
    days = F.greatest(F.floor(followed / 86400), F.lit(0)).alias("days")
    per_day = (
        visitors.select(F.col("first.channel").alias("channel"), days, F.col("ordered_at").isNotNull().alias("bought"))
        .groupBy("channel", "days")
        .agg(F.count(F.lit(1)).alias("left"), F.count_if("bought").alias("buyers"))
    )
    later = Window.partitionBy("channel").orderBy(F.desc("days"))
    so_far = Window.partitionBy("channel").orderBy("days")
    table = per_day.withColumn("at_risk", F.sum("left").over(later)).where("buyers > 0")
    # The product of the shares that remain, as a sum of logarithms; nothing remains once all at risk have ordered.
    all_ordered = F.max(F.col("buyers") == F.col("at_risk")).over(so_far)
    logs = F.sum(F.when(F.col("buyers") < F.col("at_risk"), F.log1p(-F.col("buyers") / F.col("at_risk")))).over(so_far)
    return table.select("channel", "days", "at_risk", "buyers", F.when(all_ordered, 1.0).otherwise(1 - F.exp(logs)).alias("ordered_share"))


FIRST_ORDER_SURVIVAL_BY_CHANNEL_SQL = f"""
WITH {_CHANNELS_SQL},
visitors AS (
  SELECT s.user_id, arg_min(channel, (s.created_at, sid)) AS channel, min(s.created_at) AS started, min(o.created_at) AS ordered
  FROM s LEFT JOIN web_orders o ON o.website_session_id = sid GROUP BY 1),
followed AS (
  SELECT channel, ordered IS NOT NULL AS bought,
    greatest(CAST(floor(date_diff('microsecond', started, coalesce(ordered, (SELECT max(created_at) FROM s))) / 86400e6) AS BIGINT), 0) AS days
  FROM visitors),
counts AS (
  SELECT channel, days, count(*) FILTER (WHERE bought) AS buyers,
    CAST(sum(count(*)) OVER (PARTITION BY channel ORDER BY days DESC) AS BIGINT) AS at_risk
  FROM followed GROUP BY 1, 2)
SELECT channel, days, at_risk, buyers, 1 - product(1 - buyers / at_risk) OVER (PARTITION BY channel ORDER BY days) AS ordered_share
FROM counts WHERE buyers > 0
"""


def shapley_channel_credit(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue shared out among all channels that had brought the buyer by then, by Shapley value.

    A group of channels is worth the orders that need no channel outside it. Each
    order is so a game of its own that only its full set of channels wins. Its
    members are alike there and get equal parts, and Shapley values of games add
    up. No groups of channels have to be listed: orders are counted by their set,
    and each set's sum is divided by its size.

    A visitor's sessions are reduced to the first one of each channel before they
    meet orders.
    """
    t = read_web_tables(spark, root)
    sessions = t.sessions.select(SID, UID, "created_at", channel_group().alias("channel"))
    firsts = sessions.groupBy(UID, "channel").agg(F.min("created_at").alias("since"))
    known = firsts.groupBy(UID).agg(F.collect_list(F.struct("channel", "since")).alias("known"))
    orders = t.orders.select(SID, F.col("created_at").alias("ordered_at"), "price_usd").join(sessions.select(SID, UID, "channel"), SID).join(known, UID)
    before = F.filter("known", lambda x: x["since"] <= F.col("ordered_at"))
    sets = orders.select(F.array_sort(F.array_union(before["channel"], F.array("channel"))).alias("channels"), "price_usd")
    worth = sets.groupBy("channels").agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("price_usd"), F.lit(0)).alias("revenue"))
    # 60 is divisible by every size of a set of the six channels, so parts are exact.
    part = F.expr("60 div size(channels)")
    credit = worth.select(F.explode("channels").alias("channel"), (F.col("orders") * part).alias("orders"), (F.col("revenue") * part).alias("revenue"))
    share = lambda name: (F.sum(name).cast("double") / 60).alias(f"credited_{name}")
    return credit.groupBy("channel").agg(share("orders"), share("revenue"))


SHAPLEY_CHANNEL_CREDIT_SQL = f"""
WITH {_CHANNELS_SQL},
sets AS (
  SELECT o.order_id, any_value(coalesce(o.price_usd, 0)) AS price, list(DISTINCT v.channel) AS channels
  FROM web_orders o JOIN s own ON own.sid = o.website_session_id
  JOIN s v ON v.user_id = own.user_id AND (v.created_at <= o.created_at OR v.sid = own.sid) GROUP BY 1),
parts AS (SELECT unnest(channels) AS channel, 60 // len(channels) AS part, price FROM sets)
SELECT channel, CAST(sum(part) AS DOUBLE) / 60 AS credited_orders, CAST(sum(part * price) AS DOUBLE) / 60 AS credited_revenue
FROM parts GROUP BY 1
"""
