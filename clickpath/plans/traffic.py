"""Traffic trends and channel mix.

The first five business questions, with their literal semantics kept:

* the month is the month number, so the same month of different years merges;
* conversion is orders over sessions, so it can exceed 1;
* an order counts in its session's month, and order time is never filtered;
* tags match exactly, so other spellings count in no column;
* an empty cell is 0, which is why splits are conditional aggregates, not ``pivot``.

Each ``*_SQL`` constant is the same analysis in DuckDB SQL over views named after
the tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of, hour_of_day, iso_weekday, month_of_year, month_start, week_start
from clickpath.functions.channels import channel_group
from clickpath.functions.ratios import money_ratio, rate
from clickpath.operators.conversion import conversion_summary, count_if, sum_if, with_orders
from clickpath.plans import shop
from clickpath.plans.sqltext import money_sql, rate_sql
from clickpath.sources.tables import read_web_tables
from clickpath.sources.workspace import new_run_dir

SID = "website_session_id"
MONEY = "decimal(22,2)"


def _src(v: str) -> Column:
    return F.col("utm_source") == v


def _cmp(v: str) -> Column:
    return F.col("utm_campaign") == v


# ---------------------------------------------------------------- operators


def monthly_trend(sessions: DataFrame, orders: DataFrame, population: Column, grain=month_of_year, name="month") -> DataFrame:
    """Per time bucket of ``population`` sessions: sessions, orders, conversion rate."""
    pop = sessions.where(population).select(SID, "created_at")
    return conversion_summary(with_orders(pop, orders), [grain("created_at").alias(name)]).select(
        name, "sessions", "orders", "conversion_rate"
    )


def split_trend(
    sessions: DataFrame,
    orders: DataFrame,
    population: Column,
    split: Sequence[tuple[str, Column]],
    orders_first: bool = False,
    grain=month_of_year,
    name: str = "month",
) -> DataFrame:
    """Per time bucket, ``<label>_sessions`` and ``<label>_orders`` for each (label, condition)."""
    pop = with_orders(sessions.where(population).select(SID, "created_at", "utm_campaign", "device_type"), orders)
    aggs = []
    for label, cond in split:
        s = count_if(cond).alias(f"{label}_sessions")
        o = sum_if(cond, "n_orders").alias(f"{label}_orders")
        aggs += [o, s] if orders_first else [s, o]
    return pop.groupBy(grain("created_at").alias(name)).agg(*aggs)


# ---------------------------------------------------------------- question 1


def gsearch_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gsearch sessions, orders and orders per session before the cutoff (month number, years merged)."""
    t = read_web_tables(spark, root)
    return monthly_trend(t.sessions, t.orders, _src(shop.GSEARCH) & shop.BEFORE_CUTOFF.contains("created_at"))


GSEARCH_MONTHLY_TREND_SQL = f"""
WITH pop AS (
  SELECT website_session_id, CAST(month(created_at) AS INTEGER) AS month
  FROM website_sessions WHERE utm_source = 'gsearch' AND created_at < TIMESTAMP '2012-11-27'
), agg AS (
  SELECT p.month, count(DISTINCT p.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders
  FROM pop p LEFT JOIN web_orders o ON o.website_session_id = p.website_session_id
  GROUP BY p.month
)
SELECT month, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       {rate_sql('orders', 'sessions')} AS conversion_rate
FROM agg
"""


def gsearch_year_month_trend(spark: SparkSession, root: str) -> DataFrame:
    """The gsearch trend with calendar months kept apart by year."""
    t = read_web_tables(spark, root)
    return monthly_trend(
        t.sessions,
        t.orders,
        _src(shop.GSEARCH) & shop.BEFORE_CUTOFF.contains("created_at"),
        grain=month_start,
        name="month_start",
    )


GSEARCH_YEAR_MONTH_TREND_SQL = f"""
WITH pop AS (
  SELECT website_session_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start
  FROM website_sessions WHERE utm_source = 'gsearch' AND created_at < TIMESTAMP '2012-11-27'
), agg AS (
  SELECT p.month_start, count(DISTINCT p.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders
  FROM pop p LEFT JOIN web_orders o ON o.website_session_id = p.website_session_id
  GROUP BY p.month_start
)
SELECT month_start, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       {rate_sql('orders', 'sessions')} AS conversion_rate
FROM agg
"""


# ---------------------------------------------------------------- question 2


def gsearch_campaign_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gsearch sessions and orders split into brand and nonbrand before the cutoff."""
    t = read_web_tables(spark, root)
    return split_trend(
        t.sessions,
        t.orders,
        _src(shop.GSEARCH) & shop.BEFORE_CUTOFF.contains("created_at"),
        [("brand", _cmp(shop.BRAND)), ("nonbrand", _cmp(shop.NONBRAND))],
    )


def _split_sql(population: str, col: str, labels: Sequence[str], orders_first: bool = False) -> str:
    cols = []
    for v in labels:
        s = f"CAST(count(DISTINCT CASE WHEN s.{col} = '{v}' THEN s.website_session_id END) AS BIGINT) AS {v}_sessions"
        o = f"CAST(count(DISTINCT CASE WHEN s.{col} = '{v}' THEN o.order_id END) AS BIGINT) AS {v}_orders"
        cols += [o, s] if orders_first else [s, o]
    return f"""
SELECT CAST(month(s.created_at) AS INTEGER) AS month, {', '.join(cols)}
FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
WHERE {population}
GROUP BY 1
"""


GSEARCH_CAMPAIGN_MONTHLY_TREND_SQL = _split_sql(
    "s.utm_source = 'gsearch' AND s.created_at < TIMESTAMP '2012-11-27'", "utm_campaign", ["brand", "nonbrand"]
)


# ---------------------------------------------------------------- question 3


def nonbrand_device_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid nonbrand orders and sessions split by desktop and mobile before the cutoff."""
    t = read_web_tables(spark, root)
    dev = F.col("device_type")
    return split_trend(
        t.sessions,
        t.orders,
        _src(shop.GSEARCH) & _cmp(shop.NONBRAND) & shop.BEFORE_CUTOFF.contains("created_at"),
        [("desktop", dev == "desktop"), ("mobile", dev == "mobile")],
        orders_first=True,
    )


NONBRAND_DEVICE_MONTHLY_TREND_SQL = _split_sql(
    "s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'",
    "device_type",
    ["desktop", "mobile"],
    orders_first=True,
)


# ---------------------------------------------------------------- question 4


def channel_list(sessions: DataFrame, population: Column) -> DataFrame:
    """Each distinct (source, campaign, referrer) triple of ``population``, NULLs equal, values as stored."""
    return sessions.where(population).select("utm_source", "utm_campaign", "http_referer").distinct()


def channel_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct source, campaign and referrer combination before the cutoff."""
    t = read_web_tables(spark, root)
    return channel_list(t.sessions, shop.BEFORE_CUTOFF.contains("created_at"))


CHANNEL_CATALOG_SQL = """
SELECT DISTINCT utm_source, utm_campaign, http_referer
FROM website_sessions WHERE created_at < TIMESTAMP '2012-11-27'
"""


def channel_mix(sessions: DataFrame, population: Column) -> DataFrame:
    """Monthly sessions of two paid sources and the two untagged channels."""
    src, ref = F.col("utm_source"), F.col("http_referer")
    return (
        sessions.where(population)
        .groupBy(month_of_year("created_at").alias("month"))
        .agg(
            count_if(src == shop.GSEARCH).alias("gsearch_sessions"),
            count_if(src == shop.BSEARCH).alias("bsearch_sessions"),
            count_if(src.isNull() & ref.isNull()).alias("untagged_no_referrer_sessions"),
            count_if(src.isNull() & ref.isNotNull()).alias("untagged_referrer_sessions"),
        )
    )


def channel_monthly_trend(spark: SparkSession, root: str, channel_list_path: str | None = None) -> DataFrame:
    """Monthly sessions by channel before the cutoff.

    The list of channels that the columns were chosen from is kept as a table in
    ``channel_list_path``, a new folder of the shared workspace by default.
    """
    t = read_web_tables(spark, root)
    pop = shop.BEFORE_CUTOFF.contains("created_at")
    channel_list(t.sessions, pop).write.parquet(channel_list_path or new_run_dir(spark, "channel-list"))
    return channel_mix(t.sessions, pop)


CHANNEL_MONTHLY_TREND_SQL = """
SELECT CAST(month(created_at) AS INTEGER) AS month,
  CAST(count(DISTINCT CASE WHEN utm_source = 'gsearch' THEN website_session_id END) AS BIGINT) AS gsearch_sessions,
  CAST(count(DISTINCT CASE WHEN utm_source = 'bsearch' THEN website_session_id END) AS BIGINT) AS bsearch_sessions,
  CAST(count(DISTINCT CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN website_session_id END) AS BIGINT)
    AS untagged_no_referrer_sessions,
  CAST(count(DISTINCT CASE WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN website_session_id END) AS BIGINT)
    AS untagged_referrer_sessions
FROM website_sessions WHERE created_at < TIMESTAMP '2012-11-27'
GROUP BY 1
"""


# ---------------------------------------------------------------- question 5


def monthly_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders per session over all traffic before the cutoff."""
    t = read_web_tables(spark, root)
    return monthly_trend(t.sessions, t.orders, shop.BEFORE_CUTOFF.contains("created_at")).select(
        "month", "conversion_rate"
    )


MONTHLY_CONVERSION_RATE_SQL = f"""
WITH agg AS (
  SELECT CAST(month(s.created_at) AS INTEGER) AS month,
         count(DISTINCT s.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders
  FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-11-27'
  GROUP BY 1
)
SELECT month, {rate_sql('orders', 'sessions')} AS conversion_rate FROM agg
"""


# ---------------------------------------------------------------- wider trends


def year_month_traffic_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders and conversion per calendar month, source and campaign over the whole span."""
    t = read_web_tables(spark, root)
    pop = t.sessions.select(SID, "created_at", "utm_source", "utm_campaign")
    keys = [month_start("created_at").alias("month_start"), "utm_source", "utm_campaign"]
    return conversion_summary(with_orders(pop, t.orders), keys).select(
        "month_start", "utm_source", "utm_campaign", "sessions", "orders", "conversion_rate"
    )


YEAR_MONTH_TRAFFIC_TREND_SQL = f"""
WITH agg AS (
  SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month_start, s.utm_source, s.utm_campaign,
         count(DISTINCT s.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders
  FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  GROUP BY 1, 2, 3
)
SELECT month_start, utm_source, utm_campaign, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       {rate_sql('orders', 'sessions')} AS conversion_rate
FROM agg
"""


def weekly_paid_search_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sessions for each paid search source and campaign pair, weeks starting Monday."""
    t = read_web_tables(spark, root)
    pairs = [(s, c) for s in (shop.GSEARCH, shop.BSEARCH) for c in (shop.NONBRAND, shop.BRAND)]
    pop = F.col("utm_source").isin(shop.GSEARCH, shop.BSEARCH) & F.col("utm_campaign").isin(shop.BRAND, shop.NONBRAND)
    return (
        t.sessions.where(pop)
        .groupBy(week_start("created_at").alias("week_start"))
        .agg(*[count_if(_src(s) & _cmp(c)).alias(f"{s}_{c}") for s, c in pairs])
    )


WEEKLY_PAID_SEARCH_TREND_SQL = """
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
  CAST(count(DISTINCT CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN website_session_id END) AS BIGINT)
    AS gsearch_nonbrand,
  CAST(count(DISTINCT CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'brand' THEN website_session_id END) AS BIGINT)
    AS gsearch_brand,
  CAST(count(DISTINCT CASE WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN website_session_id END) AS BIGINT)
    AS bsearch_nonbrand,
  CAST(count(DISTINCT CASE WHEN utm_source = 'bsearch' AND utm_campaign = 'brand' THEN website_session_id END) AS BIGINT)
    AS bsearch_brand
FROM website_sessions
WHERE utm_source IN ('gsearch', 'bsearch') AND utm_campaign IN ('brand', 'nonbrand')
GROUP BY 1
"""


def brand_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly brand and direct sessions relative to paid nonbrand sessions."""
    t = read_web_tables(spark, root)
    src, ref, cmp = F.col("utm_source"), F.col("http_referer"), F.col("utm_campaign")
    return (
        t.sessions.groupBy(month_start("created_at").alias("month_start"))
        .agg(
            count_if(cmp == shop.NONBRAND).alias("nonbrand"),
            count_if(cmp == shop.BRAND).alias("brand"),
            count_if(src.isNull() & ref.isNull()).alias("direct"),
            count_if(src.isNull() & ref.isNotNull()).alias("organic"),
        )
        .withColumn("brand_pct_of_nonbrand", rate("brand", "nonbrand"))
        .withColumn("direct_pct_of_nonbrand", rate("direct", "nonbrand"))
    )


BRAND_SHARE_BY_MONTH_SQL = f"""
WITH agg AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start,
    CAST(count(CASE WHEN utm_campaign = 'nonbrand' THEN 1 END) AS BIGINT) AS nonbrand,
    CAST(count(CASE WHEN utm_campaign = 'brand' THEN 1 END) AS BIGINT) AS brand,
    CAST(count(CASE WHEN utm_source IS NULL AND http_referer IS NULL THEN 1 END) AS BIGINT) AS direct,
    CAST(count(CASE WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 1 END) AS BIGINT) AS organic
  FROM website_sessions GROUP BY 1
)
SELECT *, {rate_sql('brand', 'nonbrand')} AS brand_pct_of_nonbrand,
       {rate_sql('direct', 'nonbrand')} AS direct_pct_of_nonbrand
FROM agg
"""


def session_hour_weekday_grid(spark: SparkSession, root: str) -> DataFrame:
    """Average sessions per hour of day and weekday (1 = Monday), over the days each weekday occurred."""
    t = read_web_tables(spark, root)
    s = t.sessions.select(
        iso_weekday("created_at").alias("weekday"), hour_of_day("created_at").alias("hour"), day_of("created_at").alias("d")
    )
    cells = s.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("sessions"))
    days = s.select("weekday", "d").distinct().groupBy("weekday").agg(F.count(F.lit(1)).alias("days"))
    return (
        cells.join(F.broadcast(days), "weekday")
        .withColumn("avg_sessions", rate("sessions", "days"))
        .select("weekday", "hour", "sessions", "days", "avg_sessions")
    )


SESSION_HOUR_WEEKDAY_GRID_SQL = f"""
WITH s AS (
  SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
         CAST(created_at AS DATE) AS d
  FROM website_sessions
), cells AS (SELECT weekday, hour, count(*) AS sessions FROM s GROUP BY 1, 2),
days AS (SELECT weekday, count(DISTINCT d) AS days FROM s GROUP BY 1)
SELECT c.weekday, c.hour, CAST(c.sessions AS BIGINT) AS sessions, CAST(d.days AS BIGINT) AS days,
       {rate_sql('c.sessions', 'd.days')} AS avg_sessions
FROM cells c JOIN days d USING (weekday)
"""


# ---------------------------------------------------------------- channel value


CHANNEL_SQL = """CASE WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
  WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
  WHEN s.utm_source = 'social' THEN 'paid_social'
  WHEN s.utm_source IS NULL AND s.http_referer IS NOT NULL THEN 'organic_search'
  WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct'
  ELSE 'other' END"""


def _value_by(t, keys: Sequence[str | Column], population: Column | None = None, revenue: bool = True) -> DataFrame:
    s = t.sessions if population is None else t.sessions.where(population)
    s = s.withColumn("channel", channel_group())
    return conversion_summary(with_orders(s, t.orders), keys, with_revenue=revenue)


def channel_conversion_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per channel group over all time: sessions, orders, revenue, conversion and revenue per session."""
    t = read_web_tables(spark, root)
    return _value_by(t, ["channel"]).select(
        "channel", "sessions", "orders", "revenue", "conversion_rate", "revenue_per_session"
    )


def _value_sql(keys: str, where: str = "TRUE", revenue: bool = True) -> str:
    rev_cols = (
        f", CAST(revenue AS DECIMAL(22,2)) AS revenue, {rate_sql('orders', 'sessions')} AS conversion_rate, "
        f"{money_sql('revenue', 'sessions', 6)} AS revenue_per_session"
        if revenue
        else f", {rate_sql('orders', 'sessions')} AS conversion_rate"
    )
    return f"""
WITH s AS (SELECT *, {CHANNEL_SQL} AS channel FROM website_sessions s WHERE {where}),
agg AS (
  SELECT {keys}, count(DISTINCT s.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders,
         coalesce(sum(o.price_usd), 0) AS revenue
  FROM s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  GROUP BY {keys}
)
SELECT {keys}, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders{rev_cols}
FROM agg
"""


CHANNEL_CONVERSION_REVENUE_SQL = _value_sql("channel")


def device_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Conversion by source and device for sessions of the nonbrand campaign."""
    t = read_web_tables(spark, root)
    return _value_by(t, ["utm_source", "device_type"], _cmp(shop.NONBRAND), revenue=False).select(
        "utm_source", "device_type", "sessions", "orders", "conversion_rate"
    )


DEVICE_CONVERSION_BY_SOURCE_SQL = _value_sql("utm_source, device_type", "s.utm_campaign = 'nonbrand'", revenue=False)


def repeat_visitor_value(spark: SparkSession, root: str) -> DataFrame:
    """New against repeat sessions per channel group: conversion and revenue per session."""
    t = read_web_tables(spark, root)
    return _value_by(t, ["is_repeat_session", "channel"]).select(
        "is_repeat_session", "channel", "sessions", "orders", "conversion_rate", "revenue_per_session"
    )


_RV = _value_sql("is_repeat_session, channel")
REPEAT_VISITOR_VALUE_SQL = f"""
SELECT is_repeat_session, channel, sessions, orders, conversion_rate, revenue_per_session FROM ({_RV})
"""


def ad_content_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders, conversion and revenue per session for each ad within source and campaign."""
    t = read_web_tables(spark, root)
    return _value_by(t, ["utm_source", "utm_campaign", "utm_content"]).select(
        "utm_source", "utm_campaign", "utm_content", "sessions", "orders", "revenue", "conversion_rate",
        "revenue_per_session",
    )


AD_CONTENT_PERFORMANCE_SQL = _value_sql("utm_source, utm_campaign, utm_content")


def daily_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions (by session date) beside orders, revenue and margin (by order date)."""
    t = read_web_tables(spark, root)
    s = t.sessions.groupBy(day_of("created_at").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    both = F.col("price_usd").isNotNull() & F.col("cogs_usd").isNotNull()
    o = t.orders.groupBy(day_of("created_at").alias("day")).agg(
        F.count("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum(F.when(both, F.col("price_usd") - F.col("cogs_usd"))).alias("margin"),
    )
    zero = F.lit(0).cast(MONEY)
    return (
        s.join(o, "day", "full")
        .select(
            "day",
            F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"),
            F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
            F.coalesce(F.col("revenue").cast(MONEY), zero).alias("revenue"),
            F.coalesce(F.col("margin").cast(MONEY), zero).alias("margin"),
        )
        .withColumn("conversion_rate", rate("orders", "sessions"))
        .withColumn("revenue_per_session", money_ratio("revenue", "sessions", 6))
    )


DAILY_KPI_SUMMARY_SQL = f"""
WITH s AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS sessions FROM website_sessions GROUP BY 1),
o AS (
  SELECT CAST(created_at AS DATE) AS day, count(DISTINCT order_id) AS orders, sum(price_usd) AS revenue,
         sum(CASE WHEN price_usd IS NOT NULL AND cogs_usd IS NOT NULL THEN price_usd - cogs_usd END) AS margin
  FROM web_orders GROUP BY 1
), j AS (
  SELECT coalesce(s.day, o.day) AS day, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
         CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
         CAST(coalesce(o.revenue, 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(o.margin, 0) AS DECIMAL(22,2)) AS margin
  FROM s FULL JOIN o ON s.day = o.day
)
SELECT *, {rate_sql('orders', 'sessions')} AS conversion_rate, {money_sql('revenue', 'sessions', 6)} AS revenue_per_session
FROM j
"""
