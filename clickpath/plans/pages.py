"""Page-level trends: which landing page paid traffic sees and where product browsing leads.

Both analyses reduce views to one row per session with partial aggregates
(``min``/``max`` over structs, counts), so a session with a huge number of
views is reduced in every task before the shuffle, and next-view lookups use
the hour-bucketed ``with_successor``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import month_start, week_start
from clickpath.functions.channels import is_paid_nonbrand
from clickpath.functions.ratios import rate
from clickpath.operators.sequence import distinct_views, with_successor
from clickpath.plans import shop
from clickpath.plans.sqltext import rate_sql
from clickpath.sources.tables import read_web_tables

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"


def weekly_lander_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per week of gsearch nonbrand sessions with views: sessions, bounce rate, and home / lander entries.

    Shows the move of paid nonbrand traffic from the home page to the lander
    and whether the bounce rate fell with it.
    """
    t = read_web_tables(spark, root)
    pos = F.struct(F.col("created_at").alias("at"), F.col(PID).alias("id"), F.col(URL).alias("url"))
    per = distinct_views(t.pageviews).groupBy(SID).agg(F.count(F.lit(1)).alias("views"), F.min(pos).alias("entry"))
    s = t.sessions.where(is_paid_nonbrand()).select(SID, "created_at").join(per, SID)
    entry = F.col("entry.url")
    return (
        s.groupBy(week_start("created_at").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count(F.when(F.col("views") == 1, 1)).alias("bounced_sessions"),
            F.count(F.when(entry == shop.HOME, 1)).alias("home_sessions"),
            F.count(F.when(entry == shop.LANDER, 1)).alias("lander_sessions"),
        )
        .withColumn("bounce_rate", rate("bounced_sessions", "sessions"))
    )


WEEKLY_LANDER_TREND_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM website_pageviews),
  per AS (SELECT website_session_id, count(*) AS views,
                 arg_min(pageview_url, (created_at, website_pageview_id)) AS entry_page FROM v GROUP BY 1),
  s AS (SELECT s.created_at, per.views, per.entry_page FROM website_sessions s JOIN per USING (website_session_id)
        WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'),
  agg AS (SELECT CAST(created_at AS DATE) - CAST((isodow(created_at) - 1) AS INTEGER) AS week_start,
                 count(*) AS sessions, count(*) FILTER (WHERE views = 1) AS bounced_sessions,
                 count(*) FILTER (WHERE entry_page = '/home') AS home_sessions,
                 count(*) FILTER (WHERE entry_page = '/lander-1') AS lander_sessions
          FROM s GROUP BY 1)
SELECT week_start, CAST(sessions AS BIGINT) AS sessions, CAST(bounced_sessions AS BIGINT) AS bounced_sessions,
       CAST(home_sessions AS BIGINT) AS home_sessions, CAST(lander_sessions AS BIGINT) AS lander_sessions,
       {rate_sql('bounced_sessions', 'sessions')} AS bounce_rate
FROM agg
"""

# Product pages a visitor can click through to from the product list.
PRODUCT_PAGES = [shop.PRODUCT_DETAIL, shop.PRODUCT_DETAIL_2]


def product_page_clickthrough(spark: SparkSession, root: str) -> DataFrame:
    """Per month: sessions on the product list and where their first visit to it led next.

    For each session's earliest ``/products`` view, the next view of the
    session is one of the product pages, another page, or none (exit). Gives
    the click-through to each product, for comparing products after a launch.
    """
    views = distinct_views(read_web_tables(spark, root).pageviews)
    steps = with_successor(views).where(F.col(URL) == shop.PRODUCTS)
    first = steps.groupBy(SID).agg(
        F.min(F.struct(F.col("created_at").alias("at"), F.col(PID).alias("id"), F.col("next_url").alias("next"))).alias("f")
    )
    nxt = F.col("f.next")
    counts = first.groupBy(month_start("f.at").alias("month_start")).agg(
        F.count(F.lit(1)).alias("products_sessions"),
        F.count(F.when(nxt == PRODUCT_PAGES[0], 1)).alias("to_product_detail"),
        F.count(F.when(nxt == PRODUCT_PAGES[1], 1)).alias("to_product_detail_2"),
        F.count(F.when(nxt.isNotNull() & ~nxt.isin(*PRODUCT_PAGES), 1)).alias("to_other_page"),
        F.count(F.when(nxt.isNull(), 1)).alias("exited"),
    )
    return (
        counts.withColumn("product_detail_rate", rate("to_product_detail", "products_sessions"))
        .withColumn("product_detail_2_rate", rate("to_product_detail_2", "products_sessions"))
        .withColumn("exit_rate", rate("exited", "products_sessions"))
    )


PRODUCT_PAGE_CLICKTHROUGH_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM website_pageviews),
  n AS (SELECT *, lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS next_url
        FROM v),
  f AS (SELECT website_session_id, min(created_at) AS first_at,
               arg_min(next_url, (created_at, website_pageview_id)) AS next_url
        FROM n WHERE pageview_url = '/products' GROUP BY 1),
  agg AS (SELECT CAST(date_trunc('month', first_at) AS DATE) AS month_start, count(*) AS products_sessions,
                 count(*) FILTER (WHERE next_url = '/product-detail') AS to_product_detail,
                 count(*) FILTER (WHERE next_url = '/product-detail-2') AS to_product_detail_2,
                 count(*) FILTER (WHERE next_url IS NOT NULL AND next_url NOT IN ('/product-detail', '/product-detail-2'))
                   AS to_other_page,
                 count(*) FILTER (WHERE next_url IS NULL) AS exited
          FROM f GROUP BY 1)
SELECT month_start, CAST(products_sessions AS BIGINT) AS products_sessions,
       CAST(to_product_detail AS BIGINT) AS to_product_detail, CAST(to_product_detail_2 AS BIGINT) AS to_product_detail_2,
       CAST(to_other_page AS BIGINT) AS to_other_page, CAST(exited AS BIGINT) AS exited,
       {rate_sql('to_product_detail', 'products_sessions')} AS product_detail_rate,
       {rate_sql('to_product_detail_2', 'products_sessions')} AS product_detail_2_rate,
       {rate_sql('exited', 'products_sessions')} AS exit_rate
FROM agg
"""
