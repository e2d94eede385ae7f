"""The product page that each buyer saw last before ordering, over all visits and on earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators.sequence import PID, SID, URL, sliced, with_last
from clickpath.sources.tables import read_table, read_web_tables

ORDER = ["buyer", "at", "is_order", "id"]


def last_product_page_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Per order: the latest product page view up to it, and the latest one of another visit.

    Views and orders of each buyer are put in one order over the whole table, and
    each order looks back. A buyer is a visitor with all their sessions, or a
    session alone if the session table lacks it. However many views a buyer has,
    they are never gathered in one task.
    """
    t = read_web_tables(spark, root)
    pages = read_table(spark, root, "products").select(F.col("page_url").alias(URL)).distinct()
    views = t.pageviews.join(pages, URL, "left_semi").select(SID, F.col("created_at").alias("at"), F.lit(0).alias("is_order"), F.col(PID).alias("id"), URL)
    orders = t.orders.select(SID, F.col("created_at").alias("at"), F.lit(1).alias("is_order"), F.col("order_id").alias("id"), F.lit(None).cast("string").alias(URL))
    buyer = F.struct(F.col("user_id").isNotNull().alias("known"), F.coalesce("user_id", SID).alias("id"))
    rows = views.unionByName(orders).join(t.sessions.select(SID, "user_id"), SID, "left").withColumn("buyer", buyer).drop("user_id")
    rows = sliced(rows, *ORDER)

    view = F.when(F.col("is_order") == 0, F.struct(SID, URL, "at"))
    seen = with_last(rows, ORDER, view, "latest")
    # Where a visit's views begin, the view before them is the latest of another visit.
    begins = (F.col("is_order") == 0) & ~F.col(f"latest.{SID}").eqNullSafe(F.col(SID))
    seen = with_last(seen, ORDER, F.when(begins, F.struct(F.col("latest").alias("view"))), "other", current=True)
    earlier = F.when(F.col(f"latest.{SID}") == F.col(SID), F.col("other.view")).otherwise(F.col("latest"))
    return seen.where("is_order = 1").withColumn("earlier", earlier).select(
        F.col("id").alias("order_id"),
        F.col(f"latest.{URL}").alias("last_product_page"),
        F.col("latest.at").alias("viewed_at"),
        F.col(f"earlier.{URL}").alias("earlier_visit_page"),
        F.col("earlier.at").alias("earlier_viewed_at"),
    )


LAST_PRODUCT_PAGE_BEFORE_ORDER_SQL = """
WITH owned AS (SELECT o.order_id, o.created_at, o.website_session_id AS sid, s.user_id FROM web_orders o LEFT JOIN website_sessions s USING (website_session_id)),
visits AS (
  SELECT order_id, created_at, sid, sid AS visit FROM owned
  UNION SELECT order_id, owned.created_at, sid, s.website_session_id FROM owned JOIN website_sessions s USING (user_id)),
seen AS (
  SELECT v.order_id, v.visit <> v.sid AS other, p.pageview_url AS url, p.created_at AS viewed, (p.created_at, p.website_pageview_id) AS pos
  FROM visits v JOIN website_pageviews p ON p.website_session_id = v.visit AND p.created_at <= v.created_at
  WHERE p.pageview_url IN (SELECT page_url FROM products WHERE page_url IS NOT NULL))
SELECT o.order_id, arg_max(url, pos) AS last_product_page, max(viewed) AS viewed_at,
  arg_max(url, pos) FILTER (WHERE other) AS earlier_visit_page, max(viewed) FILTER (WHERE other) AS earlier_viewed_at
FROM web_orders o LEFT JOIN seen USING (order_id) GROUP BY 1
"""
