"""Data quality checks on the three raw tables, run before analyses are trusted.

The tables arrive dirty: double-delivered pageviews, late-recorded views,
sessions deleted while their pageviews and orders remain, tags spelled in
several ways, and NULL prices or costs. These checks count each kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.channels import canonical_tag
from clickpath.operators.sequence import distinct_views, with_high_water
from clickpath.sources.tables import read_web_tables

SID = "website_session_id"
PID = "website_pageview_id"

# Check names of the report, in report order.
CHECKS = [
    "repeated_pageview_rows",
    "orphan_pageviews",
    "sessions_without_pageviews",
    "orphan_orders",
    "multi_order_sessions",
    "null_price_orders",
    "null_cost_orders",
    "nonstandard_source",
    "nonstandard_campaign",
    "nonstandard_device",
    "out_of_order_pageviews",
]


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per known kind of dirt with the number of rows showing it."""
    t = read_web_tables(spark, root)
    s, p, o = t.sessions, t.pageviews, t.orders
    views = distinct_views(p)
    src, cmp, dev = F.col("utm_source"), F.col("utm_campaign"), F.col("device_type")
    session_checks = s.agg(
        F.count(F.when(src.isNotNull() & (src != canonical_tag(src)), 1)).alias("nonstandard_source"),
        F.count(F.when(cmp.isNotNull() & (cmp != canonical_tag(cmp)), 1)).alias("nonstandard_campaign"),
        F.count(F.when(dev.isNull() | ~dev.isin("desktop", "mobile"), 1)).alias("nonstandard_device"),
    )
    order_checks = o.agg(
        F.count(F.when(F.col("price_usd").isNull(), 1)).alias("null_price_orders"),
        F.count(F.when(F.col("cogs_usd").isNull(), 1)).alias("null_cost_orders"),
    )
    # Repeated rows are stored rows minus distinct rows: two signed parts summed per check below.
    repeated = p.agg(F.count(F.lit(1)).alias("repeated_pageview_rows")).unionByName(
        views.agg((-F.count(F.lit(1))).alias("repeated_pageview_rows"))
    )
    # Views are counted per session before the joins, so a busy session is one row there.
    per_session = views.select(PID, SID).distinct().groupBy(SID).agg(F.count(F.lit(1)).alias("n"))
    orphan_views = (
        per_session.join(s.select(SID), SID, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_pageviews"))
    )
    no_views = s.select(SID).join(per_session, SID, "left_anti").agg(F.count(F.lit(1)).alias("sessions_without_pageviews"))
    orphan_orders = o.select(SID).join(s.select(SID), SID, "left_anti").agg(F.count(F.lit(1)).alias("orphan_orders"))
    multi = (
        o.groupBy(SID).agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.when(F.col("n") >= 2, 1)).alias("multi_order_sessions"))
    )
    late = (
        with_high_water(views.select(PID, "created_at"), PID, "created_at")
        .agg(F.count(F.when(F.col("created_at") < F.col("high_water"), 1)).alias("out_of_order_pageviews"))
    )
    parts = [repeated, orphan_views, no_views, orphan_orders, multi, order_checks, session_checks, late]
    rows = [part.unpivot([], part.columns, "check_name", "issue_rows") for part in parts]
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    order = F.array_position(F.array(*[F.lit(c) for c in CHECKS]), F.col("check_name"))
    return (
        union.groupBy("check_name")
        .agg(F.sum("issue_rows").cast("long").alias("issue_rows"))
        .orderBy(order)
    )


DATA_QUALITY_REPORT_SQL = """
WITH v AS (SELECT DISTINCT * FROM website_pageviews),
  h AS (SELECT created_at, max(created_at) OVER (ORDER BY website_pageview_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM v)
SELECT * FROM (VALUES
  ('repeated_pageview_rows', (SELECT count(*) FROM website_pageviews) - (SELECT count(*) FROM v)),
  ('orphan_pageviews', (SELECT count(DISTINCT website_pageview_id) FROM v
      WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions))),
  ('sessions_without_pageviews', (SELECT count(*) FROM website_sessions
      WHERE website_session_id NOT IN (SELECT website_session_id FROM website_pageviews))),
  ('orphan_orders', (SELECT count(*) FROM web_orders
      WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions))),
  ('multi_order_sessions', (SELECT count(*) FROM (SELECT website_session_id FROM web_orders GROUP BY 1 HAVING count(*) >= 2))),
  ('null_price_orders', (SELECT count(*) FROM web_orders WHERE price_usd IS NULL)),
  ('null_cost_orders', (SELECT count(*) FROM web_orders WHERE cogs_usd IS NULL)),
  ('nonstandard_source', (SELECT count(*) FROM website_sessions
      WHERE utm_source IS NOT NULL AND utm_source <> lower(trim(utm_source)))),
  ('nonstandard_campaign', (SELECT count(*) FROM website_sessions
      WHERE utm_campaign IS NOT NULL AND utm_campaign <> lower(trim(utm_campaign)))),
  ('nonstandard_device', (SELECT count(*) FROM website_sessions
      WHERE device_type IS NULL OR device_type NOT IN ('desktop', 'mobile'))),
  ('out_of_order_pageviews', (SELECT count(*) FROM h WHERE created_at < hw))
) t(check_name, issue_rows)
"""


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose session is missing from the session table."""
    t = read_web_tables(spark, root)
    return t.orders.join(t.sessions.select(SID), SID, "left_anti").select("order_id", "created_at", SID, "price_usd")


ORPHAN_ORDERS_SQL = """
SELECT order_id, created_at, website_session_id, price_usd FROM web_orders
WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
"""


def tag_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw source, campaign and device spellings that differ from their trimmed lower-case form."""
    t = read_web_tables(spark, root)
    cols = ["utm_source", "utm_campaign", "device_type"]
    long = t.sessions.select(SID, *cols).unpivot([SID], cols, "column_name", "raw_value").where(F.col("raw_value").isNotNull())
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("sessions"))
    variants = counts.where(F.col("raw_value") != canonical_tag("raw_value")).withColumn(
        "canonical_value", canonical_tag("raw_value")
    )
    canon = counts.select("column_name", F.col("raw_value").alias("canonical_value"), F.col("sessions").alias("canonical_sessions"))
    return (
        variants.join(canon, ["column_name", "canonical_value"], "left")
        .select("column_name", "raw_value", "canonical_value", "sessions",
                F.coalesce("canonical_sessions", F.lit(0).cast("long")).alias("canonical_sessions"))
    )


TAG_SPELLING_VARIANTS_SQL = """
WITH long AS (
  SELECT 'utm_source' AS column_name, utm_source AS raw_value, website_session_id FROM website_sessions
  UNION ALL SELECT 'utm_campaign', utm_campaign, website_session_id FROM website_sessions
  UNION ALL SELECT 'device_type', device_type, website_session_id FROM website_sessions
), c AS (
  SELECT column_name, raw_value, count(DISTINCT website_session_id) AS sessions FROM long
  WHERE raw_value IS NOT NULL GROUP BY 1, 2
)
SELECT v.column_name, v.raw_value, lower(trim(v.raw_value)) AS canonical_value, CAST(v.sessions AS BIGINT) AS sessions,
       CAST(coalesce(k.sessions, 0) AS BIGINT) AS canonical_sessions
FROM c v LEFT JOIN c k ON k.column_name = v.column_name AND k.raw_value = lower(trim(v.raw_value))
WHERE v.raw_value <> lower(trim(v.raw_value))
"""
