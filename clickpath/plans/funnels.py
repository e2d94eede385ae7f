"""Unordered conversion funnels: which pages each session ever reached.

The landing-test funnel keeps the question's reading: flags are independent
(a session may skip a step), pageview time is not filtered, ``/billing-2`` does
not count as billing, a session that saw both entry pages is a home-page
session, and a session that saw neither has a NULL segment. ``funnel_flags``
is the reusable per-session intermediate the counts and rates are built on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import month_start
from clickpath.functions.channels import is_paid_nonbrand
from clickpath.functions.ratios import rate
from clickpath.operators.conversion import orders_by_session
from clickpath.operators.funnel import first_label, page_flags, step_counts, step_rates
from clickpath.plans import shop
from clickpath.plans.sqltext import rate_sql
from clickpath.sources.tables import WebTables, read_web_tables
from clickpath.sources.workspace import new_run_dir

SID = "website_session_id"
URL = "pageview_url"

# Flag columns of the landing-test funnel and the page each one looks for.
LANDER_FUNNEL_PAGES = [
    ("saw_home", [shop.HOME]),
    ("saw_lander", [shop.LANDER]),
    ("saw_products", [shop.PRODUCTS]),
    ("saw_product_detail", [shop.PRODUCT_DETAIL]),
    ("saw_cart", [shop.CART]),
    ("saw_shipping", [shop.SHIPPING]),
    ("saw_billing", [shop.BILLING]),
    ("saw_thank_you", [shop.THANK_YOU]),
]
STEPS = ["products", "product_detail", "cart", "shipping", "billing", "thank_you"]
REACHED = [f"reached_{s}" for s in STEPS]
RATES = [f"{s}_rate" for s in STEPS]


def lander_funnel_flags(t: WebTables) -> DataFrame:
    """Per paid nonbrand session of the test window, one 0/1 flag per funnel page."""
    pop = t.sessions.where(
        is_paid_nonbrand(shop.GSEARCH, shop.NONBRAND) & shop.LANDER_FUNNEL_WINDOW.contains("created_at")
    ).select(SID, "device_type")
    return page_flags(pop, t.pageviews, LANDER_FUNNEL_PAGES)


def funnel_segment() -> F.Column:
    return first_label([(F.col("saw_home") == 1, "from_home_page"), (F.col("saw_lander") == 1, "from_lander_page")])


def lander_funnel_counts(flags: DataFrame, by_device: bool = False) -> DataFrame:
    keys = (["device_type"] if by_device else []) + [funnel_segment().alias("segment")]
    return step_counts(flags, keys, [(r, f"saw_{s}") for r, s in zip(REACHED, STEPS)])


def funnel_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per paid nonbrand session of the landing-test window, eight ever-viewed page flags."""
    return lander_funnel_flags(read_web_tables(spark, root)).drop("device_type")


_FLAGS_SQL = """
  pop AS (
    SELECT website_session_id, device_type FROM website_sessions
    WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
      AND created_at >= TIMESTAMP '2012-06-19' AND created_at <= TIMESTAMP '2012-07-28'
  ),
  flags AS (
    SELECT pop.website_session_id, any_value(pop.device_type) AS device_type,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/home' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_home,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/lander-1' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_lander,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_products,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/product-detail' THEN 1 ELSE 0 END), 0) AS INTEGER)
        AS saw_product_detail,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_cart,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_shipping,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/billing' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_billing,
      CAST(coalesce(max(CASE WHEN p.pageview_url = '/thank-you' THEN 1 ELSE 0 END), 0) AS INTEGER) AS saw_thank_you
    FROM pop LEFT JOIN website_pageviews p ON p.website_session_id = pop.website_session_id
    GROUP BY 1
  )"""

FUNNEL_FLAGS_SQL = f"""
WITH {_FLAGS_SQL}
SELECT website_session_id, saw_home, saw_lander, saw_products, saw_product_detail, saw_cart, saw_shipping,
       saw_billing, saw_thank_you
FROM flags
"""


def lander_test_funnel(spark: SparkSession, root: str, flags_path: str | None = None) -> DataFrame:
    """Landing-test funnel by entry segment: sessions reaching each step and step click-through rates.

    The per-session flags are kept as a table in ``flags_path``, a new folder of
    the shared workspace by default, and the funnel is counted from it.
    """
    flags_path = flags_path or new_run_dir(spark, "funnel-flags")
    lander_funnel_flags(read_web_tables(spark, root)).write.parquet(flags_path)
    counts = lander_funnel_counts(spark.read.parquet(flags_path))
    return step_rates(counts, REACHED, RATES).select("segment", "sessions", *REACHED, *RATES)


def _segment_counts_sql(keys: str) -> str:
    return f"""
  counts AS (
    SELECT {keys}CASE WHEN saw_home = 1 THEN 'from_home_page' WHEN saw_lander = 1 THEN 'from_lander_page' END
             AS segment,
      CAST(count(*) AS BIGINT) AS sessions,
      CAST(sum(saw_products) AS BIGINT) AS reached_products,
      CAST(sum(saw_product_detail) AS BIGINT) AS reached_product_detail,
      CAST(sum(saw_cart) AS BIGINT) AS reached_cart,
      CAST(sum(saw_shipping) AS BIGINT) AS reached_shipping,
      CAST(sum(saw_billing) AS BIGINT) AS reached_billing,
      CAST(sum(saw_thank_you) AS BIGINT) AS reached_thank_you
    FROM flags GROUP BY ALL
  )"""


LANDER_TEST_FUNNEL_SQL = f"""
WITH {_FLAGS_SQL}, {_segment_counts_sql('')}
SELECT *,
  {rate_sql('reached_products', 'sessions')} AS products_rate,
  {rate_sql('reached_product_detail', 'reached_products')} AS product_detail_rate,
  {rate_sql('reached_cart', 'reached_product_detail')} AS cart_rate,
  {rate_sql('reached_shipping', 'reached_cart')} AS shipping_rate,
  {rate_sql('reached_billing', 'reached_shipping')} AS billing_rate,
  {rate_sql('reached_thank_you', 'reached_billing')} AS thank_you_rate
FROM counts
"""


def funnel_counts_by_device(spark: SparkSession, root: str) -> DataFrame:
    """The landing-test funnel counts split by device type."""
    counts = lander_funnel_counts(lander_funnel_flags(read_web_tables(spark, root)), by_device=True)
    return counts.select("device_type", "segment", "sessions", *REACHED)


FUNNEL_COUNTS_BY_DEVICE_SQL = f"WITH {_FLAGS_SQL}, {_segment_counts_sql('device_type, ')} SELECT * FROM counts"


# Checkout pages of the all-traffic funnel; both versions of a page count.
CHECKOUT_PAGES = [
    ("products", [shop.PRODUCTS]),
    ("product_detail", [shop.PRODUCT_DETAIL, shop.PRODUCT_DETAIL_2]),
    ("cart", [shop.CART]),
    ("shipping", [shop.SHIPPING]),
    ("billing", [shop.BILLING, shop.BILLING_2]),
    ("thank_you", [shop.THANK_YOU]),
]


def device_checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly checkout funnel counts of all traffic by device: sessions that ever reached each page."""
    t = read_web_tables(spark, root)
    pop = t.sessions.select(SID, month_start("created_at").alias("month_start"), "device_type")
    flags = page_flags(pop, t.pageviews, [(f"f_{n}", urls) for n, urls in CHECKOUT_PAGES])
    names = [n for n, _ in CHECKOUT_PAGES]
    return step_counts(flags, ["month_start", "device_type"], [(n, f"f_{n}") for n in names]).select(
        "month_start", "device_type", "sessions", *names
    )


DEVICE_CHECKOUT_FUNNEL_SQL = """
WITH f AS (
  SELECT s.website_session_id, CAST(date_trunc('month', s.created_at) AS DATE) AS month_start, s.device_type,
    max(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS products,
    max(CASE WHEN p.pageview_url IN ('/product-detail', '/product-detail-2') THEN 1 ELSE 0 END) AS product_detail,
    max(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart,
    max(CASE WHEN p.pageview_url = '/shipping' THEN 1 ELSE 0 END) AS shipping,
    max(CASE WHEN p.pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS billing,
    max(CASE WHEN p.pageview_url = '/thank-you' THEN 1 ELSE 0 END) AS thank_you
  FROM website_sessions s LEFT JOIN website_pageviews p ON p.website_session_id = s.website_session_id
  GROUP BY 1, 2, 3
)
SELECT month_start, device_type, CAST(count(*) AS BIGINT) AS sessions,
  CAST(sum(coalesce(products, 0)) AS BIGINT) AS products, CAST(sum(coalesce(product_detail, 0)) AS BIGINT) AS product_detail,
  CAST(sum(coalesce(cart, 0)) AS BIGINT) AS cart, CAST(sum(coalesce(shipping, 0)) AS BIGINT) AS shipping,
  CAST(sum(coalesce(billing, 0)) AS BIGINT) AS billing, CAST(sum(coalesce(thank_you, 0)) AS BIGINT) AS thank_you
FROM f GROUP BY 1, 2
"""


def billing_page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """From each billing page version, per month of first view: sessions that reached thank-you and that ordered."""
    t = read_web_tables(spark, root)
    urls = [shop.BILLING, shop.BILLING_2, shop.THANK_YOU]
    per = (
        t.pageviews.where(F.col(URL).isin(urls))
        .groupBy(SID)
        .agg(
            F.min(F.when(F.col(URL) == shop.BILLING, F.col("created_at"))).alias("first_billing"),
            F.min(F.when(F.col(URL) == shop.BILLING_2, F.col("created_at"))).alias("first_billing_2"),
            F.max(F.when(F.col(URL) == shop.THANK_YOU, 1).otherwise(0)).alias("thank_you"),
        )
    )
    versions = per.select(
        SID,
        "thank_you",
        F.explode(
            F.array(
                F.struct(F.lit(shop.BILLING).alias(URL), F.col("first_billing").alias("first_view")),
                F.struct(F.lit(shop.BILLING_2).alias(URL), F.col("first_billing_2").alias("first_view")),
            )
        ).alias("v"),
    ).where(F.col("v.first_view").isNotNull())
    ordered = orders_by_session(t.orders).select(SID, F.lit(1).alias("ordered"))
    return (
        versions.join(ordered, SID, "left")
        .groupBy(month_start("v.first_view").alias("month_start"), F.col(f"v.{URL}").alias(URL))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("thank_you"), F.lit(0)).cast("long").alias("thank_you_sessions"),
            F.count("ordered").alias("ordering_sessions"),
        )
        .withColumn("billing_to_order_rate", rate("ordering_sessions", "sessions"))
    )


BILLING_PAGE_FUNNEL_SQL = f"""
WITH b AS (
  SELECT website_session_id, pageview_url, min(created_at) AS first_view FROM website_pageviews
  WHERE pageview_url IN ('/billing', '/billing-2') GROUP BY 1, 2
), agg AS (
  SELECT CAST(date_trunc('month', b.first_view) AS DATE) AS month_start, b.pageview_url,
    count(*) AS sessions,
    count(*) FILTER (WHERE b.website_session_id IN
      (SELECT website_session_id FROM website_pageviews WHERE pageview_url = '/thank-you')) AS thank_you_sessions,
    count(*) FILTER (WHERE b.website_session_id IN (SELECT website_session_id FROM web_orders)) AS ordering_sessions
  FROM b GROUP BY 1, 2
)
SELECT month_start, pageview_url, CAST(sessions AS BIGINT) AS sessions, CAST(thank_you_sessions AS BIGINT) AS thank_you_sessions,
       CAST(ordering_sessions AS BIGINT) AS ordering_sessions, {rate_sql('ordering_sessions', 'sessions')} AS billing_to_order_rate
FROM agg
"""
