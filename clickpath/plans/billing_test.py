"""Billing-page test readouts: ``/billing`` against ``/billing-2``, all traffic.

``billing_revenue_per_session`` keeps the question's own measure: revenue per
*joined row* of billing views and orders, so a session with ``v`` views and ``n``
orders weighs ``v * max(n, 1)``. The pairs are counted per session, never built.
``billing_revenue_per_distinct_session`` is the per-session reading, and
``billing_test_significance`` tests per-session revenue.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of
from clickpath.functions.ratios import money_ratio
from clickpath.functions.stats import chi_square_p_value, student_t_p_value
from clickpath.operators.conversion import with_orders
from clickpath.operators.experiments import pair_revenue, pair_revenue_per_session
from clickpath.plans import shop
from clickpath.plans.landing_test import _cohort
from clickpath.plans.sqltext import money_sql
from clickpath.sources.tables import WebTables, read_web_tables

SID = "website_session_id"
URL = "pageview_url"
MONEY = "decimal(22,2)"
ARMS = [shop.BILLING, shop.BILLING_2]


def test_views(t: WebTables) -> DataFrame:
    """Stored billing views inside the test window, repeats kept."""
    return t.pageviews.where(F.col(URL).isin(ARMS) & shop.BILLING_TEST_WINDOW.contains("created_at")).select(
        SID, URL, "created_at"
    )


_TEST_VIEWS_SQL = """
  tv AS (
    SELECT website_session_id, pageview_url, created_at FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10'
  ),
  pairs AS (
    SELECT tv.pageview_url, tv.website_session_id, o.price_usd
    FROM tv LEFT JOIN web_orders o ON o.website_session_id = tv.website_session_id
  ),
  per_url AS (
    SELECT pageview_url, count(DISTINCT website_session_id) AS sessions, sum(price_usd) AS rev, count(*) AS n
    FROM pairs GROUP BY 1
  )"""


def billing_revenue_per_session(spark: SparkSession, root: str) -> DataFrame:
    """Per billing page during the test: distinct sessions and revenue per joined view-order row."""
    p = pair_revenue(test_views(read_web_tables(spark, root)), read_web_tables(spark, root).orders)
    return p.select(URL, "sessions", pair_revenue_per_session(p).alias("revenue_per_session"))


BILLING_REVENUE_PER_SESSION_SQL = f"""
WITH {_TEST_VIEWS_SQL}
SELECT pageview_url, CAST(sessions AS BIGINT) AS sessions, {money_sql('rev', 'n', 6)} AS revenue_per_session
FROM per_url
"""


def _recent_sessions(t: WebTables) -> DataFrame:
    return (
        t.pageviews.where(F.col(URL).isin(ARMS) & shop.BILLING_RECENT_WINDOW.contains("created_at"))
        .select(SID)
        .agg(F.count_distinct(SID).alias("recent_sessions"))
    )


def billing_test_revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per billing view for old and new page, the lift, and last month's credited revenue."""
    t = read_web_tables(spark, root)
    p = pair_revenue(test_views(t), t.orders)
    per = p.select(URL, money_ratio("pair_revenue", "pairs", 2, as_decimal=True).alias("rps"))
    arms = per.agg(
        F.max(F.when(F.col(URL) == shop.BILLING, F.col("rps"))).alias("c"),
        F.max(F.when(F.col(URL) == shop.BILLING_2, F.col("rps"))).alias("v"),
    )
    lift = F.col("v") - F.col("c")
    return arms.crossJoin(_recent_sessions(t)).select(
        F.col("c").cast("double").alias("control_revenue_per_session"),
        F.col("v").cast("double").alias("variant_revenue_per_session"),
        lift.cast("double").alias("lift"),
        "recent_sessions",
        (lift * F.col("recent_sessions")).cast("double").alias("increased_revenue"),
    )


BILLING_TEST_REVENUE_IMPACT_SQL = f"""
WITH {_TEST_VIEWS_SQL},
  r AS (SELECT pageview_url, {money_sql('rev', 'n', 2)} AS rps,
               (2 * CAST(round(rev * 100) AS HUGEINT) + n) // (2 * CAST(n AS HUGEINT)) AS cents
        FROM per_url WHERE rev IS NOT NULL),
  arms AS (
    SELECT (SELECT max(rps) FROM r WHERE pageview_url = '/billing') AS c,
           (SELECT max(rps) FROM r WHERE pageview_url = '/billing-2') AS v,
           (SELECT max(cents) FROM r WHERE pageview_url = '/billing') AS cc,
           (SELECT max(cents) FROM r WHERE pageview_url = '/billing-2') AS vc
  ),
  recent AS (
    SELECT count(DISTINCT website_session_id) AS recent_sessions FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at >= TIMESTAMP '2012-10-27' AND created_at <= TIMESTAMP '2012-11-27'
  )
SELECT c AS control_revenue_per_session, v AS variant_revenue_per_session, (vc - cc) / 100.0 AS lift,
       CAST(recent_sessions AS BIGINT) AS recent_sessions, ((vc - cc) * recent_sessions) / 100.0 AS increased_revenue
FROM arms, recent
"""


def _arm_sessions(t: WebTables, extra: list[Column] | None = None) -> DataFrame:
    cols = [SID, URL] + (extra or [])
    return test_views(t).select(*cols).distinct()


def billing_revenue_per_distinct_session(spark: SparkSession, root: str) -> DataFrame:
    """Per billing page: each session and each order counted once, revenue per session."""
    t = read_web_tables(spark, root)
    s = with_orders(_arm_sessions(t), t.orders)
    return (
        s.groupBy(URL)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("n_orders").alias("orders"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
        .withColumn("revenue_per_session", money_ratio("revenue", "sessions", 6))
    )


_DISTINCT_SQL = """
  tv AS (
    SELECT DISTINCT website_session_id, pageview_url{extra} FROM website_pageviews
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10'
  ),
  agg AS (
    SELECT {keys}, count(DISTINCT tv.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders,
           CAST(coalesce(sum(o.price_usd), 0) AS DECIMAL(22,2)) AS revenue
    FROM tv LEFT JOIN web_orders o ON o.website_session_id = tv.website_session_id GROUP BY {keys}
  )"""

BILLING_REVENUE_PER_DISTINCT_SESSION_SQL = f"""
WITH {_DISTINCT_SQL.format(extra='', keys='pageview_url')}
SELECT pageview_url, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders, revenue,
       {money_sql('revenue', 'sessions', 6)} AS revenue_per_session
FROM agg
"""


def billing_test_daily_readout(spark: SparkSession, root: str) -> DataFrame:
    """Per test day and billing page: sessions, their orders (any time), revenue and revenue per session."""
    t = read_web_tables(spark, root)
    s = with_orders(_arm_sessions(t, [day_of("created_at").alias("day")]), t.orders)
    return (
        s.groupBy("day", URL)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("n_orders").alias("orders"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
        .withColumn("revenue_per_session", money_ratio("revenue", "sessions", 6))
    )


BILLING_TEST_DAILY_READOUT_SQL = f"""
WITH {_DISTINCT_SQL.format(extra=', CAST(created_at AS DATE) AS day', keys='day, pageview_url')}
SELECT day, pageview_url, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders, revenue,
       {money_sql('revenue', 'sessions', 6)} AS revenue_per_session
FROM agg
"""


def _exclusive_billing(t: WebTables) -> DataFrame:
    seen = (
        test_views(t)
        .groupBy(SID)
        .agg(
            F.max(F.when(F.col(URL) == shop.BILLING, 1).otherwise(0)).alias("c"),
            F.max(F.when(F.col(URL) == shop.BILLING_2, 1).otherwise(0)).alias("v"),
        )
    )
    return seen.where(F.col("c") != F.col("v")).select(
        SID, F.when(F.col("c") == 1, "control").otherwise("variant").alias("arm")
    )


def billing_test_significance(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-test of per-session revenue, old billing page only against new only."""
    t = read_web_tables(spark, root)
    s = with_orders(_exclusive_billing(t), t.orders).withColumn("rev", F.col("revenue").cast("double"))
    is_c, is_v = F.col("arm") == "control", F.col("arm") == "variant"
    m = s.agg(
        F.count(F.when(is_c, 1)).alias("control_sessions"),
        F.count(F.when(is_v, 1)).alias("variant_sessions"),
        F.avg(F.when(is_c, F.col("rev"))).alias("control_mean"),
        F.avg(F.when(is_v, F.col("rev"))).alias("variant_mean"),
        F.var_samp(F.when(is_c, F.col("rev"))).alias("control_var"),
        F.var_samp(F.when(is_v, F.col("rev"))).alias("variant_var"),
    )
    nc, nv = F.col("control_sessions").cast("double"), F.col("variant_sessions").cast("double")
    ok = (F.col("control_sessions") >= 2) & (F.col("variant_sessions") >= 2)
    se2c, se2v = F.col("control_var") / nc, F.col("variant_var") / nv
    se = F.sqrt(se2c + se2v)
    t_stat = F.when(ok & (se > 0), (F.col("variant_mean") - F.col("control_mean")) / se)
    df = F.when(
        ok & (se > 0), F.pow(se2c + se2v, 2) / (F.pow(se2c, 2) / (nc - 1) + F.pow(se2v, 2) / (nv - 1))
    )
    out = m.select(
        "control_sessions",
        "variant_sessions",
        F.when(ok, F.col("control_mean")).alias("control_mean"),
        F.when(ok, F.col("variant_mean")).alias("variant_mean"),
        F.when(ok, F.col("control_var")).alias("control_var"),
        F.when(ok, F.col("variant_var")).alias("variant_var"),
        t_stat.alias("t"),
        df.alias("df"),
    )
    return out.withColumn("p_value", student_t_p_value(F.col("t"), F.col("df")))


def experiment_sample_ratio_check(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test that each page test split its exclusive viewers half and half."""
    from clickpath.operators.experiments import exclusive_arms

    t = read_web_tables(spark, root)
    lander = exclusive_arms(_cohort(t), t.pageviews, shop.HOME, shop.LANDER).withColumn("test_name", F.lit("lander"))
    billing = _exclusive_billing(t).withColumn("test_name", F.lit("billing"))
    names = spark.createDataFrame([("lander",), ("billing",)], "test_name string")
    counts = (
        lander.unionByName(billing)
        .groupBy("test_name")
        .agg(
            F.count(F.when(F.col("arm") == "control", 1)).alias("control_sessions"),
            F.count(F.when(F.col("arm") == "variant", 1)).alias("variant_sessions"),
        )
    )
    c = names.join(counts, "test_name", "left").fillna(0, subset=["control_sessions", "variant_sessions"])
    n = (F.col("control_sessions") + F.col("variant_sessions")).cast("double")
    half = n / 2
    chi = F.when(
        n > 0, (F.pow(F.col("control_sessions") - half, 2) + F.pow(F.col("variant_sessions") - half, 2)) / half
    )
    return c.select("test_name", "control_sessions", "variant_sessions", chi.alias("chi_square")).withColumn(
        "p_value", chi_square_p_value(F.col("chi_square"))
    )


def billing_lift_bootstrap_interval(
    spark: SparkSession, root: str, replicates: int = 200, seed: int = 7, level: float = 0.95
) -> DataFrame:
    """Poisson-bootstrap interval for the per-session revenue lift of the new billing page.

    Each session of the two exclusive arms is drawn ``Poisson(1)`` times in each
    replicate, from a hash of (seed, replicate, session id), so the draw does not
    depend on partitioning or on task retries. Weighted sums per (replicate, arm)
    are aggregated in Spark; only ``replicates`` lifts reach the final quantile.
    In a small test, some replicates draw no session of an arm and have no lift;
    the column replicates tells how many had one.
    """
    t = read_web_tables(spark, root)
    s = with_orders(_exclusive_billing(t), t.orders).select(SID, "arm", F.col("revenue").cast("double").alias("rev"))
    reps = s.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    u = (F.abs(F.xxhash64(F.lit(seed), F.col("replicate"), F.col(SID))) % (1 << 53)).cast("double") / float(1 << 53)
    # Poisson(1) cumulative probabilities P(K <= k) for k = 0..8, for inverse-transform draws.
    cdf = [math.exp(-1.0) * sum(1.0 / math.factorial(j) for j in range(k + 1)) for k in range(9)]
    w = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        w = F.when(u < cdf[k], F.lit(k)).otherwise(w)
    weighted = reps.withColumn("w", w)
    is_v = F.col("arm") == "variant"
    per = weighted.groupBy("replicate").agg(
        F.try_divide(F.sum(F.when(is_v, F.col("w") * F.col("rev"))), F.sum(F.when(is_v, F.col("w")))).alias("v"),
        F.try_divide(F.sum(F.when(~is_v, F.col("w") * F.col("rev"))), F.sum(F.when(~is_v, F.col("w")))).alias("c"),
    )
    alpha = (1 - level) / 2
    point = s.agg(
        F.avg(F.when(F.col("arm") == "control", F.col("rev"))).alias("control_revenue_per_session"),
        F.avg(F.when(is_v, F.col("rev"))).alias("variant_revenue_per_session"),
    ).withColumn("lift", F.col("variant_revenue_per_session") - F.col("control_revenue_per_session"))
    bounds = per.agg(
        F.percentile(F.col("v") - F.col("c"), alpha).alias("lift_low"),
        F.percentile(F.col("v") - F.col("c"), 1 - alpha).alias("lift_high"),
        F.count(F.col("v") - F.col("c")).alias("replicates"),
    )
    return point.crossJoin(bounds).withColumn("level", F.lit(level))


def billing_lift_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lift per visitor of the new billing page, raw and less the noise that earlier visits explain.

    Visitors who came often before the test tend to spend differently during it,
    and chance deals them unevenly to the pages. Regressing revenue on the number
    of sessions before the test takes that out, without moving the lift itself on
    average. Both fits are computed from sums per arm, so no matrix of visitors is
    built. Visitors who saw both pages are left out.
    """
    t = read_web_tables(spark, root)
    owners = t.sessions.select(SID, "user_id", "created_at")
    seen = test_views(t).groupBy(SID).agg(*[F.max((F.col(URL) == page).cast("int")).alias(arm) for arm, page in (("c", ARMS[0]), ("v", ARMS[1]))])
    spent = with_orders(seen.join(owners.select(SID, "user_id"), SID), t.orders).groupBy("user_id").agg(F.max("c").alias("c"), F.max("v").alias("v"), F.sum("revenue").cast("double").alias("y"))
    start = F.lit(shop.BILLING_TEST_WINDOW.start).cast("timestamp_ntz")
    earlier = owners.where(F.col("created_at") <= start).groupBy("user_id").agg(F.count(F.lit(1)).alias("x"))
    visitors = spent.where("c != v").join(earlier, "user_id", "left").select("v", "y", F.coalesce("x", F.lit(0)).cast("double").alias("x"))

    sums = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("y"), F.avg("x").alias("x"), F.regr_syy("y", "x").alias("yy"), F.regr_sxx("y", "x").alias("xx"), F.regr_sxy("y", "x").alias("xy")]
    arms = visitors.groupBy("v").agg(F.struct(*sums).alias("s"))
    both = arms.agg(F.max(F.when(F.col("v") == 0, F.col("s"))).alias("c"), F.max(F.when(F.col("v") == 1, F.col("s"))).alias("v"))
    n_c, n_v = (F.coalesce(F.col(f"{arm}.n"), F.lit(0)) for arm in "cv")
    within = lambda name: F.col(f"c.{name}") + F.col(f"v.{name}")
    fit = both.select(
        n_c.alias("control_visitors"),
        n_v.alias("variant_visitors"),
        (F.col("v.y") - F.col("c.y")).alias("raw_lift"),
        (F.col("v.x") - F.col("c.x")).alias("dx"),
        (1 / F.col("c.n") + 1 / F.col("v.n")).alias("share"),
        *[within(name).alias(name) for name in ("yy", "xx", "xy")],
    )
    n = F.col("control_visitors") + F.col("variant_visitors")
    error = lambda rest, free, share: F.when(free > 0, F.sqrt(F.greatest(rest, F.lit(0.0)) / free * share))
    slope, varies = F.col("xy") / F.col("xx"), F.col("xx") > 0
    raw_error = error(F.col("yy"), n - 2, F.col("share"))
    adjusted_error = error(F.col("yy") - F.col("xy") * slope, n - 3, F.col("share") + F.col("dx") * F.col("dx") / F.col("xx"))
    return fit.select(
        "control_visitors",
        "variant_visitors",
        "raw_lift",
        raw_error.alias("raw_error"),
        F.when(varies, F.col("raw_lift") - slope * F.col("dx")).otherwise(F.col("raw_lift")).alias("adjusted_lift"),
        F.when(varies, adjusted_error).otherwise(raw_error).alias("adjusted_error"),
    )
