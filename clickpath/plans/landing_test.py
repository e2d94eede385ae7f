"""Landing-page test readouts: old home page against the new lander for paid nonbrand traffic.

The chain is one lazy plan. The test start (first lander view id) and the
rollout point (last paid nonbrand session that still saw the home page) are
scalar subqueries, not numbers copied between statements.

The cohort is paid nonbrand sessions with a pageview whose id is at least the
start id and whose time is before the cohort end. A cohort session joins an
arm if it viewed that page at *any* time, so a session that saw both pages sits
in both arms; ``landing_page_assignment_first_view`` gives the stricter reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.functions.channels import is_paid_nonbrand
from clickpath.functions.ratios import rate
from clickpath.functions.stats import beta_win_probability_col, normal_p_value
from clickpath.operators.conversion import conversion_summary, with_orders
from clickpath.operators.experiments import (
    arm_first_view,
    arm_sessions,
    arm_views,
    exclusive_arms,
    first_view_id,
    last_session_with_view,
    sessions_after,
    test_cohort,
)
from clickpath.plans import shop
from clickpath.plans.sqltext import rate_sql
from clickpath.sources.tables import WebTables, read_web_tables

SID = "website_session_id"
URL = "pageview_url"


def _paid():
    return is_paid_nonbrand(shop.GSEARCH, shop.NONBRAND)


def _paid_before_cutoff():
    return _paid() & shop.BEFORE_CUTOFF.contains("created_at")


def _start(t: WebTables) -> DataFrame:
    return first_view_id(t.pageviews, shop.LANDER)


def _cohort(t: WebTables) -> DataFrame:
    return test_cohort(t.sessions, t.pageviews, _paid(), _start(t), shop.LANDER_COHORT_WINDOW)


def _arms(t: WebTables) -> DataFrame:
    return arm_sessions(_cohort(t), t.pageviews, [shop.HOME, shop.LANDER])


def _boundary(t: WebTables) -> DataFrame:
    return last_session_with_view(t.sessions, t.pageviews, _paid_before_cutoff(), shop.HOME)


# DuckDB reference pieces shared by the landing-test queries.
_COHORT_SQL = """
  start AS (SELECT min(website_pageview_id) AS s FROM website_pageviews WHERE pageview_url = '/lander-1'),
  cohort AS (
    SELECT p.website_session_id, min(p.website_pageview_id) AS first_pageview_id
    FROM website_pageviews p JOIN website_sessions s ON s.website_session_id = p.website_session_id
    WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
      AND p.created_at < TIMESTAMP '2012-07-28' AND p.website_pageview_id >= (SELECT s FROM start)
    GROUP BY 1
  ),
  assign AS (
    SELECT p.website_session_id, p.pageview_url FROM website_pageviews p
    WHERE p.pageview_url IN ('/home', '/lander-1')
      AND p.website_session_id IN (SELECT website_session_id FROM cohort)
  )"""

_CONVERSION_SQL = f"""
  conv AS (
    SELECT a.pageview_url, count(DISTINCT a.website_session_id) AS sessions, count(DISTINCT o.order_id) AS orders
    FROM (SELECT DISTINCT * FROM assign) a LEFT JOIN web_orders o ON o.website_session_id = a.website_session_id
    GROUP BY 1
  ),
  conv_rates AS (SELECT *, {rate_sql('orders', 'sessions')} AS conversion_rate,
                        (2 * CAST(orders AS HUGEINT) * 10000 + sessions) // (2 * CAST(sessions AS HUGEINT)) AS k
                 FROM conv)"""

_BOUNDARY_SQL = """
  boundary AS (
    SELECT max(s.website_session_id) AS b FROM website_sessions s
    WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
      AND s.website_session_id IN (SELECT website_session_id FROM website_pageviews WHERE pageview_url = '/home')
  ),
  later AS (
    SELECT count(*) AS later_sessions FROM website_sessions s
    WHERE s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
      AND s.website_session_id > (SELECT b FROM boundary)
  )"""


def lander_test_start(spark: SparkSession, root: str) -> DataFrame:
    """One row: the first pageview id of the new lander, over all traffic and dates."""
    return _start(read_web_tables(spark, root))


LANDER_TEST_START_SQL = """
SELECT min(website_pageview_id) AS start_pageview_id FROM website_pageviews WHERE pageview_url = '/lander-1'
"""


def lander_test_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Paid nonbrand sessions seen during the test, with each one's lowest qualifying pageview id."""
    return _cohort(read_web_tables(spark, root))


LANDER_TEST_COHORT_SQL = f"WITH {_COHORT_SQL} SELECT * FROM cohort"


def landing_page_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Cohort sessions tagged with each stored view of ``/home`` or ``/lander-1``, at any time."""
    t = read_web_tables(spark, root)
    return arm_views(_cohort(t), t.pageviews, [shop.HOME, shop.LANDER])


LANDING_PAGE_ASSIGNMENT_SQL = f"WITH {_COHORT_SQL} SELECT * FROM assign"


def landing_page_assignment_first_view(spark: SparkSession, root: str) -> DataFrame:
    """Cohort sessions tagged by the page of their first qualifying view, when it is a test page."""
    t = read_web_tables(spark, root)
    return arm_first_view(_cohort(t), t.pageviews, [shop.HOME, shop.LANDER])


LANDING_PAGE_ASSIGNMENT_FIRST_VIEW_SQL = f"""
WITH {_COHORT_SQL}
SELECT DISTINCT c.website_session_id, p.pageview_url
FROM cohort c JOIN website_pageviews p ON p.website_pageview_id = c.first_pageview_id
WHERE p.pageview_url IN ('/home', '/lander-1')
"""


def landing_page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders and conversion rate per landing-test arm."""
    t = read_web_tables(spark, root)
    return conversion_summary(with_orders(_arms(t), t.orders), [URL]).select(
        URL, "sessions", "orders", "conversion_rate"
    )


LANDING_PAGE_CONVERSION_SQL = f"""
WITH {_COHORT_SQL}, {_CONVERSION_SQL}
SELECT pageview_url, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders, conversion_rate
FROM conv_rates
"""


def last_control_session(spark: SparkSession, root: str) -> DataFrame:
    """One row: the highest paid nonbrand session id before the cutoff that viewed the home page."""
    return _boundary(read_web_tables(spark, root))


LAST_CONTROL_SESSION_SQL = f"WITH {_BOUNDARY_SQL} SELECT b AS last_control_session_id FROM boundary"


def post_rollout_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row: paid nonbrand sessions before the cutoff after the rollout point."""
    t = read_web_tables(spark, root)
    return sessions_after(t.sessions, _paid_before_cutoff(), _boundary(t))


POST_ROLLOUT_SESSIONS_SQL = f"WITH {_BOUNDARY_SQL} SELECT CAST(later_sessions AS BIGINT) AS sessions FROM later"


def _readout(t: WebTables) -> DataFrame:
    conv = conversion_summary(with_orders(_arms(t), t.orders), [URL])
    rates = conv.agg(
        F.max(F.when(F.col(URL) == shop.HOME, F.col("conversion_rate"))).alias("control_rate"),
        F.max(F.when(F.col(URL) == shop.LANDER, F.col("conversion_rate"))).alias("variant_rate"),
    )
    later = sessions_after(t.sessions, _paid_before_cutoff(), _boundary(t), "later_sessions")
    lift = F.col("variant_rate").cast("decimal(10,4)") - F.col("control_rate").cast("decimal(10,4)")
    return (
        _start(t)
        .crossJoin(rates)
        .crossJoin(_boundary(t))
        .crossJoin(later)
        .withColumn("lift_exact", lift)
        .withColumn("lift", F.col("lift_exact").cast("double"))
    )


def lander_test_incremental_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per-arm conversion, lift, rollout point and extra orders credited to the new lander since."""
    r = _readout(read_web_tables(spark, root))
    return r.select(
        "start_pageview_id",
        "control_rate",
        "variant_rate",
        "lift",
        "last_control_session_id",
        "later_sessions",
        (F.col("lift_exact") * F.col("later_sessions")).cast("double").alias("incremental_orders"),
    )


LANDER_TEST_INCREMENTAL_ORDERS_SQL = f"""
WITH {_COHORT_SQL}, {_CONVERSION_SQL}, {_BOUNDARY_SQL},
  arms AS (
    SELECT max(CASE WHEN pageview_url = '/home' THEN conversion_rate END) AS control_rate,
           max(CASE WHEN pageview_url = '/lander-1' THEN conversion_rate END) AS variant_rate,
           max(CASE WHEN pageview_url = '/home' THEN k END) AS kc,
           max(CASE WHEN pageview_url = '/lander-1' THEN k END) AS kv
    FROM conv_rates
  )
SELECT (SELECT s FROM start) AS start_pageview_id, control_rate, variant_rate, (kv - kc) / 10000.0 AS lift,
       (SELECT b FROM boundary) AS last_control_session_id, CAST(later_sessions AS BIGINT) AS later_sessions,
       ((kv - kc) * later_sessions) / 10000.0 AS incremental_orders
FROM arms, later
"""


def lander_incremental_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The test's extra orders turned into revenue with the average order value of post-rollout sessions."""
    t = read_web_tables(spark, root)
    r = _readout(t)
    later_orders = (
        t.orders.where(F.col("price_usd").isNotNull())
        .join(t.sessions.where(_paid_before_cutoff() & (F.col(SID) > _boundary(t).scalar())).select(SID), SID, "left_semi")
        .agg(
            (F.sum("price_usd").cast("double") / F.count(F.lit(1)).cast("double")).alias("average_order_value"),
        )
    )
    inc = (F.col("lift_exact") * F.col("later_sessions")).cast("double")
    return r.crossJoin(later_orders).select(
        "later_sessions",
        "lift",
        inc.alias("incremental_orders"),
        "average_order_value",
        (inc * F.col("average_order_value")).alias("incremental_revenue"),
    )


LANDER_INCREMENTAL_REVENUE_SQL = f"""
WITH {_COHORT_SQL}, {_CONVERSION_SQL}, {_BOUNDARY_SQL},
  arms AS (
    SELECT max(CASE WHEN pageview_url = '/home' THEN k END) AS kc,
           max(CASE WHEN pageview_url = '/lander-1' THEN k END) AS kv
    FROM conv_rates
  ),
  aov AS (
    SELECT CAST(sum(price_usd) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_order_value
    FROM web_orders o JOIN website_sessions s ON s.website_session_id = o.website_session_id
    WHERE o.price_usd IS NOT NULL AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
      AND s.created_at < TIMESTAMP '2012-11-27' AND s.website_session_id > (SELECT b FROM boundary)
  )
SELECT CAST(later_sessions AS BIGINT) AS later_sessions, (kv - kc) / 10000.0 AS lift,
       ((kv - kc) * later_sessions) / 10000.0 AS incremental_orders, average_order_value,
       (((kv - kc) * later_sessions) / 10000.0) * average_order_value AS incremental_revenue
FROM arms, later, aov
"""


def lander_test_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Landing-test conversion per device type and arm."""
    t = read_web_tables(spark, root)
    arms = _arms(t).join(t.sessions.select(SID, "device_type"), SID)
    return conversion_summary(with_orders(arms, t.orders), ["device_type", URL]).select(
        "device_type", URL, "sessions", "orders", "conversion_rate"
    )


LANDER_TEST_BY_DEVICE_SQL = f"""
WITH {_COHORT_SQL},
  a AS (SELECT DISTINCT a.website_session_id, a.pageview_url, s.device_type
        FROM assign a JOIN website_sessions s USING (website_session_id)),
  agg AS (
    SELECT a.device_type, a.pageview_url, count(DISTINCT a.website_session_id) AS sessions,
           count(DISTINCT o.order_id) AS orders
    FROM a LEFT JOIN web_orders o ON o.website_session_id = a.website_session_id GROUP BY 1, 2
  )
SELECT device_type, pageview_url, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       {rate_sql('orders', 'sessions')} AS conversion_rate
FROM agg
"""


def lander_test_daily_readout(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day cumulative sessions, orders and conversion per arm through the test window."""
    t = read_web_tables(spark, root)
    window = shop.LANDER_DAILY_WINDOW
    pop = t.sessions.where(_paid() & window.contains("created_at")).select(SID, F.to_date("created_at").alias("day"))
    arms = (
        t.pageviews.where(F.col(URL).isin(shop.HOME, shop.LANDER))
        .select(SID, F.col(URL).alias("arm"))
        .distinct()
    )
    daily = (
        with_orders(arms.join(pop, SID), t.orders)
        .groupBy("day", "arm")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("n_orders").alias("n_orders"))
    )
    first = dt.date.fromisoformat(window.start)
    last = dt.date.fromisoformat(window.end) - dt.timedelta(days=1)
    spark_ = t.sessions.sparkSession
    calendar = spark_.createDataFrame(
        [(first + dt.timedelta(days=i), arm) for i in range((last - first).days + 1) for arm in (shop.HOME, shop.LANDER)],
        "day date, arm string",
    )
    running = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(daily, ["day", "arm"], "left")
        .select(
            "day",
            "arm",
            F.sum(F.coalesce("n_sessions", F.lit(0))).over(running).cast("long").alias("cumulative_sessions"),
            F.sum(F.coalesce("n_orders", F.lit(0))).over(running).cast("long").alias("cumulative_orders"),
        )
        .withColumn("cumulative_rate", rate("cumulative_orders", "cumulative_sessions"))
    )


LANDER_TEST_DAILY_READOUT_SQL = f"""
WITH pop AS (
  SELECT website_session_id, CAST(created_at AS DATE) AS day FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at >= TIMESTAMP '2012-06-19' AND created_at < TIMESTAMP '2012-07-28'
), arms AS (
  SELECT DISTINCT p.website_session_id, p.pageview_url AS arm, pop.day
  FROM website_pageviews p JOIN pop USING (website_session_id) WHERE p.pageview_url IN ('/home', '/lander-1')
), cal AS (
  SELECT CAST(d AS DATE) AS day, arm
  FROM range(DATE '2012-06-19', DATE '2012-07-28', INTERVAL 1 DAY) r(d), (VALUES ('/home'), ('/lander-1')) v(arm)
), agg AS (
  SELECT c.day, c.arm, count(DISTINCT a.website_session_id) AS s, count(DISTINCT o.order_id) AS o
  FROM cal c LEFT JOIN arms a ON a.arm = c.arm AND a.day <= c.day
  LEFT JOIN web_orders o ON o.website_session_id = a.website_session_id
  GROUP BY 1, 2
)
SELECT day, arm, CAST(s AS BIGINT) AS cumulative_sessions, CAST(o AS BIGINT) AS cumulative_orders,
       {rate_sql('o', 's')} AS cumulative_rate
FROM agg
"""


def _exclusive_counts(t: WebTables) -> DataFrame:
    arms = exclusive_arms(_cohort(t), t.pageviews, shop.HOME, shop.LANDER)
    conv = with_orders(arms, t.orders)
    is_c, is_v = F.col("arm") == "control", F.col("arm") == "variant"
    bought = F.col("n_orders") > 0
    return conv.agg(
        F.count(F.when(is_c, 1)).alias("control_sessions"),
        F.count(F.when(is_c & bought, 1)).alias("control_converted"),
        F.count(F.when(is_v, 1)).alias("variant_sessions"),
        F.count(F.when(is_v & bought, 1)).alias("variant_converted"),
    )


def lander_test_significance(spark: SparkSession, root: str) -> DataFrame:
    """Two-proportion z-test of conversion, home page only against lander only."""
    t = read_web_tables(spark, root)
    c = _exclusive_counts(t)
    nc, nv = F.col("control_sessions").cast("double"), F.col("variant_sessions").cast("double")
    xc, xv = F.col("control_converted").cast("double"), F.col("variant_converted").cast("double")
    pooled = F.try_divide(xc + xv, nc + nv)
    ok = (nc > 0) & (nv > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(ok, F.try_divide(
        F.try_divide(xv, nv) - F.try_divide(xc, nc),
        F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), nc) + F.try_divide(F.lit(1), nv))),
    ))
    out = c.select(
        "control_sessions",
        "control_converted",
        "variant_sessions",
        "variant_converted",
        F.when(nc > 0, xc / nc).alias("control_rate"),
        F.when(nv > 0, xv / nv).alias("variant_rate"),
        z.alias("z"),
    )
    return out.withColumn("p_value", normal_p_value(F.col("z")))


def lander_win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Posterior probability that the lander converts better, with flat Beta priors."""
    t = read_web_tables(spark, root)
    c = _exclusive_counts(t)
    a_c = F.col("control_converted").cast("double") + 1
    b_c = (F.col("control_sessions") - F.col("control_converted")).cast("double") + 1
    a_v = F.col("variant_converted").cast("double") + 1
    b_v = (F.col("variant_sessions") - F.col("variant_converted")).cast("double") + 1
    return c.select(
        "control_sessions",
        "control_converted",
        "variant_sessions",
        "variant_converted",
        (a_v / (a_v + b_v) - a_c / (a_c + b_c)).alias("expected_lift"),
        beta_win_probability_col(a_c, b_c, a_v, b_v).alias("probability_variant_better"),
    )


#: Prior variance of the lift in conversion: lifts of about one percentage point are expected.
LIFT_VARIANCE = 0.0001


def lander_test_sequential_readout(spark: SparkSession, root: str) -> DataFrame:
    """Daily verdict on the landing-page test that stays valid however often it is read.

    A usual test errs more often the more days it is looked at. This one compares
    the lift so far with a mixture of possible lifts (a mixture sequential
    probability ratio test). Without a true lift, its p_value ever falls below
    5% in at most 5% of tests, on whatever day one stops.

    Sessions that saw only one of the pages count on the day they started, with
    their orders whenever placed.
    """
    t = read_web_tables(spark, root)
    window = shop.LANDER_DAILY_WINDOW
    pop = t.sessions.where(_paid() & window.contains("created_at")).select(SID, F.to_date("created_at").alias("day"))
    arms = with_orders(exclusive_arms(pop, t.pageviews, shop.HOME, shop.LANDER).join(pop, SID), t.orders)
    columns = {}
    for arm in ("control", "variant"):
        columns[f"{arm}_sessions"] = F.col("arm") == arm
        columns[f"{arm}_converted"] = (F.col("arm") == arm) & (F.col("n_orders") > 0)
    daily = arms.groupBy("day").agg(*[F.count_if(held).alias(name) for name, held in columns.items()])
    days = spark.sql(f"SELECT explode(sequence(DATE '{window.start}', DATE '{window.end}' - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select(F.to_date("day").alias("day")).join(daily, "day", "left")
    totals = totals.select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in columns])

    n_c, x_c, n_v, x_v = map(F.col, columns)
    pooled = F.try_divide(x_c + x_v, n_c + n_v)
    lift = F.try_divide(x_v, n_v) - F.try_divide(x_c, n_c)
    variance = pooled * (1 - pooled) * (F.try_divide(F.lit(1), n_c) + F.try_divide(F.lit(1), n_v))
    v, prior = F.col("v"), F.lit(LIFT_VARIANCE)
    ratio = F.log(v / (v + prior)) / 2 + F.col("d") * F.col("d") * prior / (2 * v * (v + prior))
    found = totals.withColumns({"v": variance, "d": lift}).withColumn("log_likelihood_ratio", F.when(v > 0, ratio).otherwise(0.0))
    p_value = F.min(F.least(F.lit(1.0), F.exp(-F.col("log_likelihood_ratio")))).over(so_far)
    return found.withColumn("p_value", p_value).drop("v", "d")


LANDER_TEST_SEQUENTIAL_READOUT_SQL = f"""
WITH pop AS (
  SELECT website_session_id AS sid, CAST(created_at AS DATE) AS day FROM website_sessions
  WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
    AND created_at >= TIMESTAMP '2012-06-19' AND created_at < TIMESTAMP '2012-07-28'
), arms AS (
  SELECT sid, day, bool_or(p.pageview_url = '/home') AS home, bool_or(p.pageview_url = '/lander-1') AS lander,
         sid IN (SELECT website_session_id FROM web_orders) AS ordered
  FROM pop JOIN website_pageviews p ON p.website_session_id = sid GROUP BY sid, day
), totals AS (
  SELECT CAST(d AS DATE) AS day,
    count(sid) FILTER (WHERE home AND NOT lander) AS control_sessions, count(sid) FILTER (WHERE home AND NOT lander AND ordered) AS control_converted,
    count(sid) FILTER (WHERE lander AND NOT home) AS variant_sessions, count(sid) FILTER (WHERE lander AND NOT home AND ordered) AS variant_converted
  FROM range(DATE '2012-06-19', DATE '2012-07-28', INTERVAL 1 DAY) r(d) LEFT JOIN arms ON arms.day <= d GROUP BY 1
), parts AS (
  SELECT *, variant_converted / variant_sessions - control_converted / control_sessions AS d,
    (control_converted + variant_converted) / (control_sessions + variant_sessions) AS p
  FROM totals
), spread AS (
  SELECT *, p * (1 - p) * (1 / control_sessions + 1 / variant_sessions) AS v FROM parts
), ratios AS (
  SELECT *, CASE WHEN control_sessions > 0 AND variant_sessions > 0 AND v > 0
    THEN ln(v / (v + {LIFT_VARIANCE})) / 2 + d * d * {LIFT_VARIANCE} / (2 * v * (v + {LIFT_VARIANCE})) ELSE 0 END AS log_likelihood_ratio
  FROM spread
)
SELECT *, min(least(1, exp(-log_likelihood_ratio))) OVER (ORDER BY day) AS p_value FROM ratios
"""
