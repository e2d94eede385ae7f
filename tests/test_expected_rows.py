"""The eight business questions on twelve made-up sessions, against rows worked out by hand.

Each session shows one case: skipped steps, both test pages, two orders, a
repeated view, a session a second past a window's end.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickpath.plans import billing_test, funnels, landing_test, traffic
from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA

SESSIONS = [
    ("2011-06-15 00:00:00", "gsearch", "brand", "desktop", "g", "/home", ""),
    ("2012-06-19 00:00:00", "gsearch", "nonbrand", "desktop", "g", "/lander-1 /products /product-detail /cart /shipping /billing /thank-you", "50.00 30.00"),
    ("2012-06-20 00:00:00", "gsearch", "nonbrand", "mobile", "g", "/home /cart", ""),
    ("2012-06-21 00:00:00", "gsearch", "nonbrand", "desktop", "g", "/lander-1 /home", ""),
    ("2012-07-01 00:00:00", "gsearch", "nonbrand", "tablet", "g", "", ""),
    ("2012-07-28 00:00:00", "gsearch", "nonbrand", "desktop", "g", "/home", ""),
    ("2012-07-28 00:00:01", "gsearch", "nonbrand", "desktop", "g", "/lander-1", ""),
    ("2012-09-10 00:00:00", None, None, "desktop", None, "/billing", "99.00"),
    ("2012-10-27 00:00:00", None, None, "mobile", "g", "/billing-2 /billing-2", "60.00"),
    ("2012-10-28 00:00:00", "bsearch", "brand", "desktop", "b", "/billing-2", ""),
    ("2012-11-01 00:00:00", "social", "pilot", "mobile", "s", "/billing", ""),
    ("2012-11-27 00:00:00", "gsearch", "brand", "desktop", "g", "/billing", ""),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    sessions, views, orders = [], [], []
    for sid, (start, source, campaign, device, referrer, urls, prices) in enumerate(SESSIONS):
        at = dt.datetime.fromisoformat(start)
        sessions.append((sid, at, None, None, source, campaign, None, device, referrer))
        views += [(10 * sid + i, at + dt.timedelta(minutes=i), sid, url) for i, url in enumerate(urls.split())]
        orders += [(10 * sid + i, at, sid, None, None, None, Decimal(p), None) for i, p in enumerate(prices.split())]
    for name, rows, schema in (("website_sessions", sessions, SESSIONS_SCHEMA), ("website_pageviews", views, PAGEVIEWS_SCHEMA), ("web_orders", orders, ORDERS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


CASES = [
    (traffic.gsearch_monthly_trend, [(6, 4, 2, 0.5), (7, 3, 0, 0.0)]),
    (traffic.channel_catalog, [("gsearch", "brand", "g"), ("gsearch", "nonbrand", "g"), ("bsearch", "brand", "b"), ("social", "pilot", "s"), (None, None, "g"), (None, None, None)]),
    (traffic.channel_monthly_trend, [(6, 4, 0, 0, 0), (7, 3, 0, 0, 0), (9, 0, 0, 1, 0), (10, 0, 1, 0, 1), (11, 0, 0, 0, 0)]),
    (landing_test.lander_test_start, [(10,)]),
    (landing_test.lander_test_cohort, [(1, 10), (2, 20), (3, 30)]),
    (landing_test.landing_page_assignment, [(1, "/lander-1"), (2, "/home"), (3, "/lander-1"), (3, "/home")]),
    (landing_test.landing_page_conversion, [("/home", 2, 0, 0.0), ("/lander-1", 2, 2, 1.0)]),
    (landing_test.last_control_session, [(5,)]),
    (landing_test.post_rollout_sessions, [(1,)]),
    (funnels.funnel_flags, [(1, 0, 1, 1, 1, 1, 1, 1, 1), (2, 1, 0, 0, 0, 1, 0, 0, 0), (3, 1, 1, 0, 0, 0, 0, 0, 0), (4, 0, 0, 0, 0, 0, 0, 0, 0), (5, 1, 0, 0, 0, 0, 0, 0, 0)]),
    (billing_test.billing_revenue_per_session, [("/billing", 1, None), ("/billing-2", 2, 40.0)]),
]


@pytest.mark.parametrize(("question", "rows"), CASES, ids=[f.__name__ for f, _ in CASES])
def test_expected_rows(spark, root, question, rows):
    got = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in question(spark, root).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_funnel_and_its_flags(spark, root, tmp_path):
    counts = {r.segment: r[1:8] for r in funnels.lander_test_funnel(spark, root, str(tmp_path / "flags")).collect()}
    assert counts == {"from_home_page": (3, 0, 0, 1, 0, 0, 0), "from_lander_page": (1,) * 7, None: (1, 0, 0, 0, 0, 0, 0)}
    assert spark.read.parquet(str(tmp_path / "flags")).count() == 5


def test_channel_list_is_kept(spark, root, tmp_path):
    traffic.channel_monthly_trend(spark, root, str(tmp_path / "channels"))
    assert spark.read.parquet(str(tmp_path / "channels")).count() == 6


def test_empty_test_gives_null_statistics(spark, root, tmp_path):
    for name in ("website_sessions", "website_pageviews", "web_orders"):
        spark.read.parquet(f"{root}/{name}.parquet").where("created_at < '2012-01-01'").write.parquet(f"{tmp_path}/{name}.parquet")
    (row,) = landing_test.lander_test_significance(spark, str(tmp_path)).collect()
    assert (row.control_sessions, row.z, row.p_value) == (0, None, None)


def test_interval_of_a_tiny_billing_test(spark, root):
    """One control and two variant sessions: many resamples miss an arm and don't count."""
    (row,) = billing_test.billing_lift_bootstrap_interval(spark, root).collect()
    assert (row.control_revenue_per_session, row.variant_revenue_per_session, row.lift) == (0.0, 30.0, 30.0)
    assert 0 < row.replicates < 200 and 0 <= row.lift_low <= 30 <= row.lift_high <= 60
