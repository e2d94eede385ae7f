"""Visitor summaries, the page index and frequent paths against plain counts over all rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from rows import duck

from clickpath.plans import order_paths, page_index, reach
from clickpath.sources.tables import PAGEVIEWS_SCHEMA, read_table

EXACT_REACH = """
WITH s AS (
  SELECT CAST(created_at AS DATE) AS d, user_id,
    CASE WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand' WHEN utm_campaign = 'brand' THEN 'paid_brand'
         WHEN utm_source = 'social' THEN 'paid_social' WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
         WHEN utm_source IS NULL THEN 'direct' ELSE 'other' END AS c
  FROM website_sessions),
kinds AS (SELECT * FROM s UNION ALL SELECT d, user_id, 'all' FROM s),
ends AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
asked AS (SELECT day, unnest([1, 7, 28]) AS days FROM ends)
SELECT day, days, c, count(DISTINCT user_id) FROM asked JOIN kinds ON d <= day AND d > day - days GROUP BY 1, 2, 3
"""


def close(estimate: int, exact: int) -> bool:
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_of_rolling_ranges(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = reach.visitor_reach_any_range(spark, root).collect()
    got = {tuple(r)[:3]: r.visitors for r in rows}
    want = {tuple(r[:3]): r[3] for r in duck(root).execute(EXACT_REACH).fetchall()}
    assert len(rows) == len(got) and set(got) == set(want)
    assert all(close(got[k], exact) for k, exact in want.items())


def test_any_range_from_summaries_added_in_portions(spark, sf_mid, tmp_path):
    sessions = read_table(spark, sf_mid, "website_sessions")
    for part in ("website_session_id % 3 = 0", "website_session_id % 3 > 0", "website_session_id % 5 = 0"):
        summaries = reach.add_visitor_summaries(sessions.where(part), str(tmp_path / "summaries"))
    first, last = dt.date(2012, 5, 3), dt.date(2013, 9, 17)
    got = {r.channel: r.visitors for r in reach.reach_between(summaries, first, last).collect()}
    (exact,) = duck(sf_mid).execute("SELECT count(DISTINCT user_id) FROM website_sessions WHERE CAST(created_at AS DATE) BETWEEN ? AND ?", [first, last]).fetchone()
    assert close(got["all"], exact) and len(got) > 4


def test_funnels_of_odd_lists(spark):
    at = dt.datetime(2013, 1, 1)
    seen = {1: "ab", 2: "a", 3: "b", 32_768: "abc", 32_769: "ab", 100_000: "ac"}
    views = [(n, at, sid, page) for sid, pages in seen.items() for n, page in enumerate(pages * 2)]
    index = page_index.page_index(spark.createDataFrame(views, PAGEVIEWS_SCHEMA))
    lists = {"x": ["a", "b", "a", "c"], "y": ["never", "a"], "z": ["c"]}
    rows = {(r.funnel, r.step): (r.sessions, r.step_rate) for r in page_index.funnels_from_index(index, lists).collect()}
    assert rows == {("x", 1): (5, None), ("x", 2): (3, 0.6), ("x", 3): (3, 1.0), ("x", 4): (1, 0.3333), ("y", 1): (0, None), ("y", 2): (0, None), ("z", 1): (2, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_paths(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    con = duck(root)
    ordered = dict(con.execute("SELECT website_session_id, min(created_at) FROM web_orders GROUP BY 1").fetchall())
    paths = defaultdict(list)
    for sid, url, at in con.execute(
        "SELECT website_session_id, pageview_url, min(created_at) AS seen_at FROM website_pageviews GROUP BY 1, 2 ORDER BY seen_at, min((created_at, website_pageview_id))"
    ).fetchall():
        if sid not in ordered or at < ordered[sid]:
            paths[sid].append(url)
    every, buying = Counter(), Counter()
    variants = Counter((tuple(p), sid in ordered) for sid, p in paths.items())
    for (path, buys), n in variants.items():
        for size in range(2, len(path) + 1):
            for pages in combinations(path, size):
                every[pages] += n
                buying[pages] += n * buys
    total = sum(n for (_, buys), n in variants.items() if buys)
    want = {" > ".join(p): (n, every[p]) for p, n in buying.items() if n * 10 >= total}
    rows = order_paths.frequent_order_paths(spark, root).collect()
    assert {r.path: (r.ordering_sessions, r.sessions) for r in rows} == want and len(rows) == len(want) > 0
    assert all(abs(r.order_rate - r.ordering_sessions / r.sessions) <= 0.00005001 for r in rows)


def test_no_orders_no_paths(spark):
    views = spark.createDataFrame([(1, dt.datetime(2013, 1, 1), 1, "/a")], PAGEVIEWS_SCHEMA)
    paths = views.selectExpr("array(pageview_url) AS path", "false AS ordered", "1L AS sessions")
    assert order_paths.frequent_lists(paths).count() == 0
