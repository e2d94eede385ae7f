"""Approximate counts stay within their promised error of the exact counts."""

from __future__ import annotations

import os

import pytest
from rows import duck

from clickpath.plans import approx


def test_monthly_distinct_visitors_within_tolerance(spark, sf_mid):
    con = duck(sf_mid)
    got = {(r.month_start, r.utm_source): (r.visitors, r.sessions) for r in approx.approx_monthly_distinct_visitors(spark, sf_mid).collect()}
    want = {
        (a, b): (c, d)
        for a, b, c, d in con.execute(
            "SELECT CAST(date_trunc('month', created_at) AS DATE), utm_source, count(DISTINCT user_id), "
            "count(DISTINCT website_session_id) FROM website_sessions GROUP BY 1, 2"
        ).fetchall()
    }
    assert set(got) == set(want)
    for k, exact in want.items():
        for g, w in zip(got[k], exact):
            assert g == w if w <= 100 else abs(g - w) <= 0.05 * w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_sessions_by_channel_within_tolerance(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = approx.approx_daily_sessions_by_channel(spark, root).collect()
    got = {tuple(r)[:3]: (r.sessions, r.viewing_sessions, r.views) for r in rows}
    want = duck(root).execute(
        """
        WITH started AS (SELECT CAST(created_at AS DATE) AS day, utm_source, utm_campaign, website_session_id AS sid FROM website_sessions),
        rows AS (
          SELECT *, NULL AS viewing, NULL AS view FROM started
          UNION ALL
          SELECT CAST(p.created_at AS DATE), s.utm_source, s.utm_campaign, NULL, s.website_session_id, p.website_pageview_id
          FROM website_pageviews p JOIN website_sessions s USING (website_session_id))
        SELECT day, utm_source, utm_campaign, count(DISTINCT sid), count(DISTINCT viewing), count(DISTINCT view) FROM rows GROUP BY 1, 2, 3
        """
    ).fetchall()
    assert len(rows) == len(got) and set(got) == {w[:3] for w in want}
    for *key, sessions, viewing, views in want:
        found = got[tuple(key)]
        assert found[2] == views
        for g, w in zip(found, (sessions, viewing)):
            assert g == w if w <= 100 else abs(g - w) <= 0.05 * w


def test_top_pages_bounds(spark, sf_mid):
    con = duck(sf_mid)
    rows = approx.approx_top_pages(spark, sf_mid).collect()
    total = con.execute("SELECT count(*) FROM website_pageviews").fetchone()[0]
    exact = dict(con.execute("SELECT pageview_url, count(*) FROM website_pageviews GROUP BY 1").fetchall())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    names = {r.pageview_url for r in rows}
    assert len(rows) <= 10 and [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(abs(r.views - exact[r.pageview_url]) <= 0.001 * total for r in rows)
    assert all(u in names for u, c in exact.items() if c > tenth + 0.002 * total)
    assert all(exact[u] >= tenth - 0.002 * total for u in names)
