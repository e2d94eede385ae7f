"""Ordered-view operators against brute force on built sessions, including a heavy one."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickpath.operators.sequence import distinct_views, sliced, with_high_water, with_successor

T0 = dt.datetime(2013, 2, 1, 0, 0, 0)


def _views():
    # Made-up views: a heavy session spread over many hours, ties on created_at, and short sessions.
    rng = random.Random(3)
    rows, pid = [], 1
    for i in range(400):
        rows.append((pid, T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 30)), 1, f"/p{rng.randrange(5)}"))
        pid += 1
    for sid in range(2, 40):
        start = T0 + dt.timedelta(hours=rng.randrange(0, 48), minutes=59)
        for k in range(rng.randrange(1, 5)):
            rows.append((pid, start + dt.timedelta(seconds=30 * (k // 2)), sid, f"/q{k}"))  # pairs share a time
            pid += 1
    rows.append(rows[5])  # an exact double delivery
    return rows


@pytest.fixture
def many_slices(spark):
    """Keep small tables in several slices, so that the heavy session is cut."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_successor_matches_brute_force(spark, many_slices):
    rows = _views()
    df = distinct_views(spark.createDataFrame(rows, "website_pageview_id bigint, created_at timestamp_ntz, website_session_id bigint, pageview_url string"))
    assert sliced(df, "website_session_id", "created_at").where("website_session_id = 1").select("_slice").distinct().count() > 1
    got = {r.website_pageview_id: (r.next_id, r.next_url) for r in with_successor(df).collect()}
    by_session = {}
    for pid, at, sid, url in set(rows):
        by_session.setdefault(sid, []).append((at, pid, url))
    want = {}
    for seq in by_session.values():
        seq.sort()
        for (a, p, u), nxt in zip(seq, seq[1:] + [None]):
            want[p] = (None, None) if nxt is None else (nxt[1], nxt[2])
    assert got == want


def test_slices_do_not_grow_with_the_table(spark):
    rows = spark.range(0, 300_000, 1, 4).selectExpr("id % 7 AS key", "id")
    slices = sliced(rows, "key", "id").groupBy("_slice").agg(F.count("*").alias("n"), F.min(F.struct("key", "id")).alias("lo"), F.max(F.struct("key", "id")).alias("hi"))
    found = slices.orderBy("_slice").collect()
    assert sum(r.n for r in found) == 300_000
    assert max(r.n for r in found) <= 65_536
    assert all(a.hi < b.lo for a, b in zip(found, found[1:]))


def test_high_water_matches_brute_force_with_sparse_ids(spark, many_slices):
    rng = random.Random(5)
    ids = list(range(1, 300)) + [10**12 + i for i in range(50)]  # a dense block and a far cluster
    times = [T0 + dt.timedelta(minutes=rng.randrange(0, 10_000)) for _ in ids]
    df = spark.createDataFrame(list(zip(ids, times)), "id bigint, at timestamp_ntz")
    got = {r.id: r.high_water for r in with_high_water(df, "id", "at").collect()}
    best, want = None, {}
    for i, t in sorted(zip(ids, times)):
        want[i] = best
        best = t if best is None else max(best, t)
    assert got == want
