"""Model-based analyses: brute-force check of the Markov solve, held-out forecast accuracy, stable scores."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from clickpath.operators.attribution import (
    BASE,
    CONVERSION,
    NULL,
    START,
    conversion_probabilities,
    journey_steps,
    removal_graphs,
    transition_counts,
)

T0 = dt.datetime(2013, 5, 1, 8, 0, 0)


def _journeys():
    # Made-up visitors: (user, session, minutes after T0, channel, ordered).
    rows = [
        (1, 101, 0, "a", False), (1, 102, 90, "b", False), (1, 103, 300, "a", True), (1, 104, 400, "c", True),
        (2, 201, 0, "b", False), (2, 202, 10, "b", False),
        (3, 301, 0, "c", True),
        (4, 401, 5, "a", False), (4, 402, 5, "c", False),  # same start time: lower id first
        (5, 501, 0, "a", False), (5, 502, 30, "b", True),
    ]
    # One visitor with many sessions over many hours (a crawler cookie).
    rows += [(6, 600 + i, 17 * i, "abc"[i % 3], i == 59) for i in range(60)]
    return rows


def _brute_force(rows, channels):
    by_user = defaultdict(list)
    for u, s, m, c, o in rows:
        by_user[u].append((m, s, c, o))
    counts = defaultdict(float)
    for seq in by_user.values():
        seq.sort()
        path = []
        converted = False
        for _, _, c, o in seq:
            path.append(c)
            if o:
                converted = True
                break
        counts[(START, path[0])] += 1
        for a, b in zip(path, path[1:]):
            counts[(a, b)] += 1
        counts[(path[-1], CONVERSION if converted else NULL)] += 1

    def prob(removed):
        edges = defaultdict(float)
        for (a, b), w in counts.items():
            if a == removed:
                continue
            edges[(a, NULL if b == removed else b)] += w
        out = defaultdict(float)
        for (a, _), w in edges.items():
            out[a] += w
        x = defaultdict(float)
        x[CONVERSION] = 1.0
        for _ in range(5000):
            x = defaultdict(float, {CONVERSION: 1.0, **{a: sum(w / out[a] * x[b] for (s, b), w in edges.items() if s == a) for a in out}})
        return x[START]

    return {BASE: prob(None), **{c: prob(c) for c in channels}}


def test_markov_solve_matches_brute_force(spark):
    rows = _journeys()
    df = spark.createDataFrame(
        [(u, s, T0 + dt.timedelta(minutes=m), c, o) for u, s, m, c, o in rows],
        "user_id bigint, website_session_id bigint, created_at timestamp_ntz, channel string, ordered boolean",
    )
    sessions = df.select("user_id", "website_session_id", "created_at", "channel")
    converting = df.where("ordered").select("website_session_id")
    steps = journey_steps(sessions, converting)
    probs = {r.graph: r.conversion_probability for r in conversion_probabilities(removal_graphs(transition_counts(steps), ["a", "b", "c"])).collect()}
    want = _brute_force(rows, ["a", "b", "c"])
    assert set(probs) == set(want)
    for k, v in want.items():
        assert probs[k] == pytest.approx(v, abs=1e-9)
