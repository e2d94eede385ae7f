"""Adjusted lifts and Shapley credits against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from clickpath.plans.acquisition import shapley_channel_credit
from clickpath.plans.billing_test import billing_lift_adjusted
from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA

DAY = dt.timedelta(days=1)
TAGS = {"paid_nonbrand": ("gsearch", "nonbrand"), "paid_social": ("social", "pilot"), "direct": (None, None), "other": ("bsearch", None)}


def write(spark, folder, sessions, views, orders) -> str:
    rows = [(sid, at, user, 0, *TAGS[channel], None, None, None) for sid, at, user, channel in sessions]
    spark.createDataFrame(rows, SESSIONS_SCHEMA).write.parquet(f"{folder}/website_sessions.parquet")
    spark.createDataFrame([(n, *v) for n, v in enumerate(views)], PAGEVIEWS_SCHEMA).write.parquet(f"{folder}/website_pageviews.parquet")
    rows = [(n, at, sid, None, 1, 1, price, None) for n, (at, sid, price) in enumerate(orders)]
    spark.createDataFrame(rows, ORDERS_SCHEMA).write.parquet(f"{folder}/web_orders.parquet")
    return str(folder)


def least_squares(columns: list[np.ndarray], y: np.ndarray) -> tuple[float, float]:
    """Coefficient of the second column and its standard error."""
    a = np.column_stack(columns)
    fit, *_ = np.linalg.lstsq(a, y, rcond=None)
    rest = y - a @ fit
    return fit[1], math.sqrt(rest @ rest / (len(y) - a.shape[1]) * np.linalg.inv(a.T @ a)[1, 1])


@pytest.mark.parametrize("repeat_visits", [True, False])
def test_adjusted_lift_is_that_of_a_regression(spark, tmp_path, repeat_visits):
    rng, start = random.Random(2), dt.datetime(2012, 9, 10)
    sessions, views, orders, people = [], [], [], []
    for user in range(120):
        x, arm = rng.randrange(5) if repeat_visits else 1, rng.randrange(2)
        sessions += [(1000 * user + k, start - k * DAY, user, "direct") for k in range(x)]
        sid = 1000 * user + 900
        sessions.append((sid, start + 5 * DAY, user, "direct"))
        views += [(start + 5 * DAY, sid, ("/billing", "/billing-2")[arm])] * rng.randint(1, 2)
        price = Decimal(10 * x + 4 * arm + rng.randrange(9)) if rng.random() < 0.7 else None
        orders.append((start + 6 * DAY, sid, price))
        if user % 10 == 0:
            views.append((start + 6 * DAY, sid, ("/billing-2", "/billing")[arm]))  # saw both pages
        else:
            people.append((arm, x, float(price or 0)))
    (row,) = billing_lift_adjusted(spark, write(spark, tmp_path, sessions, views, orders)).collect()
    arm, x, y = np.array(people).T
    raw = least_squares([np.ones(len(y)), arm], y)
    adjusted = least_squares([np.ones(len(y)), arm, x], y) if repeat_visits else raw
    assert (row.control_visitors, row.variant_visitors) == ((arm == 0).sum(), (arm == 1).sum())
    assert tuple(row)[2:] == pytest.approx((*raw, *adjusted))
    assert not repeat_visits or row.adjusted_error < row.raw_error


def test_a_missing_arm_gives_no_lift(spark, tmp_path):
    at = dt.datetime(2012, 10, 1)
    root = write(spark, tmp_path, [(1, at, 1, "direct"), (2, at, 2, "direct")], [(at, 1, "/billing"), (at, 2, "/billing")], [(at, 1, Decimal(5))])
    assert tuple(billing_lift_adjusted(spark, root).first()) == (2, 0, None, None, None, None)


def test_credits_average_over_all_sequences(spark, tmp_path):
    rng, start = random.Random(8), dt.datetime(2013, 1, 1)
    sessions = [(n, start + rng.randrange(30) * DAY, n % 40, rng.choice(list(TAGS))) for n in range(160)]
    orders = [(s[1] + dt.timedelta(hours=1), s[0], rng.choice([None, Decimal("19.99"), Decimal(50)])) for s in rng.sample(sessions, 60)]
    sets = []
    for at, sid, price in orders:
        user = sessions[sid][2]
        sets.append(({s[3] for s in sessions if s[2] == user and s[1] <= at}, float(price or 0)))
    want = defaultdict(lambda: [0.0, 0.0])
    for sequence in permutations(TAGS):
        for n, channel in enumerate(sequence):
            for channels, price in sets:
                if channel in channels and channels <= set(sequence[: n + 1]):
                    want[channel][0] += 1 / 24
                    want[channel][1] += price / 24
    got = {r.channel: list(r)[1:] for r in shapley_channel_credit(spark, write(spark, tmp_path, sessions, [(start, 0, "/home")], orders)).collect()}
    assert set(got) == set(want) and all(got[c] == pytest.approx(want[c]) for c in want)
