"""Planted outages and spikes are found, ordinary days are not."""

from __future__ import annotations

import datetime as dt

from clickpath.plans.anomalies import traffic_anomaly_days, unusual_days


def test_planted_days(spark):
    first = dt.date(2013, 1, 1)
    # Made-up counts: a weekly rhythm, a day without any tracking, a day without orders, a spike.
    rows = [("paid", first + dt.timedelta(days=i), 400 + 50 * (i % 7) + i % 3, 40) for i in range(100) if i != 60]
    rows[80] = (*rows[80][:3], 0)
    rows[90] = (*rows[90][:2], 3000, 300)
    found = {(r.day, r.measure) for r in unusual_days(spark.createDataFrame(rows, "channel string, day date, sessions long, orders long")).collect()}
    assert found == {(first + dt.timedelta(days=60), "sessions"), (rows[80][1], "orders"), (rows[90][1], "sessions")}


def test_few_days_stand_out(spark, sf_mid):
    assert traffic_anomaly_days(spark, sf_mid).count() < 60
