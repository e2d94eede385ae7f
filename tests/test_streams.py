"""Live monitors after stops, repeats and unfinished batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA
from clickpath.streaming import monitors
from clickpath.streaming.carts import abandoned_carts

T0 = dt.datetime(2013, 1, 1)


def _orders(spark, ids):
    rows = [(i, T0 + dt.timedelta(hours=i), i, None, 1, 1, Decimal("10.00"), None) for i in ids]
    return spark.createDataFrame(rows, ORDERS_SCHEMA).coalesce(1)


def _total(table):
    return sum(r.orders for r in table.collect())


def test_unfinished_batch_is_run_again(spark, tmp_path):
    source, out = str(tmp_path / "orders"), str(tmp_path / "monitor")
    _orders(spark, range(20)).write.parquet(source)
    # What a batch leaves that was stopped after some of its rows were written.
    _orders(spark, range(5)).write.parquet(f"{out}/counted/batch=0/attempt=a-stopped")
    assert _total(monitors.daily_order_revenue(spark, source, out)) == 20
    _orders(spark, range(15, 30)).write.mode("append").parquet(source)  # some rows again, then new ones
    _orders(spark, range(20, 22)).write.parquet(f"{out}/counted/batch=1/attempt=a-stopped")
    assert _total(monitors.daily_order_revenue(spark, source, out)) == 30
    assert _total(monitors.daily_order_revenue(spark, source, out)) == 30


def test_stopped_write_loses_nothing(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "orders"), str(tmp_path / "monitor")
    _orders(spark, range(20)).write.parquet(source)
    with monkeypatch.context() as patch:
        patch.setattr(monitors, "day_of", lambda c: 1 / 0)  # fails after the counted rows are written
        with pytest.raises(Exception):
            monitors.daily_order_revenue(spark, source, out)
    assert _total(monitors.daily_order_revenue(spark, source, out)) == 20


def test_session_table_has_one_row_per_session(spark, tmp_path):
    source, out = str(tmp_path / "views"), str(tmp_path / "monitor")
    for part in (["/home", "/cart"], ["/cart", "/thank-you"]):
        start = 10 * len(part) + (part[0] == "/cart") * 10
        rows = [(start + i, T0 + dt.timedelta(minutes=start + i), sid, url) for i, (sid, url) in enumerate(zip((1, 2_000_000), part))]
        spark.createDataFrame(rows, PAGEVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        result = monitors.session_page_flags(spark, source, out)
    rows = {r.website_session_id: (r.saw_home, r.saw_cart, r.saw_thank_you) for r in monitors.session_flag_table(spark, out).collect()}
    assert result.count() == len(rows) == 2
    assert rows == {1: (1, 1, 0), 2_000_000: (0, 1, 1)}


def test_only_final_hours_are_returned(spark, tmp_path):
    source, out = str(tmp_path / "sessions"), str(tmp_path / "monitor")
    rows = [(i, T0 + dt.timedelta(hours=i), 1, 0, "gsearch", None, None, None, None) for i in range(30)]
    spark.createDataFrame(rows, SESSIONS_SCHEMA).coalesce(1).write.parquet(source)
    hours = lambda **ended: sorted(r.hour_start for r in monitors.hourly_sessions_by_source(spark, source, out, **ended).collect())
    assert hours() == [T0 + dt.timedelta(hours=i) for i in range(5)]
    assert len(hours(ended=True)) == 30


def test_carts_are_reported_corrected_and_withdrawn(spark, tmp_path):
    views, orders, out = (str(tmp_path / name) for name in ("views", "orders", "monitor"))
    minute = lambda n: T0 + dt.timedelta(minutes=n)

    def deliver(seen, bought=()):
        rows = [(i, minute(at), sid, url) for i, at, sid, url in seen]
        spark.createDataFrame(rows, PAGEVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(views)
        rows = [(i, minute(at), sid, None, 1, 1, None, None) for i, at, sid in bought]
        spark.createDataFrame(rows, ORDERS_SCHEMA).coalesce(1).write.mode("append").parquet(orders)
        return {(r.website_session_id, r.cart_at, r.last_page) for r in abandoned_carts(spark, views, orders, out).collect()}

    first = [(1, 0, 1, "/cart"), (2, 1, 1, "/shipping"), (3, 2, 2, "/cart"), (4, 2, 2_000_000, "/cart"), (5, 3, 4, "/home")]
    assert deliver(first) == set()  # nothing has waited for an hour
    one, two, far = (1, minute(0), "/shipping"), (2, minute(2), "/cart"), (2_000_000, minute(2), "/cart")
    assert deliver([(6, 62, 4, "/cart")]) == {one, two, far}
    # Session 1 ordered before it was reported, 2 only looked at its cart after an order, the third came back.
    late = deliver([(7, 30, 2_000_000, "/cart"), (6, 62, 4, "/cart")], [(1, 5, 1), (2, 1, 2)])
    assert late == {two}
    assert deliver([(8, 90, 9, "/home")]) == {two, (2_000_000, minute(30), "/cart")}
