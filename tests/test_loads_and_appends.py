"""Loads and idempotent appends on small built tables with repeats, conflicts and missing keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clickpath.functions.channels import canonical_tag
from clickpath.sources.appends import append_batches, merge_rows, read_ledger, read_pageview_table
from clickpath.sources.loaders import load_orders, load_pageviews, load_sessions, read_loaded
from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA, SchemaMismatch
from pyspark.sql import types as T

T0 = dt.datetime(2013, 1, 1, 10, 0, 0)


def _sessions(spark):
    # Made-up sessions for the test, with the odd cases a delivery can carry.
    rows = [
        (1, T0, 10, 0, "gsearch", "nonbrand", "g_ad_1", "desktop", "https://www.gsearch.example"),
        (1, T0, 10, 0, "gsearch", "nonbrand", "g_ad_1", "desktop", "https://www.gsearch.example"),  # exact repeat
        (2, T0 + dt.timedelta(days=1), 11, 0, " GSearch", None, None, "mobile", None),  # odd spelling kept as is
        (3, T0, 12, 1, None, None, None, "desktop", None),
        (3, T0, 12, 1, "bsearch", None, None, "desktop", None),  # conflicting values for id 3
        (None, T0, 13, 0, None, None, None, "desktop", None),  # missing id
        (4, None, 14, 0, None, None, None, "desktop", None),  # missing time
    ]
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)


def test_load_sessions_quarantines_and_dedups(spark, tmp_path):
    raw = str(tmp_path / "raw_sessions")
    _sessions(spark).write.parquet(raw)
    res = load_sessions(spark, raw, str(tmp_path / "sessions"), str(tmp_path / "quarantine"))
    out = read_loaded(spark, res.table, SESSIONS_SCHEMA, [("session_date", T.DateType())])
    got = sorted((r.website_session_id, r.utm_source, r.session_date) for r in out.collect())
    assert got == [(1, "gsearch", dt.date(2013, 1, 1)), (2, " GSearch", dt.date(2013, 1, 2))]
    reasons = sorted((r.website_session_id or 0, r.reason) for r in spark.read.parquet(res.quarantine).collect())
    assert reasons == [(0, "missing key"), (3, "conflicting values"), (3, "conflicting values"), (4, "missing key")]


def test_load_fails_on_schema_mismatch(spark, tmp_path):
    raw = str(tmp_path / "raw_bad")
    spark.createDataFrame([(1, "x")], "website_session_id bigint, created_at string").write.parquet(raw)
    with pytest.raises(SchemaMismatch):
        load_sessions(spark, raw, str(tmp_path / "s"), str(tmp_path / "q"))


def test_load_pageviews_and_orders(spark, tmp_path):
    # Made-up pageviews and orders for the test.
    views = [
        (1, T0, 1, "/home"),
        (1, T0, 1, "/home"),  # double delivery
        (2, T0, 1, "/products"),
        (2, T0, 1, "/cart"),  # conflicting id
        (3, T0, 99, "/Home "),  # session unknown, path kept as stored
        (4, T0, 1, None),  # incomplete
    ]
    raw_v = str(tmp_path / "raw_views")
    spark.createDataFrame(views, PAGEVIEWS_SCHEMA).write.parquet(raw_v)
    res = load_pageviews(spark, raw_v, str(tmp_path / "views"), str(tmp_path / "vq"))
    out = read_loaded(spark, res.table, PAGEVIEWS_SCHEMA, [("view_date", T.DateType())])
    assert sorted((r.website_pageview_id, r.pageview_url) for r in out.collect()) == [(1, "/home"), (3, "/Home ")]
    assert spark.read.parquet(res.quarantine).count() == 3

    orders = [
        (1, T0, 1, 10, 1, 1, Decimal("49.99"), Decimal("19.49")),
        (2, T0, 77, None, 1, 2, None, None),  # session unknown, NULL price passes through
        (2, T0, 77, None, 1, 2, None, None),
    ]
    raw_o = str(tmp_path / "raw_orders")
    spark.createDataFrame(orders, ORDERS_SCHEMA).write.parquet(raw_o)
    raw_s = str(tmp_path / "raw_sessions")
    _sessions(spark).write.parquet(raw_s)
    sessions = spark.read.parquet(raw_s)
    res = load_orders(spark, raw_o, sessions, str(tmp_path / "orders"), str(tmp_path / "oq"))
    out = read_loaded(spark, res.table, ORDERS_SCHEMA, [("has_session", T.BooleanType()), ("order_date", T.DateType())])
    assert sorted((r.order_id, r.has_session, r.price_usd) for r in out.collect()) == [
        (1, True, Decimal("49.99")),
        (2, False, None),
    ]


def test_appends_are_idempotent_and_resume(spark, tmp_path):
    # Two made-up daily deliveries; the second repeats a view of the first.
    day1 = [(1, T0, 1, "/home"), (2, T0, 1, "/products"), (2, T0, 1, "/products")]
    day2 = [(3, T0 + dt.timedelta(days=1), 2, "/home"), (1, T0, 1, "/home")]
    p1, p2 = str(tmp_path / "d1"), str(tmp_path / "d2")
    spark.createDataFrame(day1, PAGEVIEWS_SCHEMA).write.parquet(p1)
    spark.createDataFrame(day2, PAGEVIEWS_SCHEMA).write.parquet(p2)
    table = str(tmp_path / "table")
    assert append_batches(spark, [("d1", p1)], table) == 2
    # A rerun of a recorded batch reads nothing; a redelivery under a new id adds nothing.
    assert append_batches(spark, [("d1", p1), ("d1-again", p1), ("d2", p2)], table) == 1
    assert append_batches(spark, [("d2", p2)], table) == 0
    # Rows written before a stop, without the batch recorded, are not written twice.
    assert merge_rows(spark, spark.read.parquet(p2), table) == 0
    got = sorted(r.website_pageview_id for r in read_pageview_table(spark, table).collect())
    assert got == [1, 2, 3]
    assert sorted(r.batch_id for r in read_ledger(spark, table).collect()) == ["d1", "d1-again", "d2"]


def test_append_writes_about_one_file_per_date(spark, tmp_path):
    table, days = tmp_path / "table", 30
    rows = [(i, T0 + dt.timedelta(days=i % days), i, "/home") for i in range(40 * days)]
    batch = spark.createDataFrame(rows, PAGEVIEWS_SCHEMA)
    assert merge_rows(spark, batch, str(table)) == len(rows)
    assert len(list(table.glob("view_date=*/*.parquet"))) <= days + int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert merge_rows(spark, batch, str(table)) == 0
    assert read_pageview_table(spark, str(table)).count() == len(rows)


def test_append_writes_new_rows_without_reading_them_first(spark, tmp_path):
    rows = [(i, T0 + dt.timedelta(days=i % 30), i, "/home") for i in range(1_200)]
    batch, context = spark.createDataFrame(rows, PAGEVIEWS_SCHEMA), spark.sparkContext
    context.setJobGroup("append", "one append")
    try:
        assert merge_rows(spark, batch, str(tmp_path / "table")) == len(rows)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # Two jobs find the dates; the new rows take one to remove repeats, one to gather them by date and one to write.
    assert len(context.statusTracker().getJobIdsForGroup("append")) <= 5


def test_load_fails_if_any_file_has_another_schema(spark, tmp_path):
    raw = str(tmp_path / "raw_mixed")
    _sessions(spark).coalesce(1).write.parquet(raw)
    _sessions(spark).drop("http_referer").coalesce(1).write.mode("append").parquet(raw)
    with pytest.raises(SchemaMismatch):
        load_sessions(spark, raw, str(tmp_path / "s"), str(tmp_path / "q"))


def test_tags_lose_all_surrounding_white_space(spark):
    rows = spark.createDataFrame([("\tGSearch\n",), ("  non brand ",), (None,)], "tag string")
    assert [r[0] for r in rows.select(canonical_tag("tag")).collect()] == ["gsearch", "non brand", None]
