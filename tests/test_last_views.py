"""Last product pages of busy buyers whose visits overlap, against a plain join of all views."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
from rows import assert_same_rows

from clickpath.plans import last_views
from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, PRODUCTS_SCHEMA, SESSIONS_SCHEMA


def test_overlapping_visits_in_many_slices(spark, tmp_path):
    rng = random.Random(9)
    at = lambda: dt.datetime(2013, 1, 1) + dt.timedelta(minutes=rng.randrange(400))
    sessions = [(sid, at(), rng.choice([1, 1, 1, 2, 3]), 0, None, None, None, None, None) for sid in range(30)]
    views = [(n, at(), rng.randrange(33), rng.choice(["/a", "/b", "/c", "/home"])) for n in range(1500)]
    orders = [(n, at(), rng.randrange(34), None, 1, 1, None, None) for n in range(300)]
    products = [(1, "x", "/a", None), (2, "y", "/b", None), (3, "z", "/b", None), (4, None, "/c", None), (5, None, None, None)]
    tables = {"website_sessions": (sessions, SESSIONS_SCHEMA), "website_pageviews": (views + views[:50], PAGEVIEWS_SCHEMA), "web_orders": (orders, ORDERS_SCHEMA), "products": (products, PRODUCTS_SCHEMA)}
    con = duckdb.connect()
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    # Small tables stay in several slices, so that buyers are cut.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = last_views.last_product_page_before_order(spark, str(tmp_path))
        assert_same_rows(found, con, last_views.LAST_PRODUCT_PAGE_BEFORE_ORDER_SQL)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
