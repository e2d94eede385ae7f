"""Load jobs as named analyses: each loads one raw table and returns the written table.

The raw files are the table files of the snapshot. The written table and its
quarantine go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickpath.sources.loaders import load_orders, load_pageviews, load_sessions, read_loaded
from clickpath.sources.tables import (
    ORDERS,
    ORDERS_SCHEMA,
    PAGEVIEWS,
    PAGEVIEWS_SCHEMA,
    SESSIONS,
    SESSIONS_SCHEMA,
    read_table,
    table_path,
)
from clickpath.sources.workspace import new_run_dir


def load_website_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with keys checked, one row per id, plus ``session_date``."""
    out = new_run_dir(spark, "load-sessions")
    res = load_sessions(spark, table_path(root, SESSIONS), f"{out}/{SESSIONS}", f"{out}/quarantine")
    return read_loaded(spark, res.table, SESSIONS_SCHEMA, [("session_date", T.DateType())])


def load_website_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Pageviews with double deliveries written once and conflicting ids quarantined, plus ``view_date``."""
    out = new_run_dir(spark, "load-pageviews")
    res = load_pageviews(spark, table_path(root, PAGEVIEWS), f"{out}/{PAGEVIEWS}", f"{out}/quarantine")
    return read_loaded(spark, res.table, PAGEVIEWS_SCHEMA, [("view_date", T.DateType())])


def load_web_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with keys checked, plus ``order_date`` and ``has_session``."""
    out = new_run_dir(spark, "load-orders")
    sessions = read_table(spark, root, SESSIONS)
    res = load_orders(spark, table_path(root, ORDERS), sessions, f"{out}/{ORDERS}", f"{out}/quarantine")
    return read_loaded(
        spark, res.table, ORDERS_SCHEMA, [("has_session", T.BooleanType()), ("order_date", T.DateType())]
    ).select(*[f.name for f in ORDERS_SCHEMA.fields], "order_date", "has_session")


# Reference SQL: distinct rows whose key is present and occurs with one set of values only.
LOAD_WEBSITE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM website_sessions WHERE website_session_id IS NOT NULL),
  k AS (SELECT website_session_id FROM d GROUP BY 1 HAVING count(*) = 1)
SELECT d.*, CAST(created_at AS DATE) AS session_date FROM d JOIN k USING (website_session_id)
WHERE created_at IS NOT NULL
"""

LOAD_WEBSITE_PAGEVIEWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM website_pageviews WHERE website_pageview_id IS NOT NULL),
  k AS (SELECT website_pageview_id FROM d GROUP BY 1 HAVING count(*) = 1)
SELECT d.*, CAST(created_at AS DATE) AS view_date FROM d JOIN k USING (website_pageview_id)
WHERE created_at IS NOT NULL AND website_session_id IS NOT NULL AND pageview_url IS NOT NULL
"""

LOAD_WEB_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_orders WHERE order_id IS NOT NULL),
  k AS (SELECT order_id FROM d GROUP BY 1 HAVING count(*) = 1)
SELECT d.*, CAST(d.created_at AS DATE) AS order_date,
       d.website_session_id IN (SELECT website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL)
         AS has_session
FROM d JOIN k USING (order_id)
"""
