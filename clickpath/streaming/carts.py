"""Abandoned carts, reported while their visitors can still be won back.

Two streams, pageviews and orders, each keep a table with one row per session
(latest cart view and latest page; latest order). A batch merges its rows into
the folders of sessions that it touches. So a late row simply corrects its
session: an order withdraws a cart that was reported before, and a newer cart
view makes it wait again. Time is that of the latest pageview, not the clock's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.plans.shop import CART
from clickpath.sources.published import publish
from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA
from clickpath.streaming.monitors import PID, SESSIONS_PER_FOLDER, SID, URL, session_flag_table
from clickpath.streaming.ordered import BatchHandler, OrderedFeed, read_ledger, run_feed

WAIT = dt.timedelta(minutes=60)
VIEWS_SCHEMA = f"{SID} bigint, cart_at timestamp_ntz, latest struct<created_at: timestamp_ntz, {PID}: bigint, {URL}: string>"
BUYERS_SCHEMA = f"{SID} bigint, ordered_at timestamp_ntz"


def keep_per_session(out_dir: str, largest: Callable[[], dict[str, Column]]) -> BatchHandler:
    """A handler that keeps the largest values of every session, over this and all earlier batches."""

    def merge(rows: DataFrame, path: str) -> None:
        new = rows.groupBy(SID).agg(*[F.max(value).alias(name) for name, value in largest().items()])
        new = new.withColumn("folder", F.floor(F.col(SID) / SESSIONS_PER_FOLDER))
        before = session_flag_table(rows.sparkSession, out_dir)
        if before is not None:
            new = new.unionByName(before.join(new.select("folder").distinct(), "folder", "left_semi"))
        new.groupBy(SID, "folder").agg(*[F.max(name).alias(name) for name in largest()]).write.partitionBy("folder").parquet(path)

    return merge


def _cart_views() -> dict[str, Column]:
    return {"cart_at": F.when(F.col(URL) == CART, F.col("created_at")), "latest": F.struct("created_at", PID, URL)}


def _orders() -> dict[str, Column]:
    return {"ordered_at": F.col("created_at")}


def abandoned_carts(spark: SparkSession, pageviews_dir: str, orders_dir: str, out_dir: str, wait: dt.timedelta = WAIT) -> DataFrame:
    """Process all new deliveries and publish the current report to ``<out>/report``; returns it.

    One row per session whose latest cart view is at least ``wait`` before the
    latest pageview of all, without an order at or after it: the session,
    cart_at, and last_page, the latest page that it viewed. Nothing is dropped as
    late, and rows delivered again change nothing.
    """
    views_dir, buyers_dir = f"{out_dir.rstrip('/')}/views", f"{out_dir.rstrip('/')}/orders"
    views = {"sessions": keep_per_session(views_dir, _cart_views)}
    run_feed(spark, OrderedFeed(pageviews_dir, PAGEVIEWS_SCHEMA, PID, lateness=None, handlers=views), views_dir)
    orders = {"sessions": keep_per_session(buyers_dir, _orders)}
    run_feed(spark, OrderedFeed(orders_dir, ORDERS_SCHEMA, "order_id", lateness=None, handlers=orders), buyers_dir)

    def stored(folder: str, schema: str) -> DataFrame:
        table = session_flag_table(spark, folder)
        return spark.createDataFrame([], schema) if table is None else table

    now = read_ledger(spark, views_dir).agg(F.max("top")).first()[0]
    waited = F.col("cart_at") <= F.lit(now - wait if now else None).cast("timestamp_ntz")
    carts = stored(views_dir, VIEWS_SCHEMA).where(waited).select(SID, "cart_at", F.col(f"latest.{URL}").alias("last_page"))
    bought = carts.join(stored(buyers_dir, BUYERS_SCHEMA).select(SID, "ordered_at"), SID).where("ordered_at >= cart_at")
    return publish(carts.join(bought.select(SID), SID, "left_anti"), f"{out_dir.rstrip('/')}/report")
