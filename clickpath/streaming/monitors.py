"""Live monitors over the delivered pageview, session and order streams.

Each monitor is a function of ``(spark, delivered folder(s), out folder)``: it
processes every delivery not yet done (Structured Streaming with an
``availableNow`` trigger and a checkpoint under the out folder) and returns
the monitor's current result. Calling it again after more files arrive
resumes where the previous call stopped, as a restarted stream does.

Per micro-batch a monitor writes a partial aggregate of its counted rows
(``ordered.OrderedFeed`` removes repeated ids and late rows). Partials are
additive, so the current result is their reduction: sums of counts, or
minimum / maximum for first-seen and last-seen values. The state kept across
restarts is therefore the folder of partials plus the stream checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of, hour_start
from clickpath.sources.appends import merge_rows, read_pageview_table
from clickpath.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA
from clickpath.streaming.ordered import OrderedFeed, read_ledger, read_parts, run_feed

DAY = dt.timedelta(hours=24)
SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"

# Funnel pages tracked per session: flag column and the page paths that set it.
SESSION_FLAG_PAGES = {
    "saw_home": ["/home"],
    "saw_lander": ["/lander-1"],
    "saw_products": ["/products"],
    "saw_product_detail": ["/product-detail"],
    "saw_cart": ["/cart"],
    "saw_shipping": ["/shipping"],
    "saw_billing": ["/billing", "/billing-2"],
    "saw_thank_you": ["/thank-you"],
}

# Billing-page test window (exclusive bounds) and the two pages compared.
BILLING_PAGES = ["/billing", "/billing-2"]
BILLING_FROM = "2012-09-10 00:00:00"
BILLING_TO = "2012-11-10 00:00:00"
ORDER_WINDOW = dt.timedelta(hours=2)
ENTRY_WINDOW = dt.timedelta(hours=6)
HEAVY_VIEWS_PER_DAY = 10


def _parts(spark: SparkSession, out_dir: str, part: str, empty: DataFrame) -> DataFrame:
    df = read_parts(spark, out_dir, part)
    return empty if df is None else df.drop("batch")


def hourly_sessions_by_source(spark: SparkSession, sessions_dir: str, out_dir: str, ended: bool = False) -> DataFrame:
    """Sessions per hour and source, dropping sessions more than a day late.

    Only final hours are returned: those that ended more than a day before the
    latest session, so that no further session can count for them. Once the
    stream has ended, all hours are final.
    """

    def partial(rows: DataFrame, path: str) -> None:
        rows.groupBy(hour_start("created_at").alias("hour_start"), "utm_source").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)

    run_feed(spark, OrderedFeed(sessions_dir, SESSIONS_SCHEMA, SID, lateness=DAY, handlers={"per_hour": partial}), out_dir)
    empty = spark.createDataFrame([], "hour_start timestamp_ntz, utm_source string, n bigint")
    counts = _parts(spark, out_dir, "per_hour", empty)
    if not ended:
        final = F.col("hour_start") + F.expr("INTERVAL 25 HOURS")
        counts = counts.where(final <= read_ledger(spark, out_dir).agg(F.max("top")).scalar())
    return (
        counts
        .groupBy("hour_start", "utm_source")
        .agg(F.sum("n").cast("long").alias("sessions"))
    )


def hourly_page_views(spark: SparkSession, pageviews_dir: str, out_dir: str) -> DataFrame:
    """Views and viewing sessions per hour and page, dropping views more than a day late.

    Partials are keyed by (hour, page, session), so distinct sessions stay
    exact when a session's views of one hour arrive in different batches.
    """

    def partial(rows: DataFrame, path: str) -> None:
        rows.groupBy(hour_start("created_at").alias("hour_start"), URL, SID).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)

    run_feed(spark, OrderedFeed(pageviews_dir, PAGEVIEWS_SCHEMA, PID, lateness=DAY, handlers={"per_hour": partial}), out_dir)
    empty = spark.createDataFrame([], f"hour_start timestamp_ntz, {URL} string, {SID} bigint, n bigint")
    per_session = _parts(spark, out_dir, "per_hour", empty).groupBy("hour_start", URL, SID).agg(F.sum("n").alias("n"))
    return per_session.groupBy("hour_start", URL).agg(
        F.sum("n").cast("long").alias("views"), F.count(F.lit(1)).alias("sessions")
    )


def heavy_session_alerts(spark: SparkSession, pageviews_dir: str, out_dir: str) -> DataFrame:
    """Sessions with at least ten counted views on one calendar day."""

    def partial(rows: DataFrame, path: str) -> None:
        rows.groupBy(SID, day_of("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)

    run_feed(spark, OrderedFeed(pageviews_dir, PAGEVIEWS_SCHEMA, PID, lateness=DAY, handlers={"per_day": partial}), out_dir)
    empty = spark.createDataFrame([], f"{SID} bigint, day date, n bigint")
    views = _parts(spark, out_dir, "per_day", empty).groupBy(SID, "day").agg(F.sum("n").cast("long").alias("views"))
    return views.where(F.col("views") >= HEAVY_VIEWS_PER_DAY)


def daily_order_revenue(spark: SparkSession, orders_dir: str, out_dir: str) -> DataFrame:
    """Orders, items, revenue and unpriced orders per day, dropping orders more than a day late."""

    def partial(rows: DataFrame, path: str) -> None:
        rows.groupBy(day_of("created_at").alias("day")).agg(
                F.count(F.lit(1)).alias("orders"),
                F.sum("item_purchased").cast("long").alias("items"),
                F.sum("price_usd").alias("revenue"),
                F.count(F.when(F.col("price_usd").isNull(), 1)).alias("unpriced_orders"),
            ).write.parquet(path)

    run_feed(spark, OrderedFeed(orders_dir, ORDERS_SCHEMA, "order_id", lateness=DAY, handlers={"per_day": partial}), out_dir)
    empty = spark.createDataFrame([], "day date, orders bigint, items bigint, revenue decimal(22,2), unpriced_orders bigint")
    return (
        _parts(spark, out_dir, "per_day", empty)
        .groupBy("day")
        .agg(
            F.sum("orders").cast("long").alias("orders"),
            F.sum("items").cast("long").alias("items"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
            F.sum("unpriced_orders").cast("long").alias("unpriced_orders"),
        )
    )


def billing_test_monitor(spark: SparkSession, pageviews_dir: str, orders: DataFrame, out_dir: str) -> DataFrame:
    """Per day and billing page: viewing sessions, and their orders placed within two hours of the first view.

    Partials keep each (day, page, session)'s first counted view; orders are
    joined at read time, so an order arriving after its view still counts.
    """

    def in_test() -> F.Column:
        t = F.col("created_at")
        return F.col(URL).isin(*BILLING_PAGES) & (t > F.lit(BILLING_FROM).cast("timestamp_ntz")) & (
            t < F.lit(BILLING_TO).cast("timestamp_ntz")
        )

    def partial(rows: DataFrame, path: str) -> None:
        rows.groupBy(day_of("created_at").alias("day"), URL, SID).agg(F.min("created_at").alias("first_at")).write.parquet(path)

    feed = OrderedFeed(
        pageviews_dir, PAGEVIEWS_SCHEMA, PID, lateness=DAY, where=in_test, handlers={"first_views": partial}
    )
    run_feed(spark, feed, out_dir)
    empty = spark.createDataFrame([], f"day date, {URL} string, {SID} bigint, first_at timestamp_ntz")
    first = _parts(spark, out_dir, "first_views", empty).groupBy("day", URL, SID).agg(F.min("first_at").alias("first_at"))
    o = orders.select("order_id", SID, F.col("created_at").alias("ordered_at"))
    within = (F.col("ordered_at") >= F.col("first_at")) & (
        F.col("ordered_at") <= F.col("first_at") + F.expr(f"INTERVAL {int(ORDER_WINDOW.total_seconds())} SECONDS")
    )
    joined = first.join(o, SID, "left").withColumn("order_id", F.when(within, F.col("order_id")))
    return joined.groupBy("day", URL).agg(
        F.count_distinct(SID).alias("sessions"), F.count_distinct("order_id").alias("orders")
    )


# Sessions whose rows share a folder of the session table: a batch rewrites the folders that it touches.
SESSIONS_PER_FOLDER = 1_000_000


def session_flag_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current session table, one row per session, or None before the first batch.

    Each batch writes the folders it touches anew; the latest one counts.
    """
    written = read_parts(spark, out_dir, "sessions")
    if written is None:
        return None
    latest = written.groupBy("folder").agg(F.max("batch").alias("batch"))
    return written.join(latest, ["folder", "batch"], "left_semi").drop("batch")


def session_page_flags(spark: SparkSession, pageviews_dir: str, out_dir: str) -> DataFrame:
    """Per session, which funnel pages it has reached and its latest view time; nothing is dropped as late.

    Every batch merges its views into the session table, which holds one row
    per session at any time.
    """
    merged = [*[F.max(n).alias(n) for n in SESSION_FLAG_PAGES], F.max("last_view_at").alias("last_view_at")]

    def upsert(rows: DataFrame, path: str) -> None:
        flags = [F.max(F.col(URL).isin(*pages).cast("int")).alias(name) for name, pages in SESSION_FLAG_PAGES.items()]
        new = rows.groupBy(SID).agg(*flags, F.max("created_at").alias("last_view_at"))
        new = new.withColumn("folder", F.floor(F.col(SID) / SESSIONS_PER_FOLDER))
        before = session_flag_table(rows.sparkSession, out_dir)
        if before is not None:
            new = new.unionByName(before.join(new.select("folder").distinct(), "folder", "left_semi"))
        new.groupBy(SID, "folder").agg(*merged).write.partitionBy("folder").parquet(path)

    run_feed(spark, OrderedFeed(pageviews_dir, PAGEVIEWS_SCHEMA, PID, lateness=None, handlers={"sessions": upsert}), out_dir)
    table = session_flag_table(spark, out_dir)
    if table is None:
        cols = ", ".join(f"{n} int" for n in SESSION_FLAG_PAGES)
        return spark.createDataFrame([], f"{SID} bigint, {cols}, last_view_at timestamp_ntz")
    return table.select(SID, *SESSION_FLAG_PAGES, "last_view_at")


def order_entry_page(spark: SparkSession, pageviews_dir: str, orders_dir: str, out_dir: str) -> DataFrame:
    """Each order with its session's entry page when the entry view is at most six hours before the order.

    Both streams are read; the pageview stream keeps each session's earliest
    view per batch (late views included), and the result joins orders with the
    earliest of those per session.
    """

    def entries(rows: DataFrame, path: str) -> None:
        first = F.min(F.struct(F.col("created_at").alias("at"), F.col(PID).alias("id"), F.col(URL).alias("url")))
        rows.groupBy(SID).agg(first.alias("e")).write.parquet(path)

    run_feed(spark, OrderedFeed(pageviews_dir, PAGEVIEWS_SCHEMA, PID, lateness=None, handlers={"entries": entries}), f"{out_dir}/views")
    run_feed(spark, OrderedFeed(orders_dir, ORDERS_SCHEMA, "order_id", lateness=None), f"{out_dir}/orders")
    empty = spark.createDataFrame([], f"{SID} bigint, e struct<at: timestamp_ntz, id: bigint, url: string>")
    entry = _parts(spark, f"{out_dir}/views", "entries", empty).groupBy(SID).agg(F.min("e").alias("e"))
    o = read_parts(spark, f"{out_dir}/orders", "counted", ORDERS_SCHEMA)
    if o is None:
        o = spark.createDataFrame([], ORDERS_SCHEMA)
    joined = o.select("order_id", SID, "created_at").join(entry, SID, "left")
    at = F.col("e.at")
    ok = at.isNotNull() & (at <= F.col("created_at")) & (
        at >= F.col("created_at") - F.expr(f"INTERVAL {int(ENTRY_WINDOW.total_seconds())} SECONDS")
    )
    minutes = F.floor(F.timestamp_diff("SECOND", at, F.col("created_at")) / 60).cast("long")
    return joined.select(
        "order_id",
        SID,
        "created_at",
        F.when(ok, F.col("e.url")).alias("entry_page"),
        F.when(ok, minutes).alias("minutes_to_order"),
    )


def pageview_ingest(spark: SparkSession, pageviews_dir: str, table_path: str, files_per_batch: int = 100) -> DataFrame:
    """Ingest delivered pageviews into the date-partitioned table exactly once; returns the table.

    Each micro-batch is merged on the pageview id (``merge_rows``), so a batch
    run again after a failure, or rows delivered twice, add nothing; the
    stream checkpoint beside the table makes a restart resume at the next
    delivery. Late rows are kept.
    """
    cols = [f.name for f in PAGEVIEWS_SCHEMA.fields]

    def merge(batch: DataFrame, _: int) -> None:
        merge_rows(batch.sparkSession, batch.select(*cols), table_path)

    query = (
        spark.readStream.schema(PAGEVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pageviews_dir)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{table_path.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_pageview_table(spark, table_path)
