"""Page paths that buyers often take before they order.

Frequent paths are found by sequential pattern mining (PrefixSpan) over the
sessions with an order. Every found path is then counted in all sessions, to
tell how often it ends in an order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.ratios import rate
from clickpath.sources.tables import read_web_tables
from clickpath.sources.workspace import new_run_dir

SID = "website_session_id"
PID = "website_pageview_id"
URL = "pageview_url"

SUPPORT = "0.1"


def session_paths(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """(path, ordered, sessions): how many sessions viewed these pages, in this order of first views.

    Each page stands once in a path. After a session's first order its views
    don't count. Sessions without any view left are left out. Views are reduced
    to one row per session and page first, so reloads and busy sessions stay small.
    """
    seen = pageviews.groupBy(SID, URL).agg(F.min(F.struct("created_at", PID)).alias("first"))
    ordered = orders.groupBy(SID).agg(F.min("created_at").alias("ordered_at"))
    before = seen.join(ordered, SID, "left").where("ordered_at is null or first.created_at < ordered_at")
    pages = F.sort_array(F.collect_list(F.struct("first", URL)))
    paths = before.groupBy(SID).agg(pages.alias("pages"), (F.count("ordered_at") > 0).alias("ordered"))
    return paths.groupBy(F.col(f"pages.{URL}").alias("path"), "ordered").agg(F.count(F.lit(1)).alias("sessions"))


def frequent_lists(paths: DataFrame, support: str = SUPPORT) -> DataFrame:
    """(pages): lists of two or more pages that at least this share of the ordering sessions' paths contain."""
    buyers = paths.where("ordered")
    total, longest = buyers.agg(F.coalesce(F.sum("sessions"), F.lit(0)), F.max(F.size("path"))).first()
    if not total:
        return paths.sparkSession.createDataFrame([], "pages array<string>")
    share = Fraction(support)
    # One row per session again, as the miner takes no weights; its threshold is a float, so the exact one follows.
    rows = buyers.select(F.transform("path", lambda page: F.array(page)).alias("sequence"), F.explode(F.expr("sequence(1L, sessions)")))
    miner = PrefixSpan(minSupport=max(float(share) - 1e-9, 0.0), maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(rows.select("sequence"))
    often = F.col("freq") * share.denominator >= share.numerator * total
    return found.where(often & (F.size("sequence") > 1)).select(F.flatten("sequence").alias("pages"))


def frequent_order_paths(spark: SparkSession, root: str, support: str = SUPPORT) -> DataFrame:
    """Frequent page lists of buyers, with the sessions that went through them and the share that ordered."""
    t = read_web_tables(spark, root)
    folder = new_run_dir(spark, "order-paths")
    session_paths(t.pageviews, t.orders).write.parquet(folder)
    paths = spark.read.parquet(folder)
    # A path can only contain lists that begin with one of its pages.
    lists = frequent_lists(paths, support).withColumn("start", F.col("pages")[0])
    met = paths.select("*", F.explode("path").alias("start")).join(lists, "start")
    places = F.transform("pages", lambda page: F.array_position("path", page))
    in_order = F.forall(F.sequence(F.lit(1), F.size("places") - 1), lambda i: F.get("places", i) > F.get("places", i - 1))
    counts = (
        met.withColumn("places", places)
        .where(in_order)
        .groupBy(F.array_join("pages", " > ").alias("path"))
        .agg(F.coalesce(F.sum(F.when(F.col("ordered"), F.col("sessions"))), F.lit(0)).alias("ordering_sessions"), F.sum("sessions").alias("sessions"))
    )
    return counts.withColumn("order_rate", rate("ordering_sessions", "sessions"))
