"""Days on which a channel's traffic or conversion breaks with its history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of
from clickpath.functions.channels import channel_group
from clickpath.operators.conversion import with_orders
from clickpath.sources.tables import read_table

HISTORY_WEEKS = 8
LEAST_WEEKS = 4
THRESHOLD = 4.0


def unusual_days(daily: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Days whose sessions or orders differ from what the same weekdays before let expect.

    daily has channel, day, sessions and orders. Days without a row count as
    zero, so an outage shows. Expected sessions are the mean of the channel's
    last ``HISTORY_WEEKS`` equal weekdays; expected orders are the day's sessions
    times the conversion over those weekdays. The score is the difference over
    its standard deviation: that of a Poisson count together with the spread of
    the history. One row per channel, day and measure beyond ``threshold``.
    """
    span = daily.agg(F.min("day").alias("low"), F.max("day").alias("high"))
    days = daily.select("channel").distinct().crossJoin(span).select("channel", F.explode(F.sequence("low", "high")).alias("day"))
    full = days.join(daily, ["channel", "day"], "left").fillna(0, ["sessions", "orders"])
    before = Window.partitionBy("channel", F.weekday("day")).orderBy("day").rowsBetween(-HISTORY_WEEKS, -1)
    past = full.select(
        "*",
        F.count(F.lit(1)).over(before).alias("weeks"),
        F.avg("sessions").over(before).alias("mean"),
        F.coalesce(F.var_pop("sessions").over(before), F.lit(0.0)).alias("spread"),
        F.try_divide(F.sum("orders").over(before), F.sum("sessions").over(before)).alias("conversion"),
    ).where(F.col("weeks") >= LEAST_WEEKS)
    orders = F.col("sessions") * F.col("conversion")
    rows = [
        past.select("channel", "day", F.lit(name).alias("measure"), F.col(name).cast("long").alias("value"), expected.alias("expected"), spread.alias("spread"))
        for name, expected, spread in (("sessions", F.col("mean"), F.col("spread")), ("orders", orders, F.lit(0.0)))
    ]
    score = (F.col("value") - F.col("expected")) / F.sqrt(F.col("expected") + F.col("spread") + 1)
    return rows[0].unionByName(rows[1]).withColumn("score", score).drop("spread").where(F.abs("score") >= threshold)


def traffic_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with unusual sessions or orders per channel, to catch tracking outages and broken campaigns."""
    sessions = read_table(spark, root, "website_sessions").select("website_session_id", channel_group().alias("channel"), day_of("created_at").alias("day"))
    daily = with_orders(sessions, read_table(spark, root, "web_orders")).groupBy("channel", "day")
    return unusual_days(daily.agg(F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders")))
