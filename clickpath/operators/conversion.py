"""Sessions joined to their orders, and conversion summaries.

Orders are first reduced to one row per session (count and revenue). The
reduction runs map-side before the shuffle, so a session with many orders costs
one row, and the join that follows is one-to-one. Its exchange on the session id
is reused by the join, so attaching orders costs one shuffle per side.

Order ids are unique in ``web_orders``, so counting order rows per session
equals counting distinct order ids. Sessions are unique in
``website_sessions``, so counting session rows equals counting distinct
sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.ratios import money_ratio, rate

SID = "website_session_id"
MONEY = "decimal(22,2)"


def orders_by_session(orders: DataFrame, key: str = SID) -> DataFrame:
    """One row per session holding orders: ``n_orders``, ``revenue`` (NULL if no order is priced)."""
    return orders.groupBy(key).agg(
        F.count("order_id").alias("n_orders"),
        F.sum("price_usd").cast(MONEY).alias("revenue"),
        F.count("price_usd").alias("priced_orders"),
        F.sum("item_purchased").alias("items"),
    )


def with_orders(sessions: DataFrame, orders: DataFrame, key: str = SID) -> DataFrame:
    """Every row of ``sessions`` with ``n_orders`` and ``revenue``; 0 when the session has none.

    ``revenue_or_null`` keeps NULL where no order is priced, for analyses that skip
    such sessions.
    """
    per = orders_by_session(orders, key)
    joined = sessions.join(per, key, "left")
    return (
        joined.withColumn("revenue_or_null", F.col("revenue"))
        .withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0).cast("long")))
        .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)))
        .withColumn("priced_orders", F.coalesce(F.col("priced_orders"), F.lit(0).cast("long")))
        .withColumn("items", F.coalesce(F.col("items"), F.lit(0).cast("long")))
    )


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; a NULL condition does not count. Never NULL."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, v)), F.lit(0)).cast("long")


def conversion_summary(
    df: DataFrame,
    keys: Sequence[str | Column],
    with_revenue: bool = False,
) -> DataFrame:
    """Per group of session rows from ``with_orders``: sessions, orders, conversion rate.

    With ``with_revenue`` also revenue (DECIMAL(22,2)) and revenue per session.
    """
    aggs = [F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders")]
    if with_revenue:
        aggs.append(F.sum("revenue").cast(MONEY).alias("revenue"))
    out = df.groupBy(*keys).agg(*aggs).withColumn("conversion_rate", rate("orders", "sessions"))
    if with_revenue:
        out = out.withColumn("revenue_per_session", money_ratio("revenue", "sessions", 6))
    return out
