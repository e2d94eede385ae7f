"""Product sales from the order table: monthly volume, revenue, margin and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import month_start
from clickpath.functions.ratios import money_ratio, rate
from clickpath.plans.sqltext import money_sql, rate_sql
from clickpath.sources.tables import read_table

MONEY = "decimal(22,2)"


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, items, revenue, margin and average order value per primary product."""
    o = read_table(spark, root, "web_orders")
    both = F.col("price_usd").isNotNull() & F.col("cogs_usd").isNotNull()
    zero = F.lit(0).cast(MONEY)
    return (
        o.groupBy(month_start("created_at").alias("month_start"), "primary_product_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("item_purchased").cast("long").alias("items"),
            F.coalesce(F.sum("price_usd").cast(MONEY), zero).alias("revenue"),
            F.coalesce(F.sum(F.when(both, F.col("price_usd") - F.col("cogs_usd"))).cast(MONEY), zero).alias("margin"),
            F.count("price_usd").alias("_priced"),
        )
        .withColumn("average_order_value", money_ratio("revenue", "_priced", 2, as_decimal=True))
        .drop("_priced")
    )


MONTHLY_PRODUCT_SALES_SQL = f"""
WITH agg AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, primary_product_id,
    CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(item_purchased) AS BIGINT) AS items,
    CAST(coalesce(sum(price_usd), 0) AS DECIMAL(22,2)) AS revenue,
    CAST(coalesce(sum(CASE WHEN price_usd IS NOT NULL AND cogs_usd IS NOT NULL THEN price_usd - cogs_usd END), 0)
      AS DECIMAL(22,2)) AS margin,
    count(price_usd) AS priced
  FROM web_orders GROUP BY 1, 2
)
SELECT month_start, primary_product_id, orders, items, revenue, margin,
       CAST({money_sql('revenue', 'priced', 2)} AS DECIMAL(22,2)) AS average_order_value
FROM agg
"""


def multi_item_order_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of two-item orders and items per order, per primary product."""
    o = read_table(spark, root, "web_orders")
    return (
        o.groupBy(month_start("created_at").alias("month_start"), "primary_product_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.count(F.when(F.col("item_purchased") >= 2, 1)).alias("multi_item_orders"),
            F.sum("item_purchased").cast("long").alias("_items"),
        )
        .withColumn("multi_item_share", rate("multi_item_orders", "orders"))
        .withColumn("items_per_order", rate("_items", "orders"))
        .drop("_items")
    )


MULTI_ITEM_ORDER_SHARE_SQL = f"""
WITH agg AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, primary_product_id,
    CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE item_purchased >= 2) AS BIGINT) AS multi_item_orders, sum(item_purchased) AS items
  FROM web_orders GROUP BY 1, 2
)
SELECT month_start, primary_product_id, orders, multi_item_orders,
       {rate_sql('multi_item_orders', 'orders')} AS multi_item_share, {rate_sql('items', 'orders')} AS items_per_order
FROM agg
"""
