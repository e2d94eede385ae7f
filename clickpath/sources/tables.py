"""Declared schemas and readers for sessions, pageviews and orders.

Tables are read with their declared schema rather than an inferred one, so a
change in the files shows up as an error instead of as silently different
types. ``check_schema`` compares a file's own footer schema with the declared
one without reading any rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "web_orders"

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.IntegerType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

PAGEVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.IntegerType()),
        T.StructField("item_purchased", T.IntegerType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("cogs_usd", T.DecimalType(12, 2)),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("launch_date", T.DateType()),
    ]
)

ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("cogs_usd", T.DecimalType(12, 2)),
    ]
)

REFUNDS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("refund_amount_usd", T.DecimalType(12, 2)),
    ]
)

SCHEMAS = {
    SESSIONS: SESSIONS_SCHEMA,
    PAGEVIEWS: PAGEVIEWS_SCHEMA,
    ORDERS: ORDERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "order_items": ITEMS_SCHEMA,
    "order_item_refunds": REFUNDS_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless every Parquet file at ``path`` has exactly the declared columns and types.

    Only file footers are read. Nullability is not compared, because Parquet
    writers mark almost every column optional.
    """
    files = sorted(spark.read.parquet(path).inputFiles())
    want = [(f.name, f.dataType) for f in schema.fields]
    for file in files:
        found = spark.read.parquet(file).schema
        got = [(f.name, f.dataType) for f in found.fields]
        if want != got:
            raise SchemaMismatch(
                f"{file}: expected {[(n, t.simpleString()) for n, t in want]}, "
                f"found {[(n, t.simpleString()) for n, t in got]}"
            )


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read one of the shop's tables under ``root`` with its declared schema."""
    path = table_path(root, name)
    schema = SCHEMAS[name]
    if validate:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class WebTables:
    """The three tables of one snapshot of the shop's traffic."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame


def read_web_tables(spark: SparkSession, root: str, validate: bool = False) -> WebTables:
    """Read ``website_sessions``, ``website_pageviews`` and ``web_orders`` from ``root``."""
    return WebTables(
        sessions=read_table(spark, root, SESSIONS, validate),
        pageviews=read_table(spark, root, PAGEVIEWS, validate),
        orders=read_table(spark, root, ORDERS, validate),
    )
