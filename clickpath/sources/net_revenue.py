"""Daily net revenue, kept current as deliveries of orders and refunds arrive.

A refund belongs to the day of its order, which may lie weeks back. Instead of
computing the whole table again, a run adds up what its new orders and refunds
change per day, and writes new rows for just these days:

* Orders and refunds seen before are left out by their ids, so a delivery that
  comes twice, under whatever name, changes nothing.
* A refund finds its order among the stored ones. Ids follow time, so only files
  with ids from the lowest wanted one on are read.
* A refund whose order is not known yet waits, and counts once the order arrives.

Each run writes to folders of its own (``run=...``). One write to the ledger then
names the run with the deliveries that it covered; readers take only what the
ledger names. A run that stops half-way is never read and is done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.calendar import day_of
from clickpath.sources.appends import path_exists
from clickpath.sources.tables import ORDERS_SCHEMA, REFUNDS_SCHEMA

MONEY = "decimal(22,2)"
LEDGER_SCHEMA = "delivery string, run string, turn bigint"
PARTS = {
    "orders": "order_id bigint, day date, price_usd decimal(12,2), run string",
    "refunds": "order_item_refund_id bigint, order_id bigint, refund_amount_usd decimal(12,2), waits boolean, run string",
    "days": f"day date, orders bigint, revenue {MONEY}, refunded {MONEY}, run string",
}


@dataclass(frozen=True)
class Delivery:
    """One delivery: its name, and the folders with its orders and refunds, if it has any."""

    name: str
    orders: str | None = None
    refunds: str | None = None


class NetRevenueTable:
    """The stored table below ``path``, with the orders and refunds that it counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def ledger(self) -> list:
        """The deliveries covered so far, with the run that did it and the run's number."""
        if not path_exists(self.spark, f"{self.path}/ledger"):
            return []
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/ledger").collect()

    def _part(self, part: str) -> DataFrame:
        runs = sorted({row["run"] for row in self.ledger()})
        if not runs:
            return self.spark.createDataFrame([], PARTS[part])
        return self.spark.read.schema(PARTS[part]).parquet(f"{self.path}/{part}").where(F.col("run").isin(runs))

    def _read_new(self, folders: list[str], schema, key: str, part: str) -> DataFrame:
        """Delivered rows with ids that are not stored yet, one per id."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*folders).dropDuplicates([key])
        lowest = rows.agg(F.min(key)).first()[0]
        return rows.join(self._part(part).where(F.col(key) >= F.lit(lowest)).select(key), key, "left_anti")

    def rows(self) -> DataFrame:
        """day, orders, revenue, refunded and net_revenue; one row per day with an order."""
        turns = self.spark.createDataFrame(sorted({(r["run"], r["turn"]) for r in self.ledger()}), "run string, turn bigint")
        latest = self._part("days").join(F.broadcast(turns), "run").groupBy("day").agg(F.max_by(F.struct("orders", "revenue", "refunded"), "turn").alias("now"))
        return latest.select("day", "now.*", (F.col("now.revenue") - F.col("now.refunded")).cast(MONEY).alias("net_revenue"))

    def apply(self, deliveries: Sequence[Delivery], items: DataFrame) -> DataFrame:
        """Bring the table up to date with all deliveries not covered yet, in one run, and return its rows.

        ``items`` tells the order of every item. Refunds of unknown items never
        count; null prices and amounts count as nothing.
        """
        ledger = self.ledger()
        done = {row["delivery"] for row in ledger}
        new = list({d.name: d for d in deliveries if d.name not in done}.values())
        if not new:
            return self.rows()
        run, spark = uuid.uuid4().hex, self.spark
        place = lambda part: f"{self.path}/{part}/run={run}"

        orders = self._read_new([d.orders for d in new if d.orders], ORDERS_SCHEMA, "order_id", "orders")
        orders.select("order_id", day_of("created_at").alias("day"), "price_usd").write.parquet(place("orders"))
        orders = spark.read.parquet(place("orders"))

        refunds = self._read_new([d.refunds for d in new if d.refunds], REFUNDS_SCHEMA, "order_item_refund_id", "refunds")
        refunds = refunds.join(items.select("order_item_id", "order_id"), "order_item_id").select("order_item_refund_id", "order_id", "refund_amount_usd")
        before = self._part("orders")
        lowest = refunds.agg(F.min("order_id")).first()[0]
        known = before.where(F.col("order_id") >= F.lit(lowest)).select("order_id", "day").unionByName(orders.select("order_id", "day"))
        dated = refunds.join(known, "order_id", "left")
        dated.withColumn("waits", F.col("day").isNull()).write.parquet(place("refunds"))
        dated = spark.read.parquet(place("refunds")).where("not waits").select("day", "refund_amount_usd")
        # Refunds that came before their order; each order is new only once.
        waited = self._part("refunds").where("waits").join(orders.select("order_id", "day"), "order_id").select("day", "refund_amount_usd")

        none = F.lit(None).cast("decimal(12,2)")
        changes = orders.select("day", F.lit(1).alias("orders"), F.col("price_usd").alias("revenue"), none.alias("refunded"))
        for some in (dated, waited):
            changes = changes.unionByName(some.select("day", F.lit(0).alias("orders"), none.alias("revenue"), F.col("refund_amount_usd").alias("refunded")))
        money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast(MONEY).alias(column)
        changes = changes.groupBy("day").agg(F.sum("orders").alias("orders"), money("revenue"), money("refunded"))
        stored = self.rows().drop("net_revenue").join(changes.select("day"), "day", "left_semi")
        restated = changes.unionByName(stored).groupBy("day").agg(F.sum("orders").alias("orders"), money("revenue"), money("refunded"))
        restated.coalesce(1).write.parquet(place("days"))

        turn = max((row["turn"] for row in ledger), default=0) + 1
        spark.createDataFrame([(d.name, run, turn) for d in new], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        return self.rows()
