"""Daily net revenue after stops, repeated deliveries and late refunds equals a plain sum over all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from clickpath.sources.net_revenue import Delivery, NetRevenueTable
from clickpath.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, REFUNDS_SCHEMA


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up orders of ten days with refunds, some before their order, some of unknown items."""
    rng, folder = random.Random(6), tmp_path_factory.mktemp("shop")
    start = dt.datetime(2013, 5, 1, 12)
    orders = [(i, start + dt.timedelta(days=i // 6), i, i, 1, 1, rng.choice([None, Decimal("50.00"), Decimal("19.99")]), None) for i in range(60)]
    items = [(i, i, 1, 1, None, None) for i in range(60)] + [(70, 999, 1, 1, None, None)]
    refunds = [(i, start + dt.timedelta(days=rng.randrange(10)), rng.choice([*range(60), 70, 71]), rng.choice([None, Decimal("5.00"), Decimal("0.01")])) for i in range(50)]
    refunds += refunds[:9]
    days = []
    for n in range(10):
        at = start + dt.timedelta(days=n)
        for kind, rows, schema in (("orders", orders, ORDERS_SCHEMA), ("refunds", refunds, REFUNDS_SCHEMA)):
            spark.createDataFrame([r for r in rows if r[1] == at], schema).coalesce(1).write.parquet(f"{folder}/{kind}/{n}")
        days.append(Delivery(f"day {n}", f"{folder}/orders/{n}", f"{folder}/refunds/{n}"))
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for order, at, *_, price, _cost in orders:
        want[at.date()][0] += 1
        want[at.date()][1] += price or 0
    for _id, _at, item, amount in {r[0]: r for r in refunds}.values():
        if item < 60:
            want[orders[item][1].date()][2] += amount or 0
    return days, spark.createDataFrame(items, ITEMS_SCHEMA), {(day, n, a, b, a - b) for day, (n, a, b) in want.items()}


def rows_of(table: NetRevenueTable) -> set[tuple]:
    return {tuple(r) for r in table.rows().collect()}


def test_day_by_day_with_repeats(spark, shop, tmp_path):
    days, items, want = shop
    table = NetRevenueTable(spark, str(tmp_path))
    for n in (0, 3, 4, 10):
        again = [Delivery(f"{d.name} again", d.orders, d.refunds) for d in days[: n // 2]]
        table.apply([*days[:n], *again], items)
    assert rows_of(table) == want
    table.apply(days, items)
    assert rows_of(table) == want


def test_a_stopped_run_is_done_again(spark, shop, tmp_path, monkeypatch):
    days, items, want = shop
    table = NetRevenueTable(spark, str(tmp_path))
    table.apply(days[:5], items)
    before = rows_of(table)
    real = NetRevenueTable.rows
    monkeypatch.setattr(NetRevenueTable, "rows", lambda self: 1 / 0)  # fails after orders and refunds are written
    with pytest.raises(ZeroDivisionError):
        table.apply(days, items)
    monkeypatch.setattr(NetRevenueTable, "rows", real)
    assert rows_of(table) == before
    table.apply(days, items)
    assert rows_of(table) == want


def test_only_touched_days_are_written(spark, shop, tmp_path):
    days, items, _ = shop
    table = NetRevenueTable(spark, str(tmp_path))
    table.apply([Delivery(d.name, d.orders) for d in days], items)
    table.apply([Delivery("late refunds", None, days[2].refunds)], items)
    runs = {r["turn"]: r["run"] for r in table.ledger()}
    assert spark.read.parquet(f"{tmp_path}/days/run={runs[2]}").count() < 10
