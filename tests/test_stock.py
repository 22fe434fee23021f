"""Stock reports and input drift on small tables, made up for the tests, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from aislewise.operators import drift, stock
from aislewise.sources.schemas import RAW_SCHEMAS


def day(n: int) -> date:
    return date(2025, 3, n)


@pytest.fixture()
def table(spark):
    """A raw table of rows that give some of its columns; the others are null."""

    def make(name: str, *rows: dict):
        schema = RAW_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    return make


SERIES = {"store_id": "s", "sku_id": "i"}


def count(n: int, time: str, units: int | None) -> dict:
    return SERIES | {"snapshot_id": f"{n}-{time}", "snapshot_date": day(n), "snapshot_time": time, "units_on_hand": units, "units_in_backroom": 0}


def sale(n: int, units: int, name: str = "t") -> dict:
    return SERIES | {"transaction_id": name, "sale_date": day(n), "units_sold": units}


def order(name: str, placed: int, came: int | None, ordered: int | None, received: int | None) -> dict:
    days = {"order_date": day(placed), "receive_date": came and day(came)}
    return SERIES | {"replenishment_id": name, "units_ordered": ordered, "units_received": received} | days


def test_counts_are_reconciled_by_what_moved_since(table):
    counts = table("inventory_snapshots", count(1, "08:00", 99), count(1, "20:00", 10), count(3, "08:00", None), count(5, "08:00", 12))
    # The repeated line counts once, the sale of day 5 follows the second count.
    sales = table("sales_transactions", sale(1, 4), sale(1, 4), sale(4, -1, "returned"), sale(5, 2))
    orders = table("replenishment_logs", order("a", 1, 2, 8, 7), order("b", 1, 3, 8, None), order("c", 1, 5, 8, 8))
    products = table("products", {"sku_id": "i", "unit_cost": 2.0})
    daily = stock.daily_stock(counts, sales, orders)
    got = stock.inventory_reconciliation(daily, products).collect()
    assert [tuple(r) for r in got] == [("s", "i", day(1), day(5), 10, 7, 3, 12, -2, -4.0)]
    assert [tuple(r) for r in stock.stock_position(daily).collect()] == [("s", "i", day(5), 12, 8, 2, 18)]


def test_order_covers_threshold_and_safety_stock_in_whole_packs(table):
    product = {"sku_id": "i", "supplier_id": "u", "reorder_point": 10, "safety_stock": 2, "pack_size": 6}
    supplier = {"supplier_id": "u", "lead_time_days_avg": 3.9, "min_order_qty": 12}
    sales, orders = table("sales_transactions", sale(1, 30)), table("replenishment_logs", order("a", 1, None, 4, None))
    for on_hand, wanted in ((30, [(12, True)]), (36, [(6, False)]), (37, [])):
        daily = stock.daily_stock(table("inventory_snapshots", count(1, "08:00", on_hand)), sales, orders)
        got = stock.reorder_proposals(daily, sales, orders, table("products", product), table("suppliers", supplier)).collect()
        assert [(r.order_units, r.meets_minimum) for r in got] == wanted


def test_stockout_sees_orders_as_of_the_day_before(table):
    orders = table(
        "replenishment_logs",
        order("late", 1, None, 5, None),
        order("late", 1, None, 5, None),
        order("short", 2, 8, 9, 6),
        order("same day", 3, 8, 4, None),
        order("on the day", 9, 10, 7, 7),
        order("after", 10, 11, 50, 0),
    )
    episode = SERIES | {"stockout_id": "e", "stockout_date": day(10)}
    stockouts = table("stockout_events", episode, episode, episode | {"sku_id": None}, episode | {"stockout_date": day(1)})
    products, suppliers = table("products", {"sku_id": "i", "supplier_id": None}), table("suppliers")
    got = stock.stockout_supply_trace(stockouts, orders, products, suppliers).collect()
    facts = sorted((str(r.sku_id), r.stockout_date, *r[5:]) for r in got)
    assert facts[0] == ("None", day(10), None, 0, 0, 0, None) and facts[1] == ("i", day(1), None, 0, 0, 0, None)
    assert facts[2:] == [("i", day(10), day(9), 2, 12, 1, 3)] * 2


def test_drift_is_zero_for_equal_and_one_for_disjoint_inputs(spark):
    rows = [(day(1), 1, 1, "a"), (day(1), 2, 2, "b"), (day(9), 1, 5, "b"), (day(9), 2, 6, "b"), (day(9), None, 7, "b")]
    df = spark.createDataFrame(rows, "snapshot_date date, same int, moved int, kind string")
    got = {r.input_name: tuple(r)[1:] for r in drift.input_drift(df, "2025-03-05", ["same", "moved", "kind"], ["kind"]).collect()}
    assert got["same"] == (0.0, pytest.approx(100 / 3), 0.0) and got["moved"] == (0.0, 0.0, 1.0) and got["kind"] == (0.0, 0.0, 0.5)
    empty = drift.input_drift(df.limit(0), "2025-03-05", ["same", "kind"], ["kind"]).collect()
    assert sorted(tuple(r) for r in empty) == [("kind", None, None, None), ("same", None, None, None)]
