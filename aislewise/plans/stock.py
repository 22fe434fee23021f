"""Stock jobs over the landed tables: losses between counts, current stock, order proposals and the supply behind stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import stock
from aislewise.sources.raw import RawTables


def _daily(raw: RawTables) -> DataFrame:
    return stock.daily_stock(raw.inventory_snapshots, raw.sales_transactions, raw.replenishment_logs)


def inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What sales and deliveries leave unexplained between two counts: loss, theft or miscounts."""
    raw = RawTables(spark, root)
    return stock.inventory_reconciliation(_daily(raw), raw.products)


def reorder_proposals(spark: SparkSession, root: str) -> DataFrame:
    """What each store should order now, and from whom."""
    raw = RawTables(spark, root)
    return stock.reorder_proposals(_daily(raw), raw.sales_transactions, raw.replenishment_logs, raw.products, raw.suppliers)


def stockout_supply_trace(spark: SparkSession, root: str) -> DataFrame:
    """Orders on their way, overdue or short before each stockout."""
    raw = RawTables(spark, root)
    return stock.stockout_supply_trace(raw.stockout_events, raw.replenishment_logs, raw.products, raw.suppliers)
