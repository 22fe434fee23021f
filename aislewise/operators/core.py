"""Star schema: dimensions and the four facts.

Dimension lookups are left joins on exact keys, so facts of unknown stores or
items keep their rows with null attributes. Dimensions are small and bounded
by the catalog or store count; Spark broadcasts them when their estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join otherwise, so no broadcast is forced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sqltext import with_ctes
from aislewise.operators.staging import (
    STG_INVENTORY_CTE,
    STG_REPLENISHMENT_LOGS_CTE,
    STG_SALES_CTE,
    STG_STOCKOUT_EVENTS_CTE,
)


def dim_stores(stg_stores: DataFrame) -> DataFrame:
    return stg_stores


def dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products


def dim_suppliers(stg_suppliers: DataFrame) -> DataFrame:
    return stg_suppliers


def fact_sales(stg_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines plus ``gross_margin`` = (actual price − unit cost) × units."""
    p = products.select("sku_id", "unit_cost")
    return stg_sales.join(p, "sku_id", "left").select(
        "transaction_id",
        "store_id",
        "sku_id",
        "sale_date",
        "units_sold",
        "unit_price_actual",
        "revenue",
        ((F.col("unit_price_actual") - F.col("unit_cost")) * F.col("units_sold")).alias("gross_margin"),
        "is_promoted",
        "promotion_id",
    )


def fact_inventory(stg_inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshots with below-reorder, stocked-out and phantom-inventory flags."""
    p = products.select("sku_id", "reorder_point")
    on_hand, backroom = F.col("units_on_hand"), F.col("units_in_backroom")
    return stg_inventory.join(p, "sku_id", "left").select(
        "snapshot_id",
        "store_id",
        "sku_id",
        "snapshot_date",
        "units_on_hand",
        "units_in_backroom",
        "days_of_supply",
        "expiry_nearest_date",
        (on_hand <= F.col("reorder_point")).alias("below_reorder_point"),
        (on_hand == 0).alias("is_stocked_out"),
        ((backroom > 0) & (on_hand == 0)).alias("is_phantom_inventory"),
    )


def fact_replenishment(stg_replenishment: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Orders with the signed deviation of actual lead time from the supplier's average."""
    p = products.select("sku_id", "supplier_id")
    s = suppliers.select("supplier_id", "lead_time_days_avg")
    return (
        stg_replenishment.join(p, "sku_id", "left")
        .join(s, "supplier_id", "left")
        .select(
            "replenishment_id",
            "store_id",
            "sku_id",
            "replenishment_date",
            "trigger_type",
            "units_ordered",
            "units_received",
            "had_shortfall",
            "replenishment_cost",
            "lead_time_actual",
            (F.col("lead_time_actual") - F.col("lead_time_days_avg")).alias("lead_time_variance"),
        )
    )


def fact_stockouts(stg_stockouts: DataFrame) -> DataFrame:
    return stg_stockouts


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

FACT_SALES_CTE = (
    "fact_sales",
    """SELECT s.transaction_id, s.store_id, s.sku_id, s.sale_date, s.units_sold, s.unit_price_actual, s.revenue,
       (s.unit_price_actual - p.unit_cost) * s.units_sold AS gross_margin, s.is_promoted, s.promotion_id
FROM stg_sales_transactions s LEFT JOIN products p ON s.sku_id = p.sku_id""",
)

FACT_INVENTORY_CTE = (
    "fact_inventory",
    """SELECT i.snapshot_id, i.store_id, i.sku_id, i.snapshot_date, i.units_on_hand, i.units_in_backroom,
       i.days_of_supply, i.expiry_nearest_date,
       i.units_on_hand <= p.reorder_point AS below_reorder_point,
       i.units_on_hand = 0 AS is_stocked_out,
       (i.units_in_backroom > 0 AND i.units_on_hand = 0) AS is_phantom_inventory
FROM stg_inventory_snapshots i LEFT JOIN products p ON i.sku_id = p.sku_id""",
)

FACT_REPLENISHMENT_CTE = (
    "fact_replenishment",
    """SELECT r.replenishment_id, r.store_id, r.sku_id, r.replenishment_date, r.trigger_type, r.units_ordered,
       r.units_received, r.had_shortfall, r.replenishment_cost, r.lead_time_actual,
       r.lead_time_actual - s.lead_time_days_avg AS lead_time_variance
FROM stg_replenishment_logs r
LEFT JOIN products p ON r.sku_id = p.sku_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id""",
)

FACT_STOCKOUTS_CTE = ("fact_stockouts", "SELECT * FROM stg_stockout_events")

SALES_CTES = [STG_SALES_CTE, FACT_SALES_CTE]
INVENTORY_CTES = [STG_INVENTORY_CTE, FACT_INVENTORY_CTE]
REPLENISHMENT_CTES = [STG_REPLENISHMENT_LOGS_CTE, FACT_REPLENISHMENT_CTE]
STOCKOUT_CTES = [STG_STOCKOUT_EVENTS_CTE, FACT_STOCKOUTS_CTE]

FACT_SALES_SQL = with_ctes(SALES_CTES, "SELECT * FROM fact_sales")
FACT_INVENTORY_SQL = with_ctes(INVENTORY_CTES, "SELECT * FROM fact_inventory")
FACT_REPLENISHMENT_SQL = with_ctes(REPLENISHMENT_CTES, "SELECT * FROM fact_replenishment")
FACT_STOCKOUTS_SQL = with_ctes(STOCKOUT_CTES, "SELECT * FROM fact_stockouts")
