"""Staging: fixed column lists, typed dates and two derived flags.

Staging keeps every raw row, repeated rows included; nothing is deduplicated
or repaired here. The data-quality rules report problems instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.columns import epoch_day_date
from aislewise.functions.sqltext import with_ctes
from aislewise.sources.schemas import DATE_COLUMNS, RAW_SCHEMAS

# Raw columns that staging drops: arrival stamps only matter to the streams.
_DROPPED = {"sales_transactions": ("loaded_at",), "inventory_snapshots": ("loaded_at",)}


def _stage(raw: DataFrame, table: str) -> DataFrame:
    cols = []
    for field in RAW_SCHEMAS[table].fields:
        name = field.name
        if name in _DROPPED.get(table, ()):
            continue
        c = F.col(name)
        if name in DATE_COLUMNS[table]:
            c = epoch_day_date(c) if field.dataType.typeName() == "timestamp" else c.cast("date")
        cols.append(c.alias(name))
    return raw.select(*cols)


def stg_stores(raw: DataFrame) -> DataFrame:
    return _stage(raw, "stores")


def stg_products(raw: DataFrame) -> DataFrame:
    return _stage(raw, "products")


def stg_suppliers(raw: DataFrame) -> DataFrame:
    return _stage(raw, "suppliers")


def stg_promotions(raw: DataFrame) -> DataFrame:
    return _stage(raw, "promotions")


def stg_store_layout(raw: DataFrame) -> DataFrame:
    return _stage(raw, "store_layout")


def stg_sales_transactions(raw: DataFrame) -> DataFrame:
    return _stage(raw, "sales_transactions")


def stg_inventory_snapshots(raw: DataFrame) -> DataFrame:
    return _stage(raw, "inventory_snapshots")


def stg_replenishment_logs(raw: DataFrame) -> DataFrame:
    """Orders with typed dates and ``had_shortfall`` (received < ordered)."""
    return _stage(raw, "replenishment_logs").withColumn(
        "had_shortfall", F.col("units_received") < F.col("units_ordered")
    )


def stg_stockout_events(raw: DataFrame) -> DataFrame:
    """Stockout episodes with ``is_ongoing`` (no restock date yet)."""
    return _stage(raw, "stockout_events").withColumn("is_ongoing", F.col("restock_date").isNull())


def stg_demand_forecasts(raw: DataFrame) -> DataFrame:
    return _stage(raw, "demand_forecasts")


STAGERS = {
    "stores": stg_stores,
    "products": stg_products,
    "suppliers": stg_suppliers,
    "promotions": stg_promotions,
    "store_layout": stg_store_layout,
    "sales_transactions": stg_sales_transactions,
    "inventory_snapshots": stg_inventory_snapshots,
    "replenishment_logs": stg_replenishment_logs,
    "stockout_events": stg_stockout_events,
    "demand_forecasts": stg_demand_forecasts,
}

# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

STG_REPLENISHMENT_LOGS_CTE = (
    "stg_replenishment_logs",
    """SELECT replenishment_id, store_id, sku_id, CAST(replenishment_date AS DATE) AS replenishment_date,
       trigger_type, units_ordered, units_received, CAST(order_date AS DATE) AS order_date,
       CAST(receive_date AS DATE) AS receive_date, lead_time_actual, replenishment_cost, associate_id,
       units_received < units_ordered AS had_shortfall
FROM replenishment_logs""",
)

STG_STOCKOUT_EVENTS_CTE = (
    "stg_stockout_events",
    """SELECT stockout_id, store_id, sku_id, CAST(stockout_date AS DATE) AS stockout_date,
       CAST(restock_date AS DATE) AS restock_date, duration_days, estimated_lost_units,
       estimated_lost_revenue, root_cause, restock_date IS NULL AS is_ongoing
FROM stockout_events""",
)

STG_SALES_CTE = (
    "stg_sales_transactions",
    """SELECT transaction_id, store_id, sku_id, CAST(sale_date AS DATE) AS sale_date, units_sold,
       unit_price_actual, revenue, is_promoted, promotion_id
FROM sales_transactions""",
)

STG_INVENTORY_CTE = (
    "stg_inventory_snapshots",
    """SELECT snapshot_id, store_id, sku_id, CAST(snapshot_date AS DATE) AS snapshot_date, snapshot_time,
       units_on_hand, units_in_backroom, days_of_supply, CAST(expiry_nearest_date AS DATE) AS expiry_nearest_date
FROM inventory_snapshots""",
)

STG_REPLENISHMENT_LOGS_SQL = with_ctes([STG_REPLENISHMENT_LOGS_CTE], "SELECT * FROM stg_replenishment_logs")
STG_STOCKOUT_EVENTS_SQL = with_ctes([STG_STOCKOUT_EVENTS_CTE], "SELECT * FROM stg_stockout_events")

STG_STORES_CTE = (
    "stg_stores",
    """SELECT store_id, store_name, region, city, state, store_format, foot_traffic_tier, num_aisles,
       CAST(open_date AS DATE) AS open_date, sq_footage
FROM stores""",
)

STG_PRODUCTS_CTE = (
    "stg_products",
    """SELECT sku_id, product_name, brand, category, subcategory, unit_price, unit_cost, unit_weight_g,
       shelf_life_days, is_perishable, supplier_id, barcode, pack_size, reorder_point, safety_stock
FROM products""",
)

STG_SUPPLIERS_CTE = (
    "stg_suppliers",
    """SELECT supplier_id, supplier_name, country, lead_time_days_avg, lead_time_days_std, reliability_score,
       min_order_qty, CAST(contract_start AS DATE) AS contract_start, payment_terms_days
FROM suppliers""",
)

STG_PROMOTIONS_CTE = (
    "stg_promotions",
    """SELECT promotion_id, promotion_name, promo_type, CAST(start_date AS DATE) AS start_date,
       CAST(end_date AS DATE) AS end_date, discount_pct, sku_id, store_id, demand_lift_factor
FROM promotions""",
)

STG_STORE_LAYOUT_CTE = (
    "stg_store_layout",
    """SELECT layout_id, store_id, aisle_id, aisle_name, shelf_id, slot_id, capacity_units, assigned_sku_id,
       facing_count
FROM store_layout""",
)

STG_DEMAND_FORECASTS_CTE = (
    "stg_demand_forecasts",
    """SELECT forecast_id, store_id, sku_id, CAST(forecast_date AS DATE) AS forecast_date, forecast_units,
       forecast_method, CAST(created_at AS DATE) AS created_at, lower_bound_90, upper_bound_90
FROM demand_forecasts""",
)

STG_STORES_SQL = with_ctes([STG_STORES_CTE], "SELECT * FROM stg_stores")
STG_PRODUCTS_SQL = with_ctes([STG_PRODUCTS_CTE], "SELECT * FROM stg_products")
STG_SUPPLIERS_SQL = with_ctes([STG_SUPPLIERS_CTE], "SELECT * FROM stg_suppliers")
STG_PROMOTIONS_SQL = with_ctes([STG_PROMOTIONS_CTE], "SELECT * FROM stg_promotions")
STG_STORE_LAYOUT_SQL = with_ctes([STG_STORE_LAYOUT_CTE], "SELECT * FROM stg_store_layout")
STG_SALES_TRANSACTIONS_SQL = with_ctes([STG_SALES_CTE], "SELECT * FROM stg_sales_transactions")
STG_INVENTORY_SNAPSHOTS_SQL = with_ctes([STG_INVENTORY_CTE], "SELECT * FROM stg_inventory_snapshots")
STG_DEMAND_FORECASTS_SQL = with_ctes([STG_DEMAND_FORECASTS_CTE], "SELECT * FROM stg_demand_forecasts")
