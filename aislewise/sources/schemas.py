"""Declared schemas of the ten raw retail tables.

Every raw table is read with one of these schemas instead of inferring types,
so a file whose column types drift fails loudly instead of silently changing
downstream results. Keys are strings; money and ratios are doubles; counts are
longs; calendar columns are dates. ``loaded_at`` is the arrival stamp used by
the streaming jobs; staging drops it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "stores": _struct(
        ("store_id", S), ("store_name", S), ("region", S), ("city", S), ("state", S),
        ("store_format", S), ("foot_traffic_tier", S), ("num_aisles", L),
        ("open_date", DT), ("sq_footage", L),
    ),
    "products": _struct(
        ("sku_id", S), ("product_name", S), ("brand", S), ("category", S), ("subcategory", S),
        ("unit_price", D), ("unit_cost", D), ("unit_weight_g", D), ("shelf_life_days", L),
        ("is_perishable", B), ("supplier_id", S), ("barcode", S), ("pack_size", L),
        ("reorder_point", L), ("safety_stock", L),
    ),
    "suppliers": _struct(
        ("supplier_id", S), ("supplier_name", S), ("country", S), ("lead_time_days_avg", D),
        ("lead_time_days_std", D), ("reliability_score", D), ("min_order_qty", L),
        ("contract_start", DT), ("payment_terms_days", L),
    ),
    "promotions": _struct(
        ("promotion_id", S), ("promotion_name", S), ("promo_type", S), ("start_date", DT),
        ("end_date", DT), ("discount_pct", D), ("sku_id", S), ("store_id", S),
        ("demand_lift_factor", D),
    ),
    "store_layout": _struct(
        ("layout_id", S), ("store_id", S), ("aisle_id", S), ("aisle_name", S), ("shelf_id", S),
        ("slot_id", S), ("capacity_units", L), ("assigned_sku_id", S), ("facing_count", L),
    ),
    "sales_transactions": _struct(
        ("transaction_id", S), ("store_id", S), ("sku_id", S), ("sale_date", DT),
        ("units_sold", L), ("unit_price_actual", D), ("revenue", D), ("is_promoted", B),
        ("promotion_id", S), ("loaded_at", TS),
    ),
    "inventory_snapshots": _struct(
        ("snapshot_id", S), ("store_id", S), ("sku_id", S), ("snapshot_date", DT),
        ("snapshot_time", S), ("units_on_hand", L), ("units_in_backroom", L),
        ("days_of_supply", D), ("expiry_nearest_date", DT), ("loaded_at", TS),
    ),
    "replenishment_logs": _struct(
        ("replenishment_id", S), ("store_id", S), ("sku_id", S), ("replenishment_date", DT),
        ("trigger_type", S), ("units_ordered", L), ("units_received", L), ("order_date", DT),
        ("receive_date", DT), ("lead_time_actual", L), ("replenishment_cost", D),
        ("associate_id", S),
    ),
    "stockout_events": _struct(
        ("stockout_id", S), ("store_id", S), ("sku_id", S), ("stockout_date", DT),
        ("restock_date", DT), ("duration_days", L), ("estimated_lost_units", L),
        ("estimated_lost_revenue", D), ("root_cause", S),
    ),
    "demand_forecasts": _struct(
        ("forecast_id", S), ("store_id", S), ("sku_id", S), ("forecast_date", DT),
        ("forecast_units", D), ("forecast_method", S), ("created_at", TS),
        ("lower_bound_90", D), ("upper_bound_90", D),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The date columns each raw table stages as DateType.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "stores": ("open_date",),
    "products": (),
    "suppliers": ("contract_start",),
    "promotions": ("start_date", "end_date"),
    "store_layout": (),
    "sales_transactions": ("sale_date",),
    "inventory_snapshots": ("snapshot_date", "expiry_nearest_date"),
    "replenishment_logs": ("replenishment_date", "order_date", "receive_date"),
    "stockout_events": ("stockout_date", "restock_date"),
    "demand_forecasts": ("forecast_date", "created_at"),
}
