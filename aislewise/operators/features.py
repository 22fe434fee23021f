"""Features: daily sales, inventory risk, replenishment signals, shelf efficiency.

Facts are aggregated to their grain before dimension attributes are joined,
so the joins see one row per group instead of one per line. The dimension
keys are unique, which makes the two orders give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.columns import round_half_away, safe_ratio
from aislewise.functions.sqltext import sql_round, with_ctes
from aislewise.operators.core import INVENTORY_CTES, REPLENISHMENT_CTES, SALES_CTES

SERIES = ("store_id", "sku_id")


def daily_totals(fact_sales: DataFrame, *more_keys: str) -> DataFrame:
    """Per store, item and date (and ``more_keys``): units, revenue, unweighted mean price and a 0/1 promotion flag.

    Money is summed as exact decimals and converted to double once, so the
    totals do not depend on the order lines arrive in (batch, stream or a
    re-run after a lost executor all give the same bits).
    """
    exact = "decimal(38,10)"
    return fact_sales.groupBy("store_id", "sku_id", "sale_date", *more_keys).agg(
        F.sum("units_sold").alias("daily_units_sold"),
        F.sum(F.col("revenue").cast(exact)).cast("double").alias("daily_revenue"),
        F.avg(F.col("unit_price_actual").cast(exact)).cast("double").alias("avg_price"),
        F.max(F.when(F.col("is_promoted"), 1).otherwise(0)).cast("int").alias("was_promoted"),
    )


def calendar_columns(date: str, weekend_days: Sequence[int] = (5, 6), holiday_months: Sequence[int] = (11, 12)) -> list[Column]:
    """Month, day of the week (from 0 = Sunday) and the weekend, December and holiday-season flags of a date."""
    month, dow = F.month(date), (F.dayofweek(date) - 1).cast("int")
    return [
        month.cast("int").alias("month"),
        dow.alias("day_of_week"),
        dow.isin(*weekend_days).alias("is_weekend"),
        (month == 12).alias("is_december"),
        month.isin(*holiday_months).alias("is_holiday_season"),
    ]


def daily_context(
    daily: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    weekend_days: Sequence[int] = (5, 6),
    holiday_months: Sequence[int] = (11, 12),
) -> DataFrame:
    """Calendar flags and store and product attributes for daily totals.

    ``day_of_week`` counts from 0 = Sunday; the default weekend is Friday and
    Saturday (days 5 and 6).
    """
    st = stores.select("store_id", "region", "foot_traffic_tier", "store_format")
    pr = products.select("sku_id", "category", "subcategory", "is_perishable")
    return (
        daily.join(st, "store_id", "left")
        .join(pr, "sku_id", "left")
        .select(
            "store_id",
            "sku_id",
            "sale_date",
            "daily_units_sold",
            "daily_revenue",
            "avg_price",
            "was_promoted",
            *calendar_columns("sale_date", weekend_days, holiday_months),
            "region",
            "foot_traffic_tier",
            "store_format",
            "category",
            "subcategory",
            "is_perishable",
        )
    )


def feat_sales_daily(fact_sales: DataFrame, stores: DataFrame, products: DataFrame, **calendar) -> DataFrame:
    """Daily sales per store and item with calendar flags and store and product context.

    Lines are aggregated before the dimension joins, so the joins see one row
    per day instead of one per line.
    """
    return daily_context(daily_totals(fact_sales), stores, products, **calendar)


def feat_inventory_risk(
    fact_inventory: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    min_reliability: float = 0.85,
) -> DataFrame:
    """Snapshots with product and supplier attributes and two supply-risk flags."""
    pr = products.select("sku_id", "reorder_point", "safety_stock", "is_perishable", "category", "supplier_id")
    su = suppliers.select("supplier_id", "reliability_score", "lead_time_days_avg")
    return (
        fact_inventory.join(pr, "sku_id", "left")
        .join(su, "supplier_id", "left")
        .select(
            "store_id",
            "sku_id",
            "snapshot_date",
            "units_on_hand",
            "units_in_backroom",
            "days_of_supply",
            "below_reorder_point",
            "is_stocked_out",
            "is_phantom_inventory",
            "reorder_point",
            "safety_stock",
            "is_perishable",
            "category",
            "reliability_score",
            "lead_time_days_avg",
            (F.col("days_of_supply") < F.col("lead_time_days_avg")).alias("insufficient_supply_for_leadtime"),
            (F.col("reliability_score") < F.lit(min_reliability)).alias("low_reliability_supplier"),
        )
    )


def feat_replenishment_signals(fact_replenishment: DataFrame, emergency: str = "Emergency") -> DataFrame:
    """Per store and item: order counts, lead-time and shortfall statistics."""
    ordered, received = F.col("units_ordered"), F.col("units_received")
    short_pct = F.when(ordered != 0, F.lit(100.0) * (ordered - received) / ordered)
    return fact_replenishment.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("replenishment_count"),
        F.avg("lead_time_actual").alias("avg_lead_time_actual"),
        F.avg("lead_time_variance").alias("avg_lead_time_variance"),
        F.stddev_samp("lead_time_actual").alias("lead_time_volatility"),
        F.avg(ordered - received).alias("avg_shortfall_units"),
        F.avg(short_pct).alias("avg_shortfall_pct"),
        F.stddev_samp(short_pct).alias("shortfall_volatility"),
        F.count_if(F.col("trigger_type") == F.lit(emergency)).alias("emergency_order_count"),
        F.avg("replenishment_cost").alias("avg_replenishment_cost"),
        F.max("replenishment_date").alias("last_replenishment_date"),
    )


def feat_shelf_efficiency(
    feat_sales_daily: DataFrame,
    store_layout: DataFrame,
    products: DataFrame,
    low: float = 0.05,
    high: float = 0.5,
) -> DataFrame:
    """Per assigned slot: mean units per selling day against capacity and facings.

    Status, first match wins: ``dead_stock`` (no sales), ``underperforming``
    (velocity per capacity unit under ``low``), ``high_velocity_undersized``
    (over ``high``), else ``balanced`` (also for a zero or unknown capacity).
    """
    velocity = feat_sales_daily.groupBy(*SERIES).agg(F.avg("daily_units_sold").alias("_v"))
    slots = store_layout.filter(F.col("assigned_sku_id").isNotNull()).withColumnRenamed("assigned_sku_id", "sku_id")
    pr = products.select("sku_id", "category", "is_perishable")
    v = F.coalesce(F.col("_v"), F.lit(0.0))
    per_cap = safe_ratio(v, "capacity_units")
    per_face = safe_ratio(v, "facing_count")
    status = (
        F.when(v == 0, "dead_stock")
        .when(per_cap < low, "underperforming")
        .when(per_cap > high, "high_velocity_undersized")
        .otherwise("balanced")
    )
    return (
        slots.join(velocity, list(SERIES), "left")
        .join(pr, "sku_id", "left")
        .select(
            "store_id",
            "sku_id",
            "aisle_name",
            "shelf_id",
            "slot_id",
            "capacity_units",
            "facing_count",
            v.alias("avg_daily_units_sold"),
            round_half_away(per_cap, 4).alias("sales_per_capacity_unit"),
            round_half_away(per_face, 4).alias("sales_per_facing"),
            "category",
            "is_perishable",
            status.alias("shelf_status"),
        )
    )


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

FEAT_SALES_DAILY_CTE = (
    "feat_sales_daily",
    """SELECT d.store_id, d.sku_id, d.sale_date, d.daily_units_sold, d.daily_revenue, d.avg_price, d.was_promoted,
       CAST(month(d.sale_date) AS INTEGER) AS month,
       CAST(dayofweek(d.sale_date) AS INTEGER) AS day_of_week,
       dayofweek(d.sale_date) IN (5, 6) AS is_weekend,
       month(d.sale_date) = 12 AS is_december,
       month(d.sale_date) IN (11, 12) AS is_holiday_season,
       st.region, st.foot_traffic_tier, st.store_format, p.category, p.subcategory, p.is_perishable
FROM (
  SELECT store_id, sku_id, sale_date, CAST(sum(units_sold) AS BIGINT) AS daily_units_sold,
         CAST(sum(CAST(revenue AS DECIMAL(38, 10))) AS DOUBLE) AS daily_revenue,
         CAST(sum(CAST(unit_price_actual AS DECIMAL(38, 10))) AS DOUBLE) / count(unit_price_actual) AS avg_price,
         CAST(max(CASE WHEN is_promoted THEN 1 ELSE 0 END) AS INTEGER) AS was_promoted
  FROM fact_sales GROUP BY store_id, sku_id, sale_date
) d
LEFT JOIN stores st ON d.store_id = st.store_id
LEFT JOIN products p ON d.sku_id = p.sku_id""",
)

FEAT_INVENTORY_RISK_CTE = (
    "feat_inventory_risk",
    """SELECT f.store_id, f.sku_id, f.snapshot_date, f.units_on_hand, f.units_in_backroom, f.days_of_supply,
       f.below_reorder_point, f.is_stocked_out, f.is_phantom_inventory,
       p.reorder_point, p.safety_stock, p.is_perishable, p.category,
       s.reliability_score, s.lead_time_days_avg,
       f.days_of_supply < s.lead_time_days_avg AS insufficient_supply_for_leadtime,
       s.reliability_score < 0.85 AS low_reliability_supplier
FROM fact_inventory f
LEFT JOIN products p ON f.sku_id = p.sku_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id""",
)

FEAT_REPLENISHMENT_SIGNALS_CTE = (
    "feat_replenishment_signals",
    """SELECT store_id, sku_id,
       CAST(count(*) AS BIGINT) AS replenishment_count,
       avg(lead_time_actual) AS avg_lead_time_actual,
       avg(lead_time_variance) AS avg_lead_time_variance,
       stddev_samp(lead_time_actual) AS lead_time_volatility,
       avg(units_ordered - units_received) AS avg_shortfall_units,
       avg(CASE WHEN units_ordered <> 0 THEN 100.0 * (units_ordered - units_received) / units_ordered END)
         AS avg_shortfall_pct,
       stddev_samp(CASE WHEN units_ordered <> 0 THEN 100.0 * (units_ordered - units_received) / units_ordered END)
         AS shortfall_volatility,
       CAST(count(*) FILTER (WHERE trigger_type = 'Emergency') AS BIGINT) AS emergency_order_count,
       avg(replenishment_cost) AS avg_replenishment_cost,
       max(replenishment_date) AS last_replenishment_date
FROM fact_replenishment GROUP BY store_id, sku_id""",
)

FEAT_SHELF_EFFICIENCY_CTE = (
    "feat_shelf_efficiency",
    f"""SELECT store_id, sku_id, aisle_name, shelf_id, slot_id, capacity_units, facing_count,
       v AS avg_daily_units_sold,
       {sql_round("CASE WHEN capacity_units <> 0 THEN v / capacity_units END", 4)} AS sales_per_capacity_unit,
       {sql_round("CASE WHEN facing_count <> 0 THEN v / facing_count END", 4)} AS sales_per_facing,
       category, is_perishable,
       CASE WHEN v = 0 THEN 'dead_stock'
            WHEN capacity_units <> 0 AND v / capacity_units < 0.05 THEN 'underperforming'
            WHEN capacity_units <> 0 AND v / capacity_units > 0.5 THEN 'high_velocity_undersized'
            ELSE 'balanced' END AS shelf_status
FROM (
  SELECT l.store_id, l.assigned_sku_id AS sku_id, l.aisle_name, l.shelf_id, l.slot_id, l.capacity_units,
         l.facing_count, coalesce(v.v, 0.0) AS v, p.category, p.is_perishable
  FROM store_layout l
  LEFT JOIN (SELECT store_id, sku_id, avg(daily_units_sold) AS v FROM feat_sales_daily GROUP BY store_id, sku_id) v
    ON l.store_id = v.store_id AND l.assigned_sku_id = v.sku_id
  LEFT JOIN products p ON l.assigned_sku_id = p.sku_id
  WHERE l.assigned_sku_id IS NOT NULL
) x""",
)

DAILY_CTES = SALES_CTES + [FEAT_SALES_DAILY_CTE]
RISK_CTES = INVENTORY_CTES + [FEAT_INVENTORY_RISK_CTE]
SIGNAL_CTES = REPLENISHMENT_CTES + [FEAT_REPLENISHMENT_SIGNALS_CTE]
SHELF_CTES = DAILY_CTES + [FEAT_SHELF_EFFICIENCY_CTE]

FEAT_SALES_DAILY_SQL = with_ctes(DAILY_CTES, "SELECT * FROM feat_sales_daily")
FEAT_INVENTORY_RISK_SQL = with_ctes(RISK_CTES, "SELECT * FROM feat_inventory_risk")
FEAT_REPLENISHMENT_SIGNALS_SQL = with_ctes(SIGNAL_CTES, "SELECT * FROM feat_replenishment_signals")
FEAT_SHELF_EFFICIENCY_SQL = with_ctes(SHELF_CTES, "SELECT * FROM feat_shelf_efficiency")
