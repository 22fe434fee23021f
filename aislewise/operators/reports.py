"""Reporting marts and shelf-space recommendations.

All dimension joins are left joins, so facts of unknown stores, items or
suppliers form null groups instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.columns import count_true, pct
from aislewise.functions.sqltext import sql_round, with_ctes
from aislewise.operators.core import INVENTORY_CTES, REPLENISHMENT_CTES, SALES_CTES, STOCKOUT_CTES
from aislewise.operators.features import SHELF_CTES


def mart_sales_performance(fact_sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units, revenue, margin, promoted revenue and distinct items by region and category."""
    promo_rev = F.when(F.col("is_promoted") & F.col("revenue").isNotNull(), F.col("revenue"))
    return (
        fact_sales.join(stores.select("store_id", "region"), "store_id", "left")
        .join(products.select("sku_id", "category"), "sku_id", "left")
        .groupBy("region", "category", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.sum("units_sold").alias("total_units_sold"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("gross_margin").alias("total_gross_margin"),
            F.coalesce(F.sum(promo_rev), F.lit(0.0)).alias("promo_revenue"),
            F.countDistinct("sku_id").alias("distinct_skus_sold"),
        )
    )


def distinct_skus_approx(
    fact_sales: DataFrame, stores: DataFrame, products: DataFrame, log_registers: int = 14
) -> DataFrame:
    """Approximate distinct items sold per region, category and month.

    Each group keeps a HyperLogLog sketch of at most ``2 ** log_registers``
    registers instead of its item ids. Small groups are kept as lists of
    hashes, which makes their counts exact; large ones are off by about 1%.
    """
    return (
        fact_sales.join(stores.select("store_id", "region"), "store_id", "left")
        .join(products.select("sku_id", "category"), "sku_id", "left")
        .groupBy("region", "category", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("sku_id", log_registers)), F.lit(0)).alias("distinct_skus_estimate"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def mart_inventory_health_summary(fact_inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Snapshot counts, days of supply and flag counts by region, category and perishability."""
    return (
        fact_inventory.join(stores.select("store_id", "region"), "store_id", "left")
        .join(products.select("sku_id", "category", "is_perishable"), "sku_id", "left")
        .groupBy("region", "category", "is_perishable")
        .agg(
            F.count(F.lit(1)).alias("snapshot_count"),
            F.avg("days_of_supply").alias("avg_days_of_supply"),
            count_true("below_reorder_point").alias("below_reorder_count"),
            count_true("is_stocked_out").alias("stocked_out_count"),
            count_true("is_phantom_inventory").alias("phantom_inventory_count"),
        )
        .withColumn("phantom_inventory_pct", pct("phantom_inventory_count", "snapshot_count"))
    )


def mart_replenishment_performance(
    fact_replenishment: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Order volume, fulfillment, lead-time deviation and cost by region, category, supplier and trigger."""
    return (
        fact_replenishment.join(stores.select("store_id", "region"), "store_id", "left")
        .join(products.select("sku_id", "category", "supplier_id"), "sku_id", "left")
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
        .groupBy("region", "category", "supplier_name", "trigger_type")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("units_ordered").alias("total_units_ordered"),
            F.sum("units_received").alias("total_units_received"),
            F.avg("lead_time_variance").alias("avg_lead_time_variance"),
            F.sum("replenishment_cost").alias("total_cost"),
            count_true("had_shortfall").alias("shortfall_orders"),
        )
        .select(
            "region",
            "category",
            "supplier_name",
            "trigger_type",
            "order_count",
            "total_units_ordered",
            "total_units_received",
            pct("total_units_received", "total_units_ordered").alias("fulfillment_rate_pct"),
            "avg_lead_time_variance",
            "total_cost",
            "shortfall_orders",
        )
    )


def mart_stockout_summary(
    fact_stockouts: DataFrame, stores: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Stockout counts, losses, duration and supplier quality by region, format, category and cause."""
    return (
        fact_stockouts.join(stores.select("store_id", "region", "store_format"), "store_id", "left")
        .join(products.select("sku_id", "category", "supplier_id"), "sku_id", "left")
        .join(suppliers.select("supplier_id", "reliability_score", "lead_time_days_avg"), "supplier_id", "left")
        .groupBy("region", "store_format", "category", "root_cause")
        .agg(
            F.count(F.lit(1)).alias("stockout_events"),
            F.sum("estimated_lost_units").alias("total_lost_units"),
            F.sum("estimated_lost_revenue").alias("total_lost_revenue"),
            F.avg("duration_days").alias("avg_duration_days"),
            F.avg("reliability_score").alias("avg_supplier_reliability"),
            F.avg("lead_time_days_avg").alias("avg_supplier_lead_time"),
        )
    )


_SLOT_COLUMNS = ("store_id", "sku_id", "aisle_name", "shelf_id", "slot_id", "capacity_units", "facing_count", "category")


def chainwide_units(fact_sales: DataFrame) -> DataFrame:
    """Total units per item over all stores (partial aggregation absorbs hot items)."""
    return fact_sales.groupBy("sku_id").agg(F.sum("units_sold").alias("total_units_chainwide"))


def shelf_removal_candidates(feat_shelf_efficiency: DataFrame, fact_sales: DataFrame, min_units: int = 1000) -> DataFrame:
    """Dead-stock slots whose item sold more than ``min_units`` across the chain."""
    dead = feat_shelf_efficiency.filter(F.col("shelf_status") == "dead_stock")
    return (
        dead.join(chainwide_units(fact_sales), "sku_id", "inner")
        .filter(F.col("total_units_chainwide") > min_units)
        .select(*_SLOT_COLUMNS, "total_units_chainwide")
    )


def shelf_expansion_candidates(feat_shelf_efficiency: DataFrame) -> DataFrame:
    """Slots whose velocity exceeds half their capacity per day."""
    return feat_shelf_efficiency.filter(F.col("shelf_status") == "high_velocity_undersized").select(
        *_SLOT_COLUMNS, "avg_daily_units_sold", "sales_per_capacity_unit"
    )


def shelf_swap_recommendations(removals: DataFrame, expansions: DataFrame) -> DataFrame:
    """Removal and expansion candidates stacked with type-specific evidence; slots are not paired."""
    r = removals.select(
        *_SLOT_COLUMNS,
        F.lit("removal_candidate").alias("recommendation_type"),
        F.col("total_units_chainwide").alias("evidence_chainwide_units"),
        F.lit(None).cast("double").alias("avg_daily_units_sold"),
        F.lit(None).cast("double").alias("sales_per_capacity_unit"),
    )
    e = expansions.select(
        *_SLOT_COLUMNS,
        F.lit("expansion_candidate").alias("recommendation_type"),
        F.lit(None).cast("long").alias("evidence_chainwide_units"),
        "avg_daily_units_sold",
        "sales_per_capacity_unit",
    )
    return r.unionByName(e)


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

MART_SALES_PERFORMANCE_SQL = with_ctes(
    SALES_CTES,
    """SELECT st.region, p.category, CAST(date_trunc('month', f.sale_date) AS DATE) AS sale_month,
       CAST(sum(f.units_sold) AS BIGINT) AS total_units_sold, sum(f.revenue) AS total_revenue,
       sum(f.gross_margin) AS total_gross_margin,
       coalesce(sum(CASE WHEN f.is_promoted THEN f.revenue END), 0.0) AS promo_revenue,
       CAST(count(DISTINCT f.sku_id) AS BIGINT) AS distinct_skus_sold
FROM fact_sales f LEFT JOIN stores st ON f.store_id = st.store_id LEFT JOIN products p ON f.sku_id = p.sku_id
GROUP BY 1, 2, 3""",
)

MART_INVENTORY_HEALTH_SUMMARY_SQL = with_ctes(
    INVENTORY_CTES,
    f"""SELECT region, category, is_perishable, snapshot_count, avg_days_of_supply, below_reorder_count,
       stocked_out_count, phantom_inventory_count,
       {sql_round("100.0 * phantom_inventory_count / snapshot_count", 2)} AS phantom_inventory_pct
FROM (
  SELECT st.region, p.category, p.is_perishable, CAST(count(*) AS BIGINT) AS snapshot_count,
         avg(f.days_of_supply) AS avg_days_of_supply,
         CAST(count(*) FILTER (WHERE f.below_reorder_point) AS BIGINT) AS below_reorder_count,
         CAST(count(*) FILTER (WHERE f.is_stocked_out) AS BIGINT) AS stocked_out_count,
         CAST(count(*) FILTER (WHERE f.is_phantom_inventory) AS BIGINT) AS phantom_inventory_count
  FROM fact_inventory f LEFT JOIN stores st ON f.store_id = st.store_id LEFT JOIN products p ON f.sku_id = p.sku_id
  GROUP BY 1, 2, 3
) g""",
)

MART_REPLENISHMENT_PERFORMANCE_SQL = with_ctes(
    REPLENISHMENT_CTES,
    f"""SELECT region, category, supplier_name, trigger_type, order_count, total_units_ordered, total_units_received,
       {sql_round("CASE WHEN total_units_ordered <> 0 THEN 100.0 * total_units_received / total_units_ordered END", 2)}
         AS fulfillment_rate_pct,
       avg_lead_time_variance, total_cost, shortfall_orders
FROM (
  SELECT st.region, p.category, su.supplier_name, f.trigger_type, CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(f.units_ordered) AS BIGINT) AS total_units_ordered,
         CAST(sum(f.units_received) AS BIGINT) AS total_units_received,
         avg(f.lead_time_variance) AS avg_lead_time_variance, sum(f.replenishment_cost) AS total_cost,
         CAST(count(*) FILTER (WHERE f.had_shortfall) AS BIGINT) AS shortfall_orders
  FROM fact_replenishment f
  LEFT JOIN stores st ON f.store_id = st.store_id
  LEFT JOIN products p ON f.sku_id = p.sku_id
  LEFT JOIN suppliers su ON p.supplier_id = su.supplier_id
  GROUP BY 1, 2, 3, 4
) g""",
)

MART_STOCKOUT_SUMMARY_SQL = with_ctes(
    STOCKOUT_CTES,
    """SELECT st.region, st.store_format, p.category, f.root_cause, CAST(count(*) AS BIGINT) AS stockout_events,
       CAST(sum(f.estimated_lost_units) AS BIGINT) AS total_lost_units,
       sum(f.estimated_lost_revenue) AS total_lost_revenue, avg(f.duration_days) AS avg_duration_days,
       avg(su.reliability_score) AS avg_supplier_reliability, avg(su.lead_time_days_avg) AS avg_supplier_lead_time
FROM fact_stockouts f
LEFT JOIN stores st ON f.store_id = st.store_id
LEFT JOIN products p ON f.sku_id = p.sku_id
LEFT JOIN suppliers su ON p.supplier_id = su.supplier_id
GROUP BY 1, 2, 3, 4""",
)

SHELF_REMOVAL_CANDIDATES_CTE = (
    "shelf_removal_candidates",
    """SELECT e.store_id, e.sku_id, e.aisle_name, e.shelf_id, e.slot_id, e.capacity_units, e.facing_count, e.category,
       c.total_units_chainwide
FROM feat_shelf_efficiency e
JOIN (SELECT sku_id, CAST(sum(units_sold) AS BIGINT) AS total_units_chainwide FROM fact_sales GROUP BY sku_id) c
  ON e.sku_id = c.sku_id
WHERE e.shelf_status = 'dead_stock' AND c.total_units_chainwide > 1000""",
)

SHELF_EXPANSION_CANDIDATES_CTE = (
    "shelf_expansion_candidates",
    """SELECT store_id, sku_id, aisle_name, shelf_id, slot_id, capacity_units, facing_count, category,
       avg_daily_units_sold, sales_per_capacity_unit
FROM feat_shelf_efficiency WHERE shelf_status = 'high_velocity_undersized'""",
)

SHELF_SWAP_RECOMMENDATIONS_CTE = (
    "shelf_swap_recommendations",
    """SELECT store_id, sku_id, aisle_name, shelf_id, slot_id, capacity_units, facing_count, category,
       'removal_candidate' AS recommendation_type, total_units_chainwide AS evidence_chainwide_units,
       CAST(NULL AS DOUBLE) AS avg_daily_units_sold, CAST(NULL AS DOUBLE) AS sales_per_capacity_unit
FROM shelf_removal_candidates
UNION ALL
SELECT store_id, sku_id, aisle_name, shelf_id, slot_id, capacity_units, facing_count, category,
       'expansion_candidate', CAST(NULL AS BIGINT), avg_daily_units_sold, sales_per_capacity_unit
FROM shelf_expansion_candidates""",
)

SWAP_CTES = SHELF_CTES + [SHELF_REMOVAL_CANDIDATES_CTE, SHELF_EXPANSION_CANDIDATES_CTE, SHELF_SWAP_RECOMMENDATIONS_CTE]

SHELF_REMOVAL_CANDIDATES_SQL = with_ctes(SWAP_CTES[:-2], "SELECT * FROM shelf_removal_candidates")
SHELF_EXPANSION_CANDIDATES_SQL = with_ctes(
    SHELF_CTES + [SHELF_EXPANSION_CANDIDATES_CTE], "SELECT * FROM shelf_expansion_candidates"
)
SHELF_SWAP_RECOMMENDATIONS_SQL = with_ctes(SWAP_CTES, "SELECT * FROM shelf_swap_recommendations")
