"""Queries over the star schema: staging, facts, features, anomalies and marts.

Each function takes a Spark session and the folder of raw tables and returns
the lazy result; callers decide whether to show, store or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import promotions, reports
from aislewise.plans.retail import Retail


def stg_stores(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_stores


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_products


def stg_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_suppliers


def stg_promotions(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_promotions


def stg_store_layout(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_store_layout


def stg_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_sales_transactions


def stg_inventory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_inventory_snapshots


def stg_demand_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_demand_forecasts


def dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).dim_stores


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).dim_products


def dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).dim_suppliers


def fact_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).fact_stockouts


def stg_replenishment_logs(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_replenishment_logs


def stg_stockout_events(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).stg_stockout_events


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).fact_sales


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).fact_inventory


def fact_replenishment(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).fact_replenishment


def feat_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).feat_sales_daily


def feat_inventory_risk(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).feat_inventory_risk


def feat_replenishment_signals(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).feat_replenishment_signals


def feat_shelf_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).feat_shelf_efficiency


def anomaly_sales(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).anomaly_sales


def anomaly_inventory(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).anomaly_inventory


def mart_sales_performance(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).mart_sales_performance


def distinct_skus_approx(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return reports.distinct_skus_approx(r.fact_sales, r.dim_stores, r.dim_products)


def mart_inventory_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).mart_inventory_health_summary


def mart_replenishment_performance(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).mart_replenishment_performance


def mart_stockout_summary(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).mart_stockout_summary


def shelf_removal_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).shelf_removal_candidates


def shelf_expansion_candidates(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).shelf_expansion_candidates


def shelf_swap_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return Retail(spark, root).mart_shelf_swap_recommendations


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """Each promotion's actual lift in units against the planned one."""
    r = Retail(spark, root)
    return promotions.promotion_lift(r.stg_promotions, r.stg_sales_transactions)
