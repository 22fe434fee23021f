"""The retail model of one raw root: staged tables, facts and features, built lazily.

``Retail(spark, root)`` exposes every intermediate table as a lazy
DataFrame. Nothing runs until an action, so Catalyst sees each query's whole
plan and prunes columns and pushes filters down to the Parquet scans.
``warehouse.Warehouse`` has the stored ones of these tables under the same
names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import anomalies, core, features, reports, staging
from aislewise.sources.raw import RawTables


class Retail:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_stores(self) -> DataFrame:
        return staging.stg_stores(self.raw.stores)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return staging.stg_suppliers(self.raw.suppliers)

    @cached_property
    def stg_promotions(self) -> DataFrame:
        return staging.stg_promotions(self.raw.promotions)

    @cached_property
    def stg_store_layout(self) -> DataFrame:
        return staging.stg_store_layout(self.raw.store_layout)

    @cached_property
    def stg_sales_transactions(self) -> DataFrame:
        return staging.stg_sales_transactions(self.raw.sales_transactions)

    @cached_property
    def stg_inventory_snapshots(self) -> DataFrame:
        return staging.stg_inventory_snapshots(self.raw.inventory_snapshots)

    @cached_property
    def stg_replenishment_logs(self) -> DataFrame:
        return staging.stg_replenishment_logs(self.raw.replenishment_logs)

    @cached_property
    def stg_stockout_events(self) -> DataFrame:
        return staging.stg_stockout_events(self.raw.stockout_events)

    @cached_property
    def stg_demand_forecasts(self) -> DataFrame:
        return staging.stg_demand_forecasts(self.raw.demand_forecasts)

    # star schema -----------------------------------------------------------
    @cached_property
    def dim_stores(self) -> DataFrame:
        return core.dim_stores(self.stg_stores)

    @cached_property
    def dim_products(self) -> DataFrame:
        return core.dim_products(self.stg_products)

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return core.dim_suppliers(self.stg_suppliers)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return core.fact_sales(self.stg_sales_transactions, self.dim_products)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return core.fact_inventory(self.stg_inventory_snapshots, self.dim_products)

    @cached_property
    def fact_replenishment(self) -> DataFrame:
        return core.fact_replenishment(self.stg_replenishment_logs, self.dim_products, self.dim_suppliers)

    @cached_property
    def fact_stockouts(self) -> DataFrame:
        return core.fact_stockouts(self.stg_stockout_events)

    # features --------------------------------------------------------------
    @cached_property
    def feat_sales_daily(self) -> DataFrame:
        return features.feat_sales_daily(self.fact_sales, self.dim_stores, self.dim_products)

    @cached_property
    def feat_inventory_risk(self) -> DataFrame:
        return features.feat_inventory_risk(self.fact_inventory, self.dim_products, self.dim_suppliers)

    @cached_property
    def feat_replenishment_signals(self) -> DataFrame:
        return features.feat_replenishment_signals(self.fact_replenishment)

    @cached_property
    def feat_shelf_efficiency(self) -> DataFrame:
        return features.feat_shelf_efficiency(self.feat_sales_daily, self.stg_store_layout, self.dim_products)

    # anomalies ---------------------------------------------------------------
    @cached_property
    def anomaly_sales(self) -> DataFrame:
        return anomalies.anomaly_sales(self.feat_sales_daily)

    @cached_property
    def anomaly_inventory(self) -> DataFrame:
        return anomalies.anomaly_inventory(self.fact_inventory)

    # reports -----------------------------------------------------------------
    @cached_property
    def mart_sales_performance(self) -> DataFrame:
        return reports.mart_sales_performance(self.fact_sales, self.dim_stores, self.dim_products)

    @cached_property
    def mart_inventory_health_summary(self) -> DataFrame:
        return reports.mart_inventory_health_summary(self.fact_inventory, self.dim_stores, self.dim_products)

    @cached_property
    def mart_replenishment_performance(self) -> DataFrame:
        return reports.mart_replenishment_performance(
            self.fact_replenishment, self.dim_stores, self.dim_products, self.dim_suppliers
        )

    @cached_property
    def mart_stockout_summary(self) -> DataFrame:
        return reports.mart_stockout_summary(self.fact_stockouts, self.dim_stores, self.dim_products, self.dim_suppliers)

    @cached_property
    def shelf_removal_candidates(self) -> DataFrame:
        return reports.shelf_removal_candidates(self.feat_shelf_efficiency, self.fact_sales)

    @cached_property
    def shelf_expansion_candidates(self) -> DataFrame:
        return reports.shelf_expansion_candidates(self.feat_shelf_efficiency)

    @cached_property
    def mart_shelf_swap_recommendations(self) -> DataFrame:
        return reports.shelf_swap_recommendations(self.shelf_removal_candidates, self.shelf_expansion_candidates)
