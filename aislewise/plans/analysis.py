"""Quality, profiling and feature-validation queries over one raw root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import profiling, quality, validation
from aislewise.plans.retail import Retail
from aislewise.sources.raw import raw_row_counts


def _facts(r: Retail) -> dict[str, DataFrame]:
    return {
        "fact_sales": r.fact_sales,
        "fact_stockouts": r.fact_stockouts,
        "fact_inventory": r.fact_inventory,
        "fact_replenishment": r.fact_replenishment,
    }


def ingest_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded per raw table."""
    return raw_row_counts(spark, root)


# data quality -----------------------------------------------------------------
def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_unique_violations(Retail(spark, root).raw.__getitem__)


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_not_null_counts(Retail(spark, root).raw.__getitem__)


def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_orphans(Retail(spark, root).raw.__getitem__)


def run_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(Retail(spark, root).raw.__getitem__)


# profiling --------------------------------------------------------------------
def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    tables = {**_facts(r), "dim_stores": r.dim_stores, "dim_products": r.dim_products, "dim_suppliers": r.dim_suppliers}
    return profiling.profile_nulls(tables)


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_describe(_facts(Retail(spark, root)))


def profile_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_quantiles_approx(_facts(Retail(spark, root)))


def profile_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_histogram(_facts(Retail(spark, root)))


def profile_density(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_density(_facts(Retail(spark, root)))


def outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return profiling.outliers_iqr(_facts(Retail(spark, root)))


def sample_rows(spark: SparkSession, root: str, n: int = 200_000, seed: int = 7) -> DataFrame:
    return profiling.sample_rows(Retail(spark, root).fact_sales, n=n, seed=seed)


def corr_leadtime_duration(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return profiling.corr_leadtime_duration(r.fact_replenishment, r.fact_stockouts)


def revenue_by_traffic_tier(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return profiling.revenue_by_traffic_tier(r.fact_sales, r.dim_stores)


def revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    return profiling.revenue_monthly(Retail(spark, root).fact_sales)


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return profiling.revenue_by_weekday(Retail(spark, root).fact_sales)


def negative_margin_worst(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return profiling.negative_margin_worst(r.fact_sales, r.dim_products)


def negative_margin_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.negative_margin_summary(Retail(spark, root).fact_sales)


def shortfall_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.shortfall_flag_counts(Retail(spark, root).fact_replenishment)


def shortfall_preview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.shortfall_preview(Retail(spark, root).fact_replenishment)


# feature validation -----------------------------------------------------------
def corr_volatility_shortfall(spark: SparkSession, root: str) -> DataFrame:
    return validation.corr_volatility_shortfall(Retail(spark, root).feat_replenishment_signals)


def stockout_rate_by_supply_flag(spark: SparkSession, root: str) -> DataFrame:
    return validation.stockout_rate_by_flag(Retail(spark, root).feat_inventory_risk, "insufficient_supply_for_leadtime")


def stockout_rate_by_reliability(spark: SparkSession, root: str) -> DataFrame:
    return validation.stockout_rate_by_flag(Retail(spark, root).feat_inventory_risk, "low_reliability_supplier")


def weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    return validation.mean_units_by_flag(Retail(spark, root).feat_sales_daily, "is_weekend")


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    return validation.mean_units_by_flag(Retail(spark, root).feat_sales_daily, "is_holiday_season")


def shortfall_by_stockout(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return validation.shortfall_by_stockout(r.feat_replenishment_signals, r.feat_inventory_risk)


def corr_shortfall_stockout(spark: SparkSession, root: str) -> DataFrame:
    r = Retail(spark, root)
    return validation.corr_shortfall_stockout(r.feat_replenishment_signals, r.feat_inventory_risk)


def shortfall_cost_check(spark: SparkSession, root: str) -> DataFrame:
    return validation.shortfall_cost_check(Retail(spark, root).feat_replenishment_signals)


def shortfall_stats(spark: SparkSession, root: str) -> DataFrame:
    return validation.shortfall_stats(Retail(spark, root).feat_replenishment_signals)


# combined reports -----------------------------------------------------------
REPORT_SCHEMA = "section string, subject string, item string, metric string, value double"


def _long(df: DataFrame, section: str, subject: str, item, metrics: list[str]) -> DataFrame:
    """Stack ``metrics`` of ``df`` into (section, subject, item, metric, value) rows."""
    item_col = item if not isinstance(item, str) else F.col(item).cast("string")
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(
        F.lit(section).alias("section"),
        F.lit(subject).alias("subject"),
        item_col.alias("item"),
        F.explode(F.array(*pairs)).alias("_m"),
    ).select("section", "subject", "item", "_m.metric", "_m.value")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """One long table behind the exploratory charts: nulls, summaries, distributions, outliers, correlation, revenue."""
    r = Retail(spark, root)
    facts = _facts(r)
    dims = {"dim_stores": r.dim_stores, "dim_products": r.dim_products, "dim_suppliers": r.dim_suppliers}
    nulls = profiling.profile_nulls({**facts, **dims})
    describe = profiling.profile_describe(facts)
    outliers = profiling.outliers_iqr(facts)
    corr = profiling.corr_leadtime_duration(r.fact_replenishment, r.fact_stockouts)
    return _union_all(
        [
            _long(nulls, "nulls", "columns", F.concat_ws(".", "table_name", "column_name"), ["null_count", "null_pct"]),
            _long(
                describe,
                "summary",
                "measures",
                F.concat_ws(".", "table_name", "column_name"),
                ["count", "mean", "std", "min", "q25", "q50", "q75", "max"],
            ),
            _long(profiling.profile_histogram(facts), "histogram", "measures",
                  F.concat_ws(".", "table_name", "column_name", "bin_index"), ["bin_start", "bin_end", "row_count"]),
            _long(profiling.profile_density(facts), "density", "measures",
                  F.concat_ws(".", "table_name", "column_name", "point_index"), ["x", "density"]),
            _long(
                outliers,
                "outliers",
                "measures",
                F.concat_ws(".", "table_name", "column_name"),
                ["q1", "q3", "lower", "upper", "outlier_rows", "total_rows", "outlier_pct"],
            ),
            _long(corr, "correlation", "lead_time_variance~duration_days", F.lit("all pairs"),
                  ["pairs", "complete_pairs", "corr"]),
            _long(profiling.revenue_by_traffic_tier(r.fact_sales, r.dim_stores), "revenue", "traffic_tier",
                  "foot_traffic_tier", ["avg_revenue", "lines"]),
            _long(profiling.revenue_monthly(r.fact_sales), "revenue", "month", "sale_month", ["total_revenue"]),
            _long(profiling.revenue_by_weekday(r.fact_sales), "revenue", "weekday", "weekday", ["avg_revenue"]),
            _long(profiling.negative_margin_summary(r.fact_sales), "margin", "negative_margin", F.lit("all lines"),
                  ["negative_margin_txns", "pct_of_all_txns", "total_negative_margin_impact"]),
        ]
    )


def feature_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Do the supply, reliability, calendar and volatility features separate stockouts and demand?"""
    r = Retail(spark, root)
    risk, daily, signals = r.feat_inventory_risk, r.feat_sales_daily, r.feat_replenishment_signals
    rate_metrics = ["inventory_snapshots", "stocked_out_count", "stockout_rate_pct"]
    return _union_all(
        [
            _long(validation.stockout_rate_by_flag(risk, "insufficient_supply_for_leadtime"), "stockout_rate",
                  "insufficient_supply_for_leadtime", "insufficient_supply_for_leadtime", rate_metrics),
            _long(validation.stockout_rate_by_flag(risk, "low_reliability_supplier"), "stockout_rate",
                  "low_reliability_supplier", "low_reliability_supplier", rate_metrics),
            _long(validation.mean_units_by_flag(daily, "is_weekend"), "demand", "is_weekend", "is_weekend",
                  ["avg_units", "rows"]),
            _long(validation.mean_units_by_flag(daily, "is_holiday_season"), "demand", "is_holiday_season",
                  "is_holiday_season", ["avg_units", "rows"]),
            _long(validation.corr_volatility_shortfall(signals), "correlation",
                  "lead_time_volatility~avg_shortfall_pct", F.lit("store-items"), ["rows", "complete_pairs", "corr"]),
        ]
    )


def shortfall_revalidation(spark: SparkSession, root: str) -> DataFrame:
    """Shortfall signals: their summaries, means by stocked-out flag and correlations with it."""
    r = Retail(spark, root)
    signals, risk = r.feat_replenishment_signals, r.feat_inventory_risk
    return _union_all(
        [
            _long(validation.shortfall_stats(signals), "summary", "signals", "column_name",
                  ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
            _long(validation.shortfall_by_stockout(signals, risk), "mean_by_stockout", "is_stocked_out",
                  "is_stocked_out", ["snapshots", "avg_shortfall_pct", "shortfall_volatility"]),
            _long(validation.corr_shortfall_stockout(signals, risk), "correlation", "is_stocked_out",
                  F.lit("snapshots"), ["corr_shortfall_pct", "corr_volatility"]),
            _long(validation.shortfall_cost_check(signals), "correlation", "cost_and_emergency", F.lit("store-items"),
                  ["corr_shortfall_pct_cost", "corr_volatility_cost", "corr_shortfall_pct_emergency"]),
        ]
    )
