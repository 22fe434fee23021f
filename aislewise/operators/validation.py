"""Feature validation: do the engineered signals separate stockouts and demand?

The snapshot-to-signal analyses join every inventory snapshot to its store
and item's replenishment signals. Snapshots are first counted per store, item
and stocked-out flag, so the join and the weighted means see one row per key
and flag instead of one per snapshot, with the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.columns import count_true, pct
from aislewise.functions.sqltext import sql_round, with_ctes
from aislewise.functions.stats import DESCRIBE_DDL, complete_pairs, describe_columns, safe_corr
from aislewise.operators.features import DAILY_CTES, RISK_CTES, SIGNAL_CTES
from aislewise.operators.profiling import pearson_from_moments

KEY = ["store_id", "sku_id"]


def corr_volatility_shortfall(signals: DataFrame) -> DataFrame:
    """Correlation of lead-time volatility with mean shortfall percent, where volatility is known."""
    known = signals.filter(F.col("lead_time_volatility").isNotNull())
    return known.agg(
        F.count(F.lit(1)).alias("rows"),
        complete_pairs("lead_time_volatility", "avg_shortfall_pct").alias("complete_pairs"),
        safe_corr("lead_time_volatility", "avg_shortfall_pct").alias("corr"),
    )


def stockout_rate_by_flag(risk: DataFrame, flag: str) -> DataFrame:
    """Snapshots, stocked-out snapshots and the same-day stockout rate per flag value."""
    return (
        risk.groupBy(flag)
        .agg(
            F.count(F.lit(1)).alias("inventory_snapshots"),
            count_true("is_stocked_out").alias("stocked_out_count"),
        )
        .withColumn("stockout_rate_pct", pct("stocked_out_count", "inventory_snapshots"))
    )


def mean_units_by_flag(daily: DataFrame, flag: str) -> DataFrame:
    return daily.groupBy(flag).agg(F.avg("daily_units_sold").alias("avg_units"), F.count(F.lit(1)).alias("rows"))


def _snapshot_counts(risk: DataFrame) -> DataFrame:
    return (
        risk.filter(F.col("is_stocked_out").isNotNull())
        .groupBy(*KEY, "is_stocked_out")
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def shortfall_by_stockout(signals: DataFrame, risk: DataFrame) -> DataFrame:
    """Snapshot-weighted mean shortfall signals by stocked-out flag."""
    j = _snapshot_counts(risk).join(signals.select(*KEY, "avg_shortfall_pct", "shortfall_volatility"), KEY)
    w = F.col("_w")

    def wmean(c: str):
        v = F.col(c)
        return F.try_divide(F.sum(F.when(v.isNotNull(), v * w)), F.sum(F.when(v.isNotNull(), w)).cast("double"))

    return j.groupBy("is_stocked_out").agg(
        F.sum(w).alias("snapshots"),
        wmean("avg_shortfall_pct").alias("avg_shortfall_pct"),
        wmean("shortfall_volatility").alias("shortfall_volatility"),
    )


def corr_shortfall_stockout(signals: DataFrame, risk: DataFrame) -> DataFrame:
    """Correlation of each shortfall signal with the 0/1 stocked-out flag, snapshot-weighted."""
    counts = (
        risk.filter(F.col("is_stocked_out").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"), count_true("is_stocked_out").alias("_s"))
    )
    j = counts.join(signals.select(*KEY, "avg_shortfall_pct", "shortfall_volatility"), KEY)
    n, s = F.col("_n"), F.col("_s")

    def corr(c: str):
        x = F.col(c)
        known = x.isNotNull()
        return dict(
            n=F.sum(F.when(known, n)),
            sx=F.sum(F.when(known, n * x)),
            sy=F.sum(F.when(known, s)),
            sxx=F.sum(F.when(known, n * x * x)),
            sxy=F.sum(F.when(known, s * x)),
            xmin=F.min(F.when(known, x)),
            xmax=F.max(F.when(known, x)),
        )

    aggs = []
    for label, c in (("p", "avg_shortfall_pct"), ("v", "shortfall_volatility")):
        aggs += [e.alias(f"{label}_{k}") for k, e in corr(c).items()]
    sums = j.agg(*aggs)

    def pearson(label: str):
        def c(k: str):
            return F.col(f"{label}_{k}").cast("double")

        ns, sy = c("n"), c("sy")
        return pearson_from_moments(
            ns, c("sx"), sy, c("sxx"), sy, c("sxy"), c("xmin") == c("xmax"), (sy == 0) | (sy == ns)
        )

    return sums.select(pearson("p").alias("corr_shortfall_pct"), pearson("v").alias("corr_volatility"))


def shortfall_cost_check(signals: DataFrame) -> DataFrame:
    return signals.agg(
        safe_corr("avg_shortfall_pct", "avg_replenishment_cost").alias("corr_shortfall_pct_cost"),
        safe_corr("shortfall_volatility", "avg_replenishment_cost").alias("corr_volatility_cost"),
        safe_corr("avg_shortfall_pct", "emergency_order_count").alias("corr_shortfall_pct_emergency"),
    )


def shortfall_stats(signals: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the two shortfall signals."""
    rows = describe_columns(signals, ("avg_shortfall_pct", "shortfall_volatility"))
    return signals.sparkSession.createDataFrame(rows, f"column_name string, {DESCRIBE_DDL}")


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

def _corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN stddev_samp(CASE WHEN {both} THEN {x} END) > 0 AND stddev_samp(CASE WHEN {both} THEN {y} END) > 0"
        f" THEN corr({x}, {y}) END"
    )


CORR_VOLATILITY_SHORTFALL_SQL = with_ctes(
    SIGNAL_CTES,
    f"""SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE avg_shortfall_pct IS NOT NULL) AS BIGINT) AS complete_pairs,
       {_corr_sql("lead_time_volatility", "avg_shortfall_pct")} AS corr
FROM feat_replenishment_signals WHERE lead_time_volatility IS NOT NULL""",
)


def _rate_sql(flag: str) -> str:
    return with_ctes(
        RISK_CTES,
        f"""SELECT {flag}, n AS inventory_snapshots, k AS stocked_out_count,
       {sql_round("100.0 * k / n", 2)} AS stockout_rate_pct
FROM (SELECT {flag}, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE is_stocked_out) AS BIGINT) AS k
      FROM feat_inventory_risk GROUP BY 1) g""",
    )


STOCKOUT_RATE_BY_SUPPLY_FLAG_SQL = _rate_sql("insufficient_supply_for_leadtime")
STOCKOUT_RATE_BY_RELIABILITY_SQL = _rate_sql("low_reliability_supplier")

WEEKEND_EFFECT_SQL = with_ctes(
    DAILY_CTES,
    "SELECT is_weekend, avg(daily_units_sold) AS avg_units, CAST(count(*) AS BIGINT) AS rows "
    "FROM feat_sales_daily GROUP BY 1",
)
HOLIDAY_EFFECT_SQL = with_ctes(
    DAILY_CTES,
    "SELECT is_holiday_season, avg(daily_units_sold) AS avg_units, CAST(count(*) AS BIGINT) AS rows "
    "FROM feat_sales_daily GROUP BY 1",
)

_RISK_SIGNAL_CTES = RISK_CTES + SIGNAL_CTES + [
    (
        "risk_signals",
        """SELECT r.is_stocked_out, s.avg_shortfall_pct, s.shortfall_volatility
FROM feat_inventory_risk r JOIN feat_replenishment_signals s ON r.store_id = s.store_id AND r.sku_id = s.sku_id
WHERE r.is_stocked_out IS NOT NULL""",
    )
]

SHORTFALL_BY_STOCKOUT_SQL = with_ctes(
    _RISK_SIGNAL_CTES,
    """SELECT is_stocked_out, CAST(count(*) AS BIGINT) AS snapshots, avg(avg_shortfall_pct) AS avg_shortfall_pct,
       avg(shortfall_volatility) AS shortfall_volatility
FROM risk_signals GROUP BY 1""",
)

CORR_SHORTFALL_STOCKOUT_SQL = with_ctes(
    _RISK_SIGNAL_CTES,
    f"""SELECT {_corr_sql("avg_shortfall_pct", "CAST(is_stocked_out AS INTEGER)")} AS corr_shortfall_pct,
       {_corr_sql("shortfall_volatility", "CAST(is_stocked_out AS INTEGER)")} AS corr_volatility
FROM risk_signals""",
)

SHORTFALL_COST_CHECK_SQL = with_ctes(
    SIGNAL_CTES,
    f"""SELECT {_corr_sql("avg_shortfall_pct", "avg_replenishment_cost")} AS corr_shortfall_pct_cost,
       {_corr_sql("shortfall_volatility", "avg_replenishment_cost")} AS corr_volatility_cost,
       {_corr_sql("avg_shortfall_pct", "emergency_order_count")} AS corr_shortfall_pct_emergency
FROM feat_replenishment_signals""",
)

SHORTFALL_STATS_SQL = with_ctes(
    SIGNAL_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM feat_replenishment_signals"""
        for c in ("avg_shortfall_pct", "shortfall_volatility")
    ),
)
