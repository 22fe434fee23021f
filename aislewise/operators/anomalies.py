"""Rolling z-score anomaly detection on daily sales and on inventory changes.

Series are ordered rows, not calendar days: a day without sales has no row,
and the 30-row baseline may span more than 30 days. Both operators use one
window specification partitioned by store and item, so Spark shuffles and
sorts the input once for all of its window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sqltext import with_ctes
from aislewise.functions.windows import SERIES_KEY, rolling_zscore, series_window, trailing
from aislewise.operators.core import INVENTORY_CTES
from aislewise.operators.features import DAILY_CTES


def anomaly_sales(feat_sales_daily: DataFrame, window: int = 30, threshold: float = 3.0) -> DataFrame:
    """Score each series row from the ``window + 1``-th on against the previous ``window`` rows."""
    order = [F.col("sale_date")]
    mean, std, z = rolling_zscore("daily_units_sold", SERIES_KEY, order, window)
    scored = feat_sales_daily.select(
        "store_id",
        "sku_id",
        "sale_date",
        "daily_units_sold",
        F.row_number().over(series_window(SERIES_KEY, order)).alias("_n"),
        mean.alias("rolling_mean_30d"),
        std.alias("rolling_std_30d"),
        z.alias("z_score"),
    )
    z_col = F.col("z_score")
    return scored.filter(F.col("_n") > window).select(
        "store_id",
        "sku_id",
        "sale_date",
        "daily_units_sold",
        "rolling_mean_30d",
        "rolling_std_30d",
        "z_score",
        F.coalesce(F.abs(z_col) > threshold, F.lit(False)).alias("is_anomaly"),
        F.when(z_col > threshold, "spike").when(z_col < -threshold, "drop").alias("anomaly_type"),
    )


def anomaly_inventory(fact_inventory: DataFrame, window: int = 30, threshold: float = 3.0) -> DataFrame:
    """Score each snapshot's change in units on hand against the previous ``window`` changes.

    Rows are ordered by date, then ``snapshot_id`` so same-day counts have a
    fixed order. The first row of a series has no change, so the first scored
    row has ``window - 1`` prior changes.
    """
    order = [F.col("snapshot_date"), F.col("snapshot_id")]
    w = series_window(SERIES_KEY, order)
    frame = trailing(SERIES_KEY, order, window)
    with_change = fact_inventory.select(
        "store_id",
        "sku_id",
        "snapshot_date",
        "snapshot_id",
        "units_on_hand",
        F.lag("units_on_hand").over(w).alias("prev_units_on_hand"),
        F.row_number().over(w).alias("_n"),
    ).withColumn("day_over_day_change", F.col("units_on_hand") - F.col("prev_units_on_hand"))
    change = F.col("day_over_day_change").cast("double")
    scored = with_change.select(
        "*",
        F.avg(change).over(frame).alias("_m"),
        F.stddev_samp(change).over(frame).alias("_s"),
        F.count(change).over(frame).alias("_k"),
    )
    s, m = F.col("_s"), F.col("_m")
    valid = s.isNotNull() & (s != 0)
    z = F.when(valid, (change - m) / s)
    return scored.filter((F.col("_n") > window) & (F.col("_k") > 0)).select(
        "store_id",
        "sku_id",
        "snapshot_date",
        "units_on_hand",
        "prev_units_on_hand",
        "day_over_day_change",
        z.alias("z_score"),
        F.when(~valid, F.lit(False)).otherwise(F.abs(z) > threshold).alias("is_anomaly"),
    )


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

ANOMALY_SALES_CTE = (
    "anomaly_sales",
    """SELECT store_id, sku_id, sale_date, daily_units_sold, rolling_mean_30d, rolling_std_30d, z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly,
       CASE WHEN z_score > 3 THEN 'spike' WHEN z_score < -3 THEN 'drop' END AS anomaly_type
FROM (
  SELECT *, CASE WHEN rolling_std_30d <> 0 THEN (daily_units_sold - rolling_mean_30d) / rolling_std_30d END AS z_score
  FROM (
    SELECT store_id, sku_id, sale_date, daily_units_sold,
           row_number() OVER w AS n,
           avg(daily_units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_mean_30d,
           stddev_samp(daily_units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_std_30d
    FROM feat_sales_daily
    WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY sale_date)
  ) a
) b
WHERE n > 30""",
)

ANOMALY_INVENTORY_CTE = (
    "anomaly_inventory",
    """SELECT store_id, sku_id, snapshot_date, units_on_hand, prev_units_on_hand, day_over_day_change,
       CASE WHEN s IS NOT NULL AND s <> 0 THEN (day_over_day_change - m) / s END AS z_score,
       CASE WHEN s IS NULL OR s = 0 THEN false ELSE abs((day_over_day_change - m) / s) > 3 END AS is_anomaly
FROM (
  SELECT *,
         avg(day_over_day_change) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS m,
         stddev_samp(day_over_day_change) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS s,
         count(day_over_day_change) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS k
  FROM (
    SELECT store_id, sku_id, snapshot_date, snapshot_id, units_on_hand,
           lag(units_on_hand) OVER w AS prev_units_on_hand,
           units_on_hand - lag(units_on_hand) OVER w AS day_over_day_change,
           row_number() OVER w AS n
    FROM fact_inventory
    WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY snapshot_date, snapshot_id)
  ) a
  WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY snapshot_date, snapshot_id)
) b
WHERE n > 30 AND k > 0""",
)

SALES_ANOMALY_CTES = DAILY_CTES + [ANOMALY_SALES_CTE]
INVENTORY_ANOMALY_CTES = INVENTORY_CTES + [ANOMALY_INVENTORY_CTE]

ANOMALY_SALES_SQL = with_ctes(SALES_ANOMALY_CTES, "SELECT * FROM anomaly_sales")
ANOMALY_INVENTORY_SQL = with_ctes(INVENTORY_ANOMALY_CTES, "SELECT * FROM anomaly_inventory")
