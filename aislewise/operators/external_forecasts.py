"""How good the forecasts of outside providers were, by method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def external_forecast_accuracy(forecasts: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Errors, bias and hits of the 90% bounds per method, over days with sales.

    Of forecasts for the same store, item, day and method only the one created last counts (then the greatest id), even if its
    value is missing. ``within_bounds_pct`` takes the bounds in order, whichever way round they came.
    """
    key = ["store_id", "sku_id", "forecast_date", "forecast_method"]
    bounds = ["lower_bound_90", "upper_bound_90"]
    newest = forecasts.groupBy(*key).agg(F.max(F.struct("created_at", "forecast_id", "forecast_units", *bounds)).alias("f"))
    actual = daily_sales.select("store_id", "sku_id", F.col("sale_date").alias("forecast_date"), F.col("daily_units_sold").cast("double").alias("a"))
    judged = newest.select(*key, F.col("f.forecast_units").alias("p"), *(F.col(f"f.{b}") for b in bounds)).join(actual, key[:3], "left")
    a, p = F.col("a"), F.col("p")
    scored = a.isNotNull() & p.isNotNull()
    floored = F.greatest(a, F.lit(1.0))
    both = scored & F.col(bounds[0]).isNotNull() & F.col(bounds[1]).isNotNull()
    within = a.between(F.least(*bounds), F.greatest(*bounds)).cast("double")
    return judged.groupBy("forecast_method").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(scored).alias("scored"),
        F.avg(F.abs(a - p)).alias("mae"),
        (100 * F.avg(F.when(scored, F.abs(floored - F.greatest(p, F.lit(1.0))) / floored))).alias("mape"),
        F.avg(p - a).alias("bias"),
        (100 * F.avg(F.when(both, within))).alias("within_bounds_pct"),
    )


EXTERNAL_FORECAST_ACCURACY_SQL = """WITH newest AS (
  SELECT * FROM demand_forecasts
  QUALIFY row_number() OVER (
    PARTITION BY store_id, sku_id, forecast_date, forecast_method ORDER BY created_at DESC, forecast_id DESC) = 1
), daily AS (
  SELECT store_id, sku_id, sale_date, sum(units_sold) AS a FROM sales_transactions GROUP BY 1, 2, 3
), judged AS (
  SELECT n.forecast_method, n.forecast_units AS p, CAST(d.a AS DOUBLE) AS a,
         least(n.lower_bound_90, n.upper_bound_90) AS low, greatest(n.lower_bound_90, n.upper_bound_90) AS high,
         n.lower_bound_90 IS NOT NULL AND n.upper_bound_90 IS NOT NULL AS bounded
  FROM newest n LEFT JOIN daily d ON n.store_id = d.store_id AND n.sku_id = d.sku_id AND n.forecast_date = d.sale_date
)
SELECT forecast_method, CAST(count(*) AS BIGINT) AS forecasts, CAST(count(a + p) AS BIGINT) AS scored, avg(abs(a - p)) AS mae,
       100 * avg(CASE WHEN a + p IS NOT NULL THEN abs(greatest(a, 1) - greatest(p, 1)) / greatest(a, 1) END) AS mape,
       avg(p - a) AS bias,
       100 * avg(CASE WHEN a + p IS NOT NULL AND bounded THEN CAST(a BETWEEN low AND high AS INTEGER) END) AS within_bounds_pct
FROM judged GROUP BY forecast_method"""
