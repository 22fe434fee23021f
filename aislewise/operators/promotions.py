"""What promotions did: sales during each offer against the equally long period before it.

Offers overlap freely, so a sales line can belong to many of them. No line is joined with an offer. Daily units are summed up along
each store's and item's calendar, and an offer reads that running total on three days: the last one before either period and
its own last one. Differences are the units sold in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["store_id", "sku_id"]


def promotion_lift(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per promotion: units during and before it, the lift between them, and how far that is from the planned one.

    A promotion without a store covers the whole chain. The lift is null without units before, or where a period reaches beyond the
    dates of ``sales``.
    """
    days = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    offers = promotions.select("promotion_id", *SERIES, "start_date", "end_date", "demand_lift_factor", days.cast("int").alias("offer_days"))
    daily = sales.groupBy(*SERIES, F.col("sale_date").alias("day")).agg(F.sum("units_sold").alias("units"))
    whole_chain = daily.groupBy("sku_id", "day").agg(F.sum("units").alias("units")).withColumn("store_id", F.lit(None).cast("string"))
    totals = daily.where("store_id is not null").unionByName(whole_chain)
    ends = {
        "before": F.date_sub("start_date", F.col("offer_days") + 1),
        "start": F.date_sub("start_date", 1),
        "end": F.col("end_date"),
    }
    asked = offers.where("offer_days > 0").select(
        "promotion_id", *SERIES, F.explode(F.array(*(F.struct(F.lit(n).alias("end"), d.alias("day")) for n, d in ends.items()))).alias("e")
    )
    asked = asked.select("promotion_id", *SERIES, "e.end", "e.day")
    # Equal days are peers in this frame, so an offer's day includes the units sold on it.
    until = Window.partitionBy(*SERIES).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = totals.unionByName(asked, allowMissingColumns=True).withColumn("sold", F.coalesce(F.sum("units").over(until), F.lit(0)))
    at = {n: F.sum(F.when(F.col("end") == n, F.col("sold"))) for n in ends}
    sold = running.where("promotion_id is not null").groupBy("promotion_id").agg(
        (at["end"] - at["start"]).alias("during"), (at["start"] - at["before"]).alias("earlier")
    )
    first, last = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    known = (F.date_sub("start_date", "offer_days") >= F.lit(first)) & (F.col("end_date") <= F.lit(last))
    lift = F.when(known & (F.col("units_before") > 0), F.col("units_during") / F.col("units_before"))
    counted = offers.join(sold, "promotion_id", "left").select(
        "*", F.coalesce("during", F.lit(0)).alias("units_during"), F.coalesce("earlier", F.lit(0)).alias("units_before")
    )
    return counted.select(
        "promotion_id",
        "sku_id",
        "store_id",
        "offer_days",
        "units_during",
        "units_before",
        lift.alias("actual_lift"),
        F.col("demand_lift_factor").alias("planned_lift"),
        (lift - F.col("demand_lift_factor")).alias("lift_gap"),
    )


PROMOTION_LIFT_SQL = """WITH offers AS (
  SELECT *, greatest(end_date - start_date + 1, 0) AS offer_days FROM promotions
), counted AS (
  SELECT o.promotion_id, o.sku_id, o.store_id, o.start_date, o.end_date, o.offer_days, o.demand_lift_factor,
         CAST(coalesce(sum(s.units_sold) FILTER (WHERE s.sale_date >= o.start_date), 0) AS BIGINT) AS units_during,
         CAST(coalesce(sum(s.units_sold) FILTER (WHERE s.sale_date < o.start_date), 0) AS BIGINT) AS units_before
  FROM offers o
  LEFT JOIN sales_transactions s
    ON s.sku_id = o.sku_id AND (o.store_id IS NULL OR s.store_id = o.store_id) AND o.offer_days > 0
   AND s.sale_date BETWEEN o.start_date - CAST(o.offer_days AS INTEGER) AND o.end_date
  GROUP BY ALL
), lifts AS (
  SELECT *, CASE WHEN units_before > 0
                  AND start_date - CAST(offer_days AS INTEGER) >= (SELECT min(sale_date) FROM sales_transactions)
                  AND end_date <= (SELECT max(sale_date) FROM sales_transactions)
                 THEN units_during / units_before END AS actual_lift
  FROM counted
)
SELECT promotion_id, sku_id, store_id, CAST(offer_days AS INTEGER) AS offer_days, units_during, units_before, actual_lift,
       demand_lift_factor AS planned_lift, actual_lift - demand_lift_factor AS lift_gap
FROM lifts"""
