"""Streaming daily sales and rolling sales anomalies, kept current as lines arrive.

Lines are aggregated per store, item and day by a stateful streaming
aggregation with no watermark, so a line however late still updates its day.
In update mode each micro-batch emits the full current totals of the days it
changed; ``foreachBatch`` upserts them into a stored table, which makes a
replayed batch harmless. The stream's checkpoint holds the aggregation state
and the source offsets, so a restarted query resumes without losing or
double-counting a line. That state grows with the number of days sold, so it
lies on disk.

The anomaly stream rescores, in every series a batch touched, the days from
the earliest changed day on: a late line changes its day's total and so the
scores of that day and of the following 30 rows of its series, and inserting
a new day shifts later row positions. The 30 rows before that day are the
only history the new scores need, so older days are neither read into the
window nor rewritten. Both stored tables keep one folder per month, so a batch
rewrites only the months it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators import anomalies, features
from aislewise.sources import keyed_table
from aislewise.streaming.state import state_on_disk

DAY_KEY = ["store_id", "sku_id", "sale_date"]
# Rows of history a rolling score looks back over.
CONTEXT_ROWS = 30
SERIES_KEY = ["store_id", "sku_id"]

DAILY_SCHEMA = (
    "store_id string, sku_id string, sale_date date, daily_units_sold long, daily_revenue double, avg_price double, "
    "was_promoted int, month int, day_of_week int, is_weekend boolean, is_december boolean, "
    "is_holiday_season boolean, region string, foot_traffic_tier string, store_format string, category string, "
    "subcategory string, is_perishable boolean"
)
ANOMALY_SCHEMA = (
    "store_id string, sku_id string, sale_date date, daily_units_sold long, rolling_mean_30d double, "
    "rolling_std_30d double, z_score double, is_anomaly boolean, anomaly_type string"
)


def enrich_daily(totals: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Calendar flags and store and product context, exactly as the batch daily table has them."""
    return features.daily_context(totals, stores, products)


class SalesStreams:
    """Locations of the stored daily and anomaly tables and the stream checkpoint."""

    def __init__(self, spark: SparkSession, daily_path: str, checkpoint: str, anomaly_path: str | None = None):
        self.spark = spark
        self.daily_path = daily_path
        self.anomaly_path = anomaly_path
        self.checkpoint = checkpoint

    def daily(self) -> DataFrame:
        return keyed_table.read_table(self.spark, self.daily_path, DAILY_SCHEMA)

    def anomalies(self) -> DataFrame:
        return keyed_table.read_table(self.spark, self.anomaly_path, ANOMALY_SCHEMA)

    def _apply(self, stores: DataFrame, products: DataFrame):
        def apply(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            changed = enrich_daily(batch, stores, products)
            keyed_table.upsert(self.spark, self.daily_path, changed, DAY_KEY, keyed_table.month_bucket("sale_date"))
            if self.anomaly_path is not None:
                self._rescore(batch)
            batch.unpersist()

        return apply

    def _rescore(self, batch: DataFrame) -> None:
        """Recompute the anomaly rows from each touched series' earliest changed day on."""
        changed = batch.groupBy(*SERIES_KEY).agg(F.min("sale_date").alias("_from"))
        daily = self.daily().join(changed, SERIES_KEY)
        recent = daily.filter(F.col("sale_date") >= F.col("_from"))
        newest_first = Window.partitionBy(*SERIES_KEY).orderBy(F.col("sale_date").desc())
        context = (
            daily.filter(F.col("sale_date") < F.col("_from"))
            .withColumn("_k", F.row_number().over(newest_first))
            .filter(F.col("_k") <= CONTEXT_ROWS)
            .drop("_k")
        )
        scored = anomalies.anomaly_sales(recent.unionByName(context).drop("_from"), window=CONTEXT_ROWS)
        # Kept for the upsert, which passes over its rows three times.
        rescored = scored.join(changed, SERIES_KEY).filter(F.col("sale_date") >= F.col("_from")).drop("_from").persist()
        # Every stored day from ``_from`` on is still a daily row, so its new score replaces it by key.
        keyed_table.upsert(self.spark, self.anomaly_path, rescored, DAY_KEY, keyed_table.month_bucket("sale_date"))
        rescored.unpersist()

    def start(self, lines: DataFrame, stores: DataFrame, products: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the stream over ``lines`` (a streaming DataFrame of raw sales lines)."""
        writer = (
            features.daily_totals(lines)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._apply(stores, products))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute"
        )
        with state_on_disk(self.spark):
            return writer.start()
