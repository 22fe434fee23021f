"""Streaming stockout-risk alerts, judged by each store and item's latest snapshot.

A streaming aggregation keeps one state per store and item: the snapshot
that ranks first by the batch rule (latest date; among same-day counts the
fewest units on hand, then the least supply, then the smallest backroom,
unknown values last). It is a ``max`` over a struct whose fields encode that
order, so a late snapshot older than the current latest never replaces it.
Each micro-batch upserts the changed states into a stored table; alerts are
read from that table with the same rule the batch alerts use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators import alerts, core, features
from aislewise.sources import keyed_table

KEY = ["store_id", "sku_id"]
STATE_COLUMNS = (
    "snapshot_id",
    "store_id",
    "sku_id",
    "snapshot_date",
    "units_on_hand",
    "units_in_backroom",
    "days_of_supply",
    "expiry_nearest_date",
)
STATE_SCHEMA = (
    "snapshot_id string, store_id string, sku_id string, snapshot_date date, units_on_hand long, "
    "units_in_backroom long, days_of_supply double, expiry_nearest_date date"
)


def latest_state(snapshots: DataFrame) -> DataFrame:
    """Per store and item, the snapshot ranking first under the latest-snapshot rule."""
    rank = F.struct(
        F.col("snapshot_date").alias("d"),
        (-F.col("units_on_hand")).alias("u"),
        (-F.col("days_of_supply")).alias("s"),
        (-F.col("units_in_backroom")).alias("b"),
        *[F.col(c).alias(f"v_{c}") for c in STATE_COLUMNS if c not in KEY],
    )
    best = snapshots.groupBy(*KEY).agg(F.max(rank).alias("_best"))
    return best.select(
        *[F.col(c) if c in KEY else F.col(f"_best.v_{c}").alias(c) for c in STATE_COLUMNS]
    )


class StockoutAlertStream:
    def __init__(self, spark: SparkSession, state_path: str, checkpoint: str, buckets: int = 16):
        self.spark = spark
        self.state_path = state_path
        self.checkpoint = checkpoint
        self.buckets = buckets

    def states(self) -> DataFrame:
        return keyed_table.read_table(self.spark, self.state_path, STATE_SCHEMA)

    def alerts(self, products: DataFrame, suppliers: DataFrame, run_ts: str) -> DataFrame:
        """Current alerts: the batch rule applied to the stored latest states."""
        fact = core.fact_inventory(self.states(), products)
        risk = features.feat_inventory_risk(fact, products, suppliers)
        return alerts.stockout_risk_from_latest(risk, run_ts)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Kept for the upsert, which would otherwise read the arrivals and their states once for each pass over its rows.
        states = batch.repartition(*KEY).persist()
        keyed_table.upsert(self.spark, self.state_path, states, KEY, keyed_table.hash_bucket(KEY, self.buckets))
        states.unpersist()

    def start(self, snapshots: DataFrame, available_now: bool = True, processing_time: str | None = None
              ) -> StreamingQuery:
        """Start over ``snapshots``, a streaming DataFrame of staged inventory snapshots."""
        writer = (
            latest_state(snapshots)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._apply)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute"
        )
        return writer.start()
