"""Streaming daily sales that forget old days: lines that come too late are stored apart.

A line is in time if it arrives at most ``DAYS`` days after its sale, by its own two dates; neither the stream's progress nor its
batches decide. So a day is final once all arrivals are beyond its deadline, and the aggregation then drops its state. What stays
is one row per store, item and recent day, however long the stream runs. Lines are expected in order of arrival, give or take
``SLACK``.

Two queries read the same source: one keeps the stored table of daily rows current, the other appends late lines in full.
Each has its own checkpoint and resumes from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.columns import epoch_day_date
from aislewise.operators import core, features, staging
from aislewise.sources import keyed_table
from aislewise.sources.schemas import RAW_SCHEMAS
from aislewise.streaming.sales import DAILY_SCHEMA, DAY_KEY, enrich_daily
from aislewise.streaming.state import state_on_disk

DAYS = 45
SLACK = "1 day"
SLACK_MS = 86_400_000


def in_time(days: int = DAYS) -> Column:
    """Whether a raw sales line arrived (by UTC date) at most ``days`` days after its sale; false without either date."""
    return F.coalesce(F.datediff(epoch_day_date("loaded_at"), "sale_date") <= days, F.lit(False))


def bounded_totals(lines: DataFrame, days: int = DAYS) -> DataFrame:
    """Daily totals of a stream's lines that are in time, whose state ends with each day's deadline."""
    # The day's deadline is a moment of arrival, so it goes by the watermark of arrivals; Spark drops the state of keys whose
    # watermarked column has passed, and finds that column by this mark.
    deadline = F.timestamp_seconds((F.unix_date("sale_date") + days + 1) * 86_400)
    arrivals = lines.withWatermark("loaded_at", SLACK).where(in_time(days))
    columns = [*DAY_KEY, "units_sold", "revenue", "unit_price_actual", "is_promoted"]
    marked = arrivals.select(*columns, deadline.alias("deadline", metadata={"spark.watermarkDelayMs": SLACK_MS}))
    return features.daily_totals(marked, "deadline").drop("deadline")


class BoundedSalesStream:
    """Daily sales and late lines under ``work``, with the progress of both queries."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark, self.work = spark, work

    def daily(self) -> DataFrame:
        """The current row of each store, item and day, from lines in time."""
        return keyed_table.read_table(self.spark, f"{self.work}/daily", DAILY_SCHEMA)

    def late_lines(self) -> DataFrame:
        """All lines that came too late, as they arrived."""
        return self.spark.read.schema(RAW_SCHEMAS["sales_transactions"]).parquet(f"{self.work}/late")

    def all_days(self, stores: DataFrame, products: DataFrame) -> DataFrame:
        """Daily rows of both kinds, told apart by ``in_time``; a day can have one of each."""
        late = features.feat_sales_daily(core.fact_sales(staging.stg_sales_transactions(self.late_lines()), products), stores, products)
        both = self.daily().withColumn("in_time", F.lit(True)).unionByName(late.withColumn("in_time", F.lit(False)))
        return both.select(*DAY_KEY, "in_time", *(c for c in late.columns if c not in DAY_KEY))

    def start(self, lines: DataFrame, stores: DataFrame, products: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start both queries over a stream of raw sales lines; by default they end once all that has arrived is read."""
        trigger = trigger or {"availableNow": True}

        def upsert(batch: DataFrame, _: int) -> None:
            changed = enrich_daily(batch, stores, products).persist()
            keyed_table.upsert(self.spark, f"{self.work}/daily", changed, DAY_KEY, keyed_table.month_bucket("sale_date"))
            changed.unpersist()

        current = bounded_totals(lines).writeStream.outputMode("update").foreachBatch(upsert)
        late = lines.where(~in_time()).writeStream.format("parquet").option("path", f"{self.work}/late")
        queries = {"daily": current, "late": late}
        with state_on_disk(self.spark):
            return [q.option("checkpointLocation", f"{self.work}/progress/{n}").trigger(**trigger).start() for n, q in queries.items()]
