"""The alert log: one headed CSV log per run, in a folder named by the run stamp.

A run's log lives in ``<root>/run_id=<yyyyMMdd_HHmmss>``. Writing a run
replaces only that folder; logs of other runs stay untouched. An empty feed
still writes a header-only log, so a quiet day is recorded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.columns import run_id_of
from aislewise.operators.alerts import ALERT_COLUMNS, ALERT_SCHEMA
from aislewise.sources.storage import list_dirs

# Text is logged as it is, with its outer spaces; quotes are doubled.
CSV_TEXT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
_PREFIX = "run_id="


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{run_id}"


def run_ids(spark: SparkSession, root: str) -> list[str]:
    return [d[len(_PREFIX):] for d in list_dirs(spark, root) if d.startswith(_PREFIX)]


def alert_log_write(feed: DataFrame, root: str, run_ts: str) -> str:
    """Write the feed's seven alert columns as this run's log; returns the run id.

    The log is range-partitioned on the feed rank: every part file is a
    headed CSV sorted by rank, and the part files in name order give the
    feed order, so a large feed is written by many tasks, not one.
    """
    run_id = run_id_of(run_ts)
    ordered = feed
    if "feed_rank" in feed.columns:
        ordered = feed.repartitionByRange("feed_rank").sortWithinPartitions("feed_rank")
    (
        ordered.select(*[F.col(c).cast("string") for c in ALERT_COLUMNS])
        .write.mode("overwrite")
        .options(**CSV_TEXT)
        .csv(run_folder(root, run_id))
    )
    return run_id


def read_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    return (
        spark.read.schema(ALERT_SCHEMA)
        .options(**CSV_TEXT)
        .option("mode", "FAILFAST")
        .csv(run_folder(root, run_id))
        .withColumn("run_id", F.lit(run_id))
    )


def latest_run_id(spark: SparkSession, root: str) -> str | None:
    ids = run_ids(spark, root)
    return max(ids) if ids else None


def alert_log_latest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the run whose id sorts last as text (no rows for a header-only log)."""
    latest = latest_run_id(spark, root)
    if latest is None:
        return spark.createDataFrame([], ALERT_SCHEMA).withColumn("run_id", F.lit(None).cast("string"))
    return read_run(spark, root, latest)


def alert_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged run: run_id and the number of alerts in its log."""
    ids = run_ids(spark, root)
    runs = spark.createDataFrame([(i,) for i in ids], "run_id string")
    if not ids:
        return runs.withColumn("alerts", F.lit(0).cast("long"))
    logged = (
        spark.read.schema(ALERT_SCHEMA)
        .option("header", True)
        .csv(root)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .withColumn("run_id", F.col("run_id").cast("string"))
    )
    return runs.join(logged, "run_id", "left").select(
        "run_id", F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts")
    )
