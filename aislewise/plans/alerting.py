"""The daily alert run: five alert kinds, the feed, its log and the digest.

``daily_alert_run`` builds the feed for a run stamp, writes it as that run's
CSV log, reads back the latest log and digests it. Sending the digest (mail,
chat) is left to the caller.

The feed is made from four tables. ``alerts_from_warehouse`` reads them from a
stored warehouse, which is what a daily job should do; the queries over a raw
folder compute them first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import alerts
from aislewise.plans.retail import Retail
from aislewise.plans.warehouse import Warehouse
from aislewise.sources import alert_log
from aislewise.sources.raw import new_work_dir

DEFAULT_RUN_TS = "2026-01-01 06:00:00"


def alert_parts(r: Retail | Warehouse, run_ts: str) -> list[DataFrame]:
    recs = r.mart_shelf_swap_recommendations
    return [
        alerts.alerts_stockout_risk(r.feat_inventory_risk, run_ts),
        alerts.alerts_sales_anomaly(r.anomaly_sales, run_ts),
        alerts.alerts_inventory_anomaly(r.anomaly_inventory, run_ts),
        alerts.alerts_shelf_removal(recs, run_ts),
        alerts.alerts_shelf_expansion(recs, run_ts),
    ]


def feed_of(r: Retail | Warehouse, run_ts: str) -> DataFrame:
    return alerts.alert_feed(alert_parts(r, run_ts))


@dataclass
class AlertRun:
    feed: DataFrame
    run_id: str
    log_root: str
    latest_log: DataFrame
    digest: DataFrame


def run_daily_alerts(tables: Retail | Warehouse, log_root: str, run_ts: str = DEFAULT_RUN_TS) -> AlertRun:
    """Build and log the feed for ``run_ts``, then digest the latest log under ``log_root``."""
    spark, feed = tables.spark, feed_of(tables, run_ts)
    run_id = alert_log.alert_log_write(feed, log_root, run_ts)
    latest = alert_log.alert_log_latest(spark, log_root)
    latest_id = alert_log.latest_run_id(spark, log_root) or run_id
    digest = alerts.alert_digest(latest.drop("run_id"), latest_id, alert_log.run_folder(log_root, latest_id))
    return AlertRun(feed, run_id, log_root, latest, digest)


def alerts_from_warehouse(spark: SparkSession, warehouse: str, log_root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """The day's feed from the tables stored under ``warehouse``, logged under ``log_root``.

    Raw tables aren't read: what arrived after the last build or update shows up after the next one. A missing or incomplete
    table raises ``FileNotFoundError`` before anything is logged.
    """
    return run_daily_alerts(Warehouse(spark, warehouse), log_root, run_ts).feed


# registered queries ---------------------------------------------------------
def alerts_stockout_risk(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alerts_stockout_risk(Retail(spark, root).feat_inventory_risk, run_ts)


def alerts_sales_anomaly(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alerts_sales_anomaly(Retail(spark, root).anomaly_sales, run_ts)


def alerts_inventory_anomaly(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alerts_inventory_anomaly(Retail(spark, root).anomaly_inventory, run_ts)


def alerts_shelf_removal(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alerts_shelf_removal(Retail(spark, root).mart_shelf_swap_recommendations, run_ts)


def alerts_shelf_expansion(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alerts_shelf_expansion(Retail(spark, root).mart_shelf_swap_recommendations, run_ts)


def alert_feed(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return feed_of(Retail(spark, root), run_ts)


def alert_severity_counts(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alert_severity_counts(feed_of(Retail(spark, root), run_ts))


def alert_top_critical(spark: SparkSession, root: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    return alerts.alert_top_critical(feed_of(Retail(spark, root), run_ts))


def alert_log_write(
    spark: SparkSession, root: str, log_root: str | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """Write this run's log and list every logged run with its alert count."""
    log_root = log_root or new_work_dir(spark, "alert-logs")
    alert_log.alert_log_write(feed_of(Retail(spark, root), run_ts), log_root, run_ts)
    return alert_log.alert_log_summary(spark, log_root)


def alert_log_latest(
    spark: SparkSession, root: str, log_root: str | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """Log this run (when no log folder is given), then read back only the latest run's log."""
    if log_root is None:
        log_root = new_work_dir(spark, "alert-logs")
        alert_log.alert_log_write(feed_of(Retail(spark, root), run_ts), log_root, run_ts)
    return alert_log.alert_log_latest(spark, log_root)


def daily_alert_run(
    spark: SparkSession, root: str, log_root: str | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """The run's feed in priority order (the log and digest are written as side results)."""
    run = run_daily_alerts(Retail(spark, root), log_root or new_work_dir(spark, "alert-logs"), run_ts)
    run.digest.collect()
    return run.feed.orderBy("feed_rank").drop("feed_rank")


def send_alert_digest(
    spark: SparkSession, root: str, log_root: str | None = None, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """The digest of the latest log (a fresh log folder gets this run's log first)."""
    return run_daily_alerts(Retail(spark, root), log_root or new_work_dir(spark, "alert-logs"), run_ts).digest


def latest_digest(spark: SparkSession, log_root: str) -> DataFrame:
    """Digest whatever log sorts last under ``log_root``."""
    latest_id = alert_log.latest_run_id(spark, log_root)
    rows = alert_log.alert_log_latest(spark, log_root).drop("run_id")
    if latest_id is None:
        return alerts.alert_digest(rows, "", log_root).withColumn("run_id", F.lit(None).cast("string"))
    return alerts.alert_digest(rows, latest_id, alert_log.run_folder(log_root, latest_id))
