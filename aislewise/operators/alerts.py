"""The daily alert feed: five alert kinds, one prioritized feed, counts and a digest.

Every alert has the same seven string columns. Messages are built with Spark
string functions, so formatting runs in the executors next to the data.
Only stockout-risk alerts carry the item category.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.functions.columns import round_half_away
from aislewise.functions.ranking import global_position
from aislewise.functions.windows import top_k

ALERT_COLUMNS = ("alert_type", "severity", "store_id", "sku_id", "category", "message", "run_date")
ALERT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ALERT_COLUMNS])
FEED_SCHEMA = T.StructType(ALERT_SCHEMA.fields + [T.StructField("feed_rank", T.LongType(), True)])

# Severity levels, most urgent first.
SEVERITY_ORDER = ("critical", "high", "medium", "watch", "low")


def _fixed(c: Column, places: int) -> Column:
    """A number as text with ``places`` decimals, rounded half away from zero."""
    return F.format_string(f"%.{places}f", round_half_away(c, places))


def _alert(alert_type: str, severity: Column | str, category: Column | None, message: Column, run_ts: str):
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return [
        F.lit(alert_type).alias("alert_type"),
        sev.alias("severity"),
        F.col("store_id").cast("string").alias("store_id"),
        F.col("sku_id").cast("string").alias("sku_id"),
        (category if category is not None else F.lit(None).cast("string")).alias("category"),
        message.alias("message"),
        F.lit(run_ts).alias("run_date"),
    ]


def latest_snapshot_order() -> list[Column]:
    """Latest date first; same-day counts by fewest units, then supply, then backroom (nulls last)."""
    return [
        F.col("snapshot_date").desc(),
        F.col("units_on_hand").asc_nulls_last(),
        F.col("days_of_supply").asc_nulls_last(),
        F.col("units_in_backroom").asc_nulls_last(),
    ]


def stockout_risk_from_latest(latest: DataFrame, run_ts: str) -> DataFrame:
    """Alerts for latest-per-item rows in stock whose supply is shorter than the lead time."""
    kept = latest.filter((F.col("is_stocked_out") == F.lit(False)) & F.col("insufficient_supply_for_leadtime"))
    severity = F.when(F.col("below_reorder_point"), F.lit("critical")).otherwise(F.lit("high"))
    message = F.concat(
        F.lit("Stockout risk: "),
        F.col("sku_id"),
        F.lit(" at "),
        F.col("store_id"),
        F.lit(" has "),
        F.coalesce(_fixed(F.col("days_of_supply"), 1), F.lit("unknown")),
        F.lit(" days of supply, less than the supplier lead time"),
    )
    return kept.select(*_alert("stockout_risk", severity, F.col("category"), message, run_ts))


def alerts_stockout_risk(feat_inventory_risk: DataFrame, run_ts: str) -> DataFrame:
    """Judge each store and item by its latest snapshot only; an older risky row never alerts."""
    latest = top_k(feat_inventory_risk, ["store_id", "sku_id"], latest_snapshot_order(), 1)
    return stockout_risk_from_latest(latest, run_ts)


def _newest_anomalies(df: DataFrame, date_col: str, days: int, ties: list[str], limit: int) -> DataFrame:
    """The newest ``limit`` anomalies dated within ``days`` of the table's latest date.

    The latest date is observed while the newest anomalies are picked, so the scores are computed once; at most ``limit``
    rows pass through the driver.
    """
    seen = Observation()
    newest = df.observe(seen, F.max(date_col).alias("latest")).where("is_anomaly").orderBy(F.desc(date_col), *ties).limit(limit)
    rows = newest.collect()
    return df.sparkSession.createDataFrame([r for r in rows if r[date_col] >= seen.get["latest"] - timedelta(days)], newest.schema)


def alerts_sales_anomaly(anomaly_sales: DataFrame, run_ts: str, days: int = 7, limit: int = 50) -> DataFrame:
    """The newest ``limit`` sales anomalies dated within ``days`` of the latest sale date."""
    top = _newest_anomalies(anomaly_sales, "sale_date", days, ["store_id", "sku_id"], limit)
    message = F.concat(
        F.lit("Sales "),
        F.col("anomaly_type"),
        F.lit(": "),
        F.col("sku_id"),
        F.lit(" at "),
        F.col("store_id"),
        F.lit(" on "),
        F.date_format("sale_date", "yyyy-MM-dd"),
        F.lit(" (z = "),
        _fixed(F.col("z_score"), 1),
        F.lit(")"),
    )
    return top.select(*_alert("sales_anomaly", "watch", None, message, run_ts))


def alerts_inventory_anomaly(anomaly_inventory: DataFrame, run_ts: str, days: int = 7, limit: int = 50) -> DataFrame:
    """The newest ``limit`` inventory-change anomalies; direction follows the sign of the change."""
    top = _newest_anomalies(anomaly_inventory, "snapshot_date", days, ["store_id", "sku_id", "day_over_day_change"], limit)
    change = F.col("day_over_day_change")
    direction = F.when(change < 0, F.lit("drop")).otherwise(F.lit("spike"))
    message = F.concat(
        F.lit("Inventory "),
        direction,
        F.lit(": "),
        F.col("sku_id"),
        F.lit(" at "),
        F.col("store_id"),
        F.lit(" on "),
        F.date_format("snapshot_date", "yyyy-MM-dd"),
        F.lit(" changed by "),
        F.abs(change).cast("string"),
        F.lit(" units"),
    )
    return top.select(*_alert("inventory_anomaly", "watch", None, message, run_ts))


def alerts_shelf_removal(recommendations: DataFrame, run_ts: str, k: int = 3) -> DataFrame:
    """Up to ``k`` removal slots per store, largest capacity first."""
    rows = recommendations.filter(F.col("recommendation_type") == "removal_candidate")
    top = top_k(rows, ["store_id"], [F.col("capacity_units").desc_nulls_last(), "slot_id", "sku_id"], k)
    message = F.concat(
        F.lit("Shelf removal candidate: "),
        F.col("sku_id"),
        F.lit(" at "),
        F.col("store_id"),
        F.lit(", aisle "),
        F.coalesce(F.col("aisle_name"), F.lit("unknown")),
        F.lit(", capacity "),
        F.coalesce(F.col("capacity_units").cast("string"), F.lit("unknown")),
        F.lit(", sells nothing here but "),
        F.format_number(F.col("evidence_chainwide_units"), 0),
        F.lit(" units chain-wide"),
    )
    return top.select(*_alert("shelf_removal_candidate", "low", None, message, run_ts))


def alerts_shelf_expansion(recommendations: DataFrame, run_ts: str, k: int = 3) -> DataFrame:
    """Up to ``k`` expansion slots per store, highest sales per capacity unit first."""
    rows = recommendations.filter(F.col("recommendation_type") == "expansion_candidate")
    top = top_k(rows, ["store_id"], [F.col("sales_per_capacity_unit").desc_nulls_last(), "slot_id", "sku_id"], k)
    message = F.concat(
        F.lit("Shelf expansion candidate: "),
        F.col("sku_id"),
        F.lit(" at "),
        F.col("store_id"),
        F.lit(", aisle "),
        F.coalesce(F.col("aisle_name"), F.lit("unknown")),
        F.lit(", capacity "),
        F.coalesce(F.col("capacity_units").cast("string"), F.lit("unknown")),
        F.lit(", sells "),
        _fixed(F.col("sales_per_capacity_unit"), 2),
        F.lit(" units per capacity unit per day"),
    )
    return top.select(*_alert("shelf_expansion_candidate", "medium", None, message, run_ts))


def severity_rank(c: Column | str = "severity") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col == SEVERITY_ORDER[0], F.lit(1))
    for i, s in enumerate(SEVERITY_ORDER[1:], start=2):
        expr = expr.when(col == s, F.lit(i))
    return expr.otherwise(F.lit(len(SEVERITY_ORDER) + 1))


def alert_feed(parts: list[DataFrame]) -> DataFrame:
    """All alerts with ``feed_rank`` by severity, then store, type and item.

    Ranks come from a range-partitioned sort, so no single task orders the
    whole feed.
    """
    union = reduce(lambda a, b: a.unionByName(b), [p.select(*ALERT_COLUMNS) for p in parts])
    order = [severity_rank(), F.col("store_id"), F.col("alert_type"), F.col("sku_id")]
    return global_position(union, [c.asc_nulls_first() for c in order], out="feed_rank")


def empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_SCHEMA)


def alert_severity_counts(feed: DataFrame) -> DataFrame:
    """Alerts per severity present, most frequent first, then a ``total`` row (0 when empty)."""
    per = feed.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
    total = feed.agg(F.count(F.lit(1)).alias("alerts")).select(F.lit("total").alias("severity"), "alerts")
    return (
        per.withColumn("_last", F.lit(0))
        .unionByName(total.withColumn("_last", F.lit(1)))
        .orderBy("_last", F.col("alerts").desc(), severity_rank())
        .drop("_last")
    )


def alert_top_critical(feed: DataFrame, n: int = 10) -> DataFrame:
    return feed.filter(F.col("severity") == "critical").orderBy("feed_rank").limit(n)


def alert_digest(
    log_rows: DataFrame,
    run_id: str,
    location: str,
    title: str = "Daily shelf alerts",
    top_n: int = 10,
) -> DataFrame:
    """One row summarizing a logged feed: subject and body with counts and top critical alerts.

    Only bounded pieces are gathered into arrays: at most five severity
    counts and ``top_n`` critical messages.
    """
    rows = log_rows.withColumn("_sev_rank", severity_rank())
    counts = rows.groupBy("severity", "_sev_rank").agg(F.count(F.lit(1)).alias("n"))
    count_lines = counts.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("n")).alias("k1"),
                    F.col("_sev_rank").alias("k2"),
                    F.concat(F.upper("severity"), F.lit(": "), F.col("n").cast("string")).alias("line"),
                )
            )
        ).alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_alerts"),
        F.coalesce(F.sum(F.when(F.col("severity") == "critical", F.col("n"))), F.lit(0))
        .cast("long")
        .alias("critical_alerts"),
    )
    critical = rows.filter(F.col("severity") == "critical").orderBy("store_id", "alert_type", "sku_id").limit(top_n)
    critical_lines = critical.agg(
        F.sort_array(F.collect_list(F.struct("store_id", "alert_type", "sku_id", "message"))).alias("crit")
    )
    # Both sides are one-row aggregates; stacking and re-aggregating combines them without a join.
    j = count_lines.unionByName(critical_lines, allowMissingColumns=True).agg(
        F.first("lines", ignorenulls=True).alias("lines"),
        F.first("total_alerts", ignorenulls=True).alias("total_alerts"),
        F.first("critical_alerts", ignorenulls=True).alias("critical_alerts"),
        F.first("crit", ignorenulls=True).alias("crit"),
    )
    total, crit_n = F.coalesce(F.col("total_alerts"), F.lit(0)), F.coalesce(F.col("critical_alerts"), F.lit(0))
    severity_block = F.array_join(F.transform(F.coalesce(F.col("lines"), F.array()), lambda s: s["line"]), "\n")
    critical_block = F.array_join(
        F.transform(F.coalesce(F.col("crit"), F.array()), lambda s: F.concat(F.lit("- "), s["message"])), "\n"
    )
    body = F.when(
        total == 0,
        F.concat(F.lit(f"Run {run_id}\nNo alerts in this run.\nLog: {location}")),
    ).otherwise(
        F.concat(
            F.lit(f"Run {run_id}\n\nAlerts by severity:\n"),
            severity_block,
            F.lit("\n\nTop critical alerts:\n"),
            F.when(crit_n == 0, F.lit("(none)")).otherwise(critical_block),
            F.lit("\n\nTotal alerts: "),
            total.cast("string"),
            F.lit(f"\nLog: {location}"),
        )
    )
    subject = F.concat(
        F.lit(f"{title}: "), crit_n.cast("string"), F.lit(" critical, "), total.cast("string"), F.lit(" total")
    )
    return j.select(
        F.lit(run_id).alias("run_id"),
        total.cast("long").alias("total_alerts"),
        crit_n.cast("long").alias("critical_alerts"),
        subject.alias("subject"),
        body.alias("body"),
    )
