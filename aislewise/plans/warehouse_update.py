"""Bring a stored warehouse up to date with sales lines and snapshots that arrived since, without building it anew.

Lines may be late and belong to earlier days. What they can change is found first, and only that is computed:

- new fact rows go into folders of this load, next to the stored ones;
- daily totals are computed again for the stores, items and days with new lines, from all of their lines;
- a score looks back over a fixed number of rows of its series, so scores are computed again from a changed day on for
  that many rows, and no further;
- monthly marts are computed again for the months with new lines, which also keeps their distinct counts right.

Tables by month have only those months written anew. Summaries without a date are computed again from stored tables. The load
counts as covered only once all tables are written. An update that stopped partway is repeated from the same arrivals and replaces
what it left, so no row counts twice. One update or build runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.operators import anomalies, core, features, reports
from aislewise.plans.warehouse import LOAD, MONTH, MONTHLY, STEPS, Builder, Warehouse, covered_until, latest_arrival, mark_covered
from aislewise.sources.keyed_table import month_bucket
from aislewise.sources.raw import ensure_checkpoint_dir

SERIES = ["store_id", "sku_id"]
#: Rows before its own that a score depends on; a change in stock also needs the count before it.
SALES_REACH, INVENTORY_REACH = 30, 31
#: Tables that new arrivals can change anywhere; they are small beside the tables that they are made from.
SUMMARIES = ("feat_shelf_efficiency", "mart_inventory_health_summary", "mart_shelf_swap_recommendations")


def _months(days: DataFrame, date: str) -> list[int]:
    return sorted(r[0] for r in days.select(month_bucket(date)).distinct().collect())


def _replace(w: Warehouse, name: str, keys: DataFrame, rows: DataFrame) -> None:
    """Put ``rows`` in the place of a monthly table's rows that have one of ``keys``; other months aren't touched."""
    stored = w.with_folders(name)
    kept = stored.where(F.col(MONTH).isin(_months(keys, MONTHLY[name]))).drop(MONTH).join(keys, keys.columns, "left_anti")
    w.store(name, kept.unionByName(rows), only_their_folders=True)


def near_changes(series: DataFrame, changed: DataFrame, order: Sequence[str], reach: int) -> DataFrame:
    """Keys of ``changed`` (series and date) that ``series`` has within ``reach`` rows after a changed day, that day included."""
    span = Window.partitionBy(*SERIES).orderBy(*order).rowsBetween(-reach, 0)
    marked = series.join(changed.withColumn("changed", F.lit(True)), changed.columns, "left")
    near = marked.withColumn("near", F.coalesce(F.max("changed").over(span), F.lit(False)))
    return near.where("near").select(changed.columns).distinct()


def _rescore(w: Warehouse, name: str, rows: DataFrame, changed: DataFrame, order: Sequence[str], reach: int, score: Callable) -> None:
    series = rows.join(changed.select(SERIES).distinct(), SERIES, "left_semi")
    keys = near_changes(series, changed, order, reach).checkpoint()
    _replace(w, name, keys, score(series).join(keys, keys.columns, "left_semi"))


def _add_sales(b: Builder, load: int) -> None:
    w = b.warehouse
    w.store("fact_sales", core.fact_sales(b.stg("sales_transactions"), w.dim_products), load, only_their_folders=True)
    facts = w.with_folders("fact_sales")
    days = facts.where(F.col(LOAD) == load).select(*SERIES, "sale_date").distinct().checkpoint()
    months = _months(days, "sale_date")
    if not months:
        return
    lines = facts.where(F.col(MONTH).isin(months)).drop(MONTH, LOAD)
    today = lines.join(days, days.columns, "left_semi")
    _replace(w, "feat_sales_daily", days, features.feat_sales_daily(today, w.dim_stores, w.dim_products))
    w.store("mart_sales_performance", reports.mart_sales_performance(lines, w.dim_stores, w.dim_products), only_their_folders=True)
    daily = w.feat_sales_daily.select(*SERIES, "sale_date", "daily_units_sold")
    _rescore(w, "anomaly_sales", daily, days, ["sale_date"], SALES_REACH, anomalies.anomaly_sales)


def _add_snapshots(b: Builder, load: int) -> None:
    w = b.warehouse
    w.store("fact_inventory", core.fact_inventory(b.stg("inventory_snapshots"), w.dim_products), load, only_their_folders=True)
    new = w.with_folders("fact_inventory").where(F.col(LOAD) == load).drop(MONTH, LOAD)
    w.store("feat_inventory_risk", features.feat_inventory_risk(new, w.dim_products, w.dim_suppliers), load, only_their_folders=True)
    days = new.select(*SERIES, "snapshot_date").distinct().checkpoint()
    if days.isEmpty():
        return
    counts = w.fact_inventory.select(*SERIES, "snapshot_date", "snapshot_id", "units_on_hand")
    order = ["snapshot_date", "snapshot_id"]
    _rescore(w, "anomaly_inventory", counts, days, order, INVENTORY_REACH, anomalies.anomaly_inventory)


def update_tables(spark: SparkSession, raw_root: str, out_root: str, until: int | None = None) -> bool:
    """Take in all sales lines and snapshots that arrived since the last build or update; whether there were any.

    ``until`` (microseconds) leaves out those that arrived at that time or later; by default all are taken in, and later ones
    are expected to have later times of arrival. Stores, items and dates are never null. Changes in the other raw tables
    need a build.
    """
    since = covered_until(spark, out_root)
    if since is None:
        raise FileNotFoundError(f"no complete warehouse at {out_root}")
    until = latest_arrival(spark, raw_root) + 1 if until is None else until
    if until <= since:
        return False
    ensure_checkpoint_dir(spark)
    b = Builder(spark, raw_root, out_root, since, until)
    if all(b.stg(t).isEmpty() for t in ("sales_transactions", "inventory_snapshots")):
        return False
    _add_sales(b, since)
    _add_snapshots(b, since)
    for step in STEPS:
        if step.name in SUMMARIES:
            b.warehouse.store(step.name, step.build(b))
    mark_covered(spark, out_root, until)
    return True
