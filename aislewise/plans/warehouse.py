"""Warehouse build: raw tables to the 18 stored tables of the star schema and marts.

Every stored table is written with Spark's commit protocol (staged task
output, ``_SUCCESS`` on job commit) and replaces its previous content.
Dependants are built from their stored parents, never from in-memory plans,
so each stage's lineage starts at committed files.

Large dated tables lie in one folder a month, so that later arrivals rewrite only the months they touch (see
``warehouse_update``). ``Warehouse`` reads stored tables without the columns that name their folders.

A build can be resumed after it stopped partway: a table is reused only if
its write committed, it carries the stamp of the same raw input, and all of
its parents were reused too; anything partial, stale or downstream of a
rebuilt table is rebuilt, which ends with the same tables as one
uninterrupted build.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import anomalies, core, features, reports, staging
from aislewise.sources.keyed_table import month_bucket
from aislewise.sources.raw import RawTables, raw_path
from aislewise.sources.schemas import RAW_TABLES
from aislewise.sources.storage import _fs_and_path, exists, is_complete, list_dirs, read_complete_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    name: str
    parents: tuple[str, ...]
    build: Callable[["Builder"], DataFrame]


#: Tables stored by month, with the date that decides.
MONTHLY = {
    "fact_sales": "sale_date",
    "fact_inventory": "snapshot_date",
    "feat_sales_daily": "sale_date",
    "feat_inventory_risk": "snapshot_date",
    "anomaly_sales": "sale_date",
    "anomaly_inventory": "snapshot_date",
    "mart_sales_performance": "sale_month",
}
#: Monthly tables whose rows each stem from one arrived row; every load has folders of its own in them.
ROW_BY_ROW = ("fact_sales", "fact_inventory", "feat_inventory_risk")
MONTH, LOAD = "in_month", "in_load"
#: Raw tables that go on arriving, each row with its time of arrival.
ARRIVING = ("sales_transactions", "inventory_snapshots")


class Warehouse:
    """The stored tables under one folder, as attributes; a table that is missing or incomplete raises ``FileNotFoundError``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def with_folders(self, name: str) -> DataFrame:
        """A stored table with the columns that name its folders, to read only some of them."""
        return read_complete_parquet(self.spark, self.location(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STORED_TABLES:
            raise AttributeError(name)
        return self.with_folders(name).drop(MONTH, LOAD)

    def store(self, name: str, rows: DataFrame, load: int = 0, only_their_folders: bool = False) -> None:
        """Replace a stored table with ``rows``, or only those of its folders that ``rows`` belong to."""
        folders = []
        if name in MONTHLY:
            rows = rows.withColumn(MONTH, month_bucket(MONTHLY[name]))
            folders = [MONTH]
            if name in ROW_BY_ROW:
                # These rows come in order of arrival, so a task has few months already.
                rows = rows.withColumn(LOAD, F.lit(load))
                folders = [MONTH, LOAD]
            else:
                rows = rows.hint("rebalance", MONTH)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_their_folders else "static")
        writer.partitionBy(*folders).parquet(self.location(name))


class Builder:
    """Raw and stored tables of one build; of arriving rows only those in ``[since, until)``, in microseconds, are seen."""

    def __init__(self, spark: SparkSession, raw_root: str, out_root: str, since: int | None = None, until: int | None = None):
        self.spark = spark
        self.raw = RawTables(spark, raw_root)
        self.warehouse = Warehouse(spark, out_root)
        self.since, self.until = since, until

    def stg(self, table: str) -> DataFrame:
        rows = self.raw[table]
        if table in ARRIVING and self.since is not None:
            rows = rows.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(self.since)))
        if table in ARRIVING and self.until is not None:
            # Rows without a time of arrival belong to the first build.
            known = F.col("loaded_at") < F.timestamp_micros(F.lit(self.until))
            rows = rows.where(known if self.since is not None else known | F.col("loaded_at").isNull())
        return staging.STAGERS[table](rows)

    def stored(self, name: str) -> DataFrame:
        return getattr(self.warehouse, name)

    def location(self, name: str) -> str:
        return self.warehouse.location(name)


STEPS: tuple[Step, ...] = (
    Step("dim_stores", (), lambda b: core.dim_stores(b.stg("stores"))),
    Step("dim_products", (), lambda b: core.dim_products(b.stg("products"))),
    Step("dim_suppliers", (), lambda b: core.dim_suppliers(b.stg("suppliers"))),
    Step("fact_sales", ("dim_products",), lambda b: core.fact_sales(b.stg("sales_transactions"), b.stored("dim_products"))),
    Step(
        "fact_inventory",
        ("dim_products",),
        lambda b: core.fact_inventory(b.stg("inventory_snapshots"), b.stored("dim_products")),
    ),
    Step(
        "fact_replenishment",
        ("dim_products", "dim_suppliers"),
        lambda b: core.fact_replenishment(
            b.stg("replenishment_logs"), b.stored("dim_products"), b.stored("dim_suppliers")
        ),
    ),
    Step("fact_stockouts", (), lambda b: core.fact_stockouts(b.stg("stockout_events"))),
    Step(
        "feat_sales_daily",
        ("fact_sales", "dim_stores", "dim_products"),
        lambda b: features.feat_sales_daily(b.stored("fact_sales"), b.stored("dim_stores"), b.stored("dim_products")),
    ),
    Step(
        "feat_inventory_risk",
        ("fact_inventory", "dim_products", "dim_suppliers"),
        lambda b: features.feat_inventory_risk(
            b.stored("fact_inventory"), b.stored("dim_products"), b.stored("dim_suppliers")
        ),
    ),
    Step(
        "feat_replenishment_signals",
        ("fact_replenishment",),
        lambda b: features.feat_replenishment_signals(b.stored("fact_replenishment")),
    ),
    Step(
        "feat_shelf_efficiency",
        ("feat_sales_daily", "dim_products"),
        lambda b: features.feat_shelf_efficiency(
            b.stored("feat_sales_daily"), b.stg("store_layout"), b.stored("dim_products")
        ),
    ),
    Step("anomaly_sales", ("feat_sales_daily",), lambda b: anomalies.anomaly_sales(b.stored("feat_sales_daily"))),
    Step("anomaly_inventory", ("fact_inventory",), lambda b: anomalies.anomaly_inventory(b.stored("fact_inventory"))),
    Step(
        "mart_sales_performance",
        ("fact_sales", "dim_stores", "dim_products"),
        lambda b: reports.mart_sales_performance(
            b.stored("fact_sales"), b.stored("dim_stores"), b.stored("dim_products")
        ),
    ),
    Step(
        "mart_inventory_health_summary",
        ("fact_inventory", "dim_stores", "dim_products"),
        lambda b: reports.mart_inventory_health_summary(
            b.stored("fact_inventory"), b.stored("dim_stores"), b.stored("dim_products")
        ),
    ),
    Step(
        "mart_replenishment_performance",
        ("fact_replenishment", "dim_stores", "dim_products", "dim_suppliers"),
        lambda b: reports.mart_replenishment_performance(
            b.stored("fact_replenishment"), b.stored("dim_stores"), b.stored("dim_products"), b.stored("dim_suppliers")
        ),
    ),
    Step(
        "mart_stockout_summary",
        ("fact_stockouts", "dim_stores", "dim_products", "dim_suppliers"),
        lambda b: reports.mart_stockout_summary(
            b.stored("fact_stockouts"), b.stored("dim_stores"), b.stored("dim_products"), b.stored("dim_suppliers")
        ),
    ),
    Step(
        "mart_shelf_swap_recommendations",
        ("feat_shelf_efficiency", "feat_sales_daily"),
        # Daily totals add up to the same units as the lines and are fewer.
        lambda b: reports.shelf_swap_recommendations(
            reports.shelf_removal_candidates(
                b.stored("feat_shelf_efficiency"), b.stored("feat_sales_daily").withColumnRenamed("daily_units_sold", "units_sold")
            ),
            reports.shelf_expansion_candidates(b.stored("feat_shelf_efficiency")),
        ),
    ),
)

STORED_TABLES: tuple[str, ...] = tuple(s.name for s in STEPS)


def input_stamp(spark: SparkSession, raw_root: str) -> str:
    """A fingerprint of the raw files, those in nested folders too (paths, sizes, modification times)."""
    entries = []
    for table in RAW_TABLES:
        fs, path = _fs_and_path(spark, raw_path(raw_root, table))
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            status = files.next()
            entries.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()


def _stamp_location(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/_stamps/{name}"


def _stamp_matches(spark: SparkSession, out_root: str, name: str, stamp: str) -> bool:
    loc = _stamp_location(out_root, name)
    if not is_complete(spark, loc):
        return False
    return spark.read.json(loc).first()["stamp"] == stamp


def _write_stamp(spark: SparkSession, out_root: str, name: str, stamp: str) -> None:
    spark.createDataFrame([(stamp,)], "stamp string").write.mode("overwrite").json(_stamp_location(out_root, name))


def latest_arrival(spark: SparkSession, raw_root: str) -> int:
    """The last time of arrival in microseconds, 0 without any."""
    raw = RawTables(spark, raw_root)
    return max(raw[t].agg(F.unix_micros(F.max("loaded_at"))).first()[0] or 0 for t in ARRIVING)


def covered_until(spark: SparkSession, out_root: str) -> int | None:
    """The time in microseconds before which all arrivals are in the stored tables; none before a first build ended."""
    marks = f"{out_root.rstrip('/')}/_covered"
    return max((int(m) for m in list_dirs(spark, marks) if is_complete(spark, f"{marks}/{m}")), default=None)


def mark_covered(spark: SparkSession, out_root: str, until: int) -> None:
    """Note that a build or an update is complete; earlier notes stay."""
    spark.range(1).write.mode("overwrite").json(f"{out_root.rstrip('/')}/_covered/{until}")


def build_tables(spark: SparkSession, raw_root: str, out_root: str, resume: bool = False, until: int | None = None) -> DataFrame:
    """Build (or finish building) the 18 tables; returns each stored table's row count.

    With ``until`` (microseconds), sales lines and snapshots that arrived later are left to an update.
    """
    b = Builder(spark, raw_root, out_root, until=until)
    stamp = input_stamp(spark, raw_root) + (f" until {until}" if until is not None else "")
    rebuilt: set[str] = set()
    for step in STEPS:
        loc = b.location(step.name)
        reusable = (
            resume
            and not any(p in rebuilt for p in step.parents)
            and exists(spark, loc)
            and is_complete(spark, loc)
            and _stamp_matches(spark, out_root, step.name, stamp)
        )
        if reusable:
            log.info("reusing committed table %s", step.name)
            continue
        b.warehouse.store(step.name, step.build(b))
        _write_stamp(spark, out_root, step.name, stamp)
        rebuilt.add(step.name)
    mark_covered(spark, out_root, latest_arrival(spark, raw_root) + 1 if until is None else until)
    counts = [(name, b.stored(name).count()) for name in STORED_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def build_warehouse(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    from aislewise.sources.raw import new_work_dir

    return build_tables(spark, root, out_root or new_work_dir(spark, "warehouse"))
