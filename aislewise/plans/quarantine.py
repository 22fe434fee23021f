"""Load raw tables clean: repeated deliveries dropped, rows that break a data-quality rule stored apart with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import quality
from aislewise.sources.raw import RawTables, new_work_dir, raw_path
from aislewise.sources.storage import remove, store_parquet


def load_clean_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store the six tables that have rules under ``out``, replacing earlier ones; returns a report with one row per table.

    ``<out>/clean`` can be read like a raw folder. ``<out>/set_aside`` has the other rows in full, with ``broken_rules``. The report
    (rows read, repeats dropped, set aside and loaded) is stored as ``<out>/report``.
    """
    raw, report, judged_dir = RawTables(spark, root), [], new_work_dir(spark, "judged-rows")
    for table, _ in quality.KEYED_TABLES:
        # Parquet takes a small part of the space of a checkpoint.
        store_parquet(quality.with_broken_rules(raw.__getitem__, table), raw_path(judged_dir, table))
        judged = spark.read.parquet(raw_path(judged_dir, table))
        broken = F.size("broken_rules") > 0
        store_parquet(judged.where(~broken).drop("broken_rules"), raw_path(f"{out}/clean", table))
        store_parquet(judged.where(broken), raw_path(f"{out}/set_aside", table))
        rows, aside = judged.agg(F.count(F.lit(1)), F.count_if(broken)).first()
        read = raw[table].count()
        report.append((table, read, read - rows, aside, rows - aside))
    remove(spark, judged_dir)
    columns = "table_name string, rows_read long, repeats_dropped long, rows_set_aside long, rows_loaded long"
    store_parquet(spark.createDataFrame(report, columns), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def rows_set_aside(spark: SparkSession, out: str) -> DataFrame:
    """Keys with rows that ``load_clean_tables`` set aside, and all rules that these rows break."""
    tables = [quality.broken_rules_by_key(spark.read.parquet(raw_path(f"{out}/set_aside", t)), t, key) for t, key in quality.KEYED_TABLES]
    return reduce(DataFrame.unionByName, tables)


def quarantine_raw_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the clean tables and list what was set aside and why."""
    out = out or new_work_dir(spark, "clean-tables")
    load_clean_tables(spark, root, out)
    return rows_set_aside(spark, out)
