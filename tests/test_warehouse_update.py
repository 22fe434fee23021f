"""An updated warehouse equals one that was built at once, whatever was stored before and wherever the update stopped."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislewise.plans import warehouse, warehouse_update
from aislewise.plans.warehouse import STORED_TABLES, Warehouse
from aislewise.sources.storage import _fs_and_path

DAY = 86_400_000_000
MICROS = int(dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def contents(spark, root: str) -> dict[str, Counter]:
    shown = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return {t: Counter(tuple(map(shown, r)) for r in getattr(Warehouse(spark, root), t).collect()) for t in STORED_TABLES}


def files(spark, root: str) -> set[str]:
    fs, path = _fs_and_path(spark, root)
    found, listed = set(), fs.listFiles(path, True)
    while listed.hasNext():
        found.add(str(listed.next().getPath()))
    return {f for f in found if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def whole(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    warehouse.build_tables(spark, odd_dir, root)
    return contents(spark, root)


def test_update_equals_build(spark, odd_dir, whole, scratch_dir):
    warehouse.build_tables(spark, odd_dir, scratch_dir, until=MICROS)
    before = files(spark, scratch_dir)
    assert contents(spark, scratch_dir)["fact_sales"] != whole["fact_sales"]
    # Two updates in turn, each with late rows of earlier days.
    assert warehouse_update.update_tables(spark, odd_dir, scratch_dir, until=MICROS + 9 * DAY)
    assert warehouse_update.update_tables(spark, odd_dir, scratch_dir)
    got = contents(spark, scratch_dir)
    for table in STORED_TABLES:
        assert got[table] == whole[table], table
    after = files(spark, scratch_dir)
    months = lambda names, table: {f.split("in_month=")[1][:6] for f in names if f"/{table}/" in f}
    for table in ("feat_sales_daily", "mart_sales_performance", "anomaly_sales"):
        assert min(months(after - before, table)) >= "202509" and len(months(before & after, table)) > 12, table
    # Nothing new: nothing is written.
    assert not warehouse_update.update_tables(spark, odd_dir, scratch_dir)
    assert files(spark, scratch_dir) == after


def test_stopped_update_is_repeated_without_counting_twice(spark, odd_dir, whole, scratch_dir, monkeypatch):
    warehouse.build_tables(spark, odd_dir, scratch_dir, until=MICROS)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(warehouse_update.anomalies, "anomaly_inventory", stop)
        with pytest.raises(InterruptedError):
            warehouse_update.update_tables(spark, odd_dir, scratch_dir)
    assert warehouse_update.update_tables(spark, odd_dir, scratch_dir)
    assert contents(spark, scratch_dir) == whole


def test_update_needs_a_warehouse(spark, odd_dir, scratch_dir):
    with pytest.raises(FileNotFoundError):
        warehouse_update.update_tables(spark, odd_dir, scratch_dir)


def test_scores_near_a_change(spark):
    """Made-up series of ten days, of which the third and the ninth changed."""
    days = [("s", "i", dt.date(2025, 1, d)) for d in range(1, 11)] + [("s", "j", dt.date(2025, 1, 1))]
    df = spark.createDataFrame(days, "store_id string, sku_id string, day date")
    changed = df.where((F.col("sku_id") == "i") & F.dayofmonth("day").isin(3, 9))
    got = warehouse_update.near_changes(df, changed, ["day"], 2)
    assert {(r.sku_id, r.day.day) for r in got.collect()} == {("i", d) for d in (3, 4, 5, 9, 10)}
