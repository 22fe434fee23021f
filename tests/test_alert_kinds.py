"""Which anomalies and shelf slots raise an alert, on made-up tables; and alerts from a stored warehouse."""

from __future__ import annotations

import datetime as dt

import pytest

from aislewise.operators import alerts
from aislewise.plans import alerting, warehouse
from aislewise.sources import alert_log
from aislewise.sources.storage import list_dirs

RUN = "2026-01-01 06:00:00"


def day(n: int) -> dt.date:
    return dt.date(2025, 6, 1) + dt.timedelta(n)


def test_sales_anomalies_of_the_last_days(spark):
    rows = [("s1", "old", day(2), 5.0, True, "spike"), ("s1", "edge", day(3), -4.25, True, "drop"), ("s2", "new", day(9), 3.05, True, "spike")]
    rows += [("s9", "calm", day(10), 0.0, False, None), ("s1", "new", day(9), 4.0, True, "spike")]
    table = spark.createDataFrame(rows, "store_id string, sku_id string, sale_date date, z_score double, is_anomaly boolean, anomaly_type string")
    # The latest date is that of a normal row.
    got = alerts.alerts_sales_anomaly(table, RUN).collect()
    assert {(r.store_id, r.sku_id) for r in got} == {("s1", "edge"), ("s2", "new"), ("s1", "new")}
    assert {(r.alert_type, r.severity, r.category, r.run_date) for r in got} == {("sales_anomaly", "watch", None, RUN)}
    (edge,) = (r.message for r in got if r.sku_id == "edge")
    assert "drop" in edge and "2025-06-04" in edge and "-4.3" in edge
    assert [(r.store_id, r.sku_id) for r in alerts.alerts_sales_anomaly(table, RUN, limit=1).collect()] == [("s1", "new")]
    assert alerts.alerts_sales_anomaly(table.limit(0), RUN).collect() == []


def test_inventory_anomalies_go_by_the_change(spark):
    rows = [("s", "a", day(0), -40, True), ("s", "b", day(7), 12, True), ("s", "c", day(8), 1, False), ("s", "d", day(1), -7, True)]
    table = spark.createDataFrame(rows, "store_id string, sku_id string, snapshot_date date, day_over_day_change long, is_anomaly boolean")
    got = {r.sku_id: r.message for r in alerts.alerts_inventory_anomaly(table, RUN).collect()}
    assert set(got) == {"b", "d"}
    assert "spike" in got["b"] and "12 units" in got["b"] and "drop" in got["d"] and " 7 units" in got["d"]


def test_best_three_slots_of_each_store(spark):
    columns = "store_id string, sku_id string, aisle_name string, slot_id string, capacity_units long, recommendation_type string, evidence_chainwide_units long, sales_per_capacity_unit double"
    rows = [("s1", f"r{i}", "Dairy", f"x{i}", i, "removal_candidate", 1234567, None) for i in range(5)]
    rows += [("s1", f"e{i}", None, f"y{i}", 9, "expansion_candidate", None, i / 8) for i in range(5)] + [("s2", "r9", "A", "x", None, "removal_candidate", 2000, None)]
    table = spark.createDataFrame(rows, columns)
    removal = {r.sku_id: r for r in alerts.alerts_shelf_removal(table, RUN).collect()}
    assert set(removal) == {"r4", "r3", "r2", "r9"} and removal["r4"].severity == "low"
    assert all(fact in removal["r4"].message for fact in ("Dairy", "capacity 4", "1,234,567"))
    expansion = {r.sku_id: r for r in alerts.alerts_shelf_expansion(table, RUN).collect()}
    assert set(expansion) == {"e4", "e3", "e2"} and expansion["e3"].severity == "medium" and "0.38" in expansion["e3"].message


def test_alerts_from_a_stored_warehouse(spark, sf0001, scratch_dir):
    home, logs = f"{scratch_dir}/warehouse", f"{scratch_dir}/logs"
    warehouse.build_tables(spark, sf0001, home)
    feed = alerting.alerts_from_warehouse(spark, home, logs, RUN)
    rank = lambda r: (r.severity, r.store_id, r.alert_type, r.sku_id, r.message)
    assert sorted(map(rank, feed.collect())) == sorted(map(rank, alerting.alert_feed(spark, sf0001, RUN).collect()))
    assert alert_log.alert_log_latest(spark, logs).count() == feed.count() > 0
    # A warehouse without one of its tables raises no alerts at all.
    partial = f"{scratch_dir}/partial"
    stored = warehouse.Warehouse(spark, home)
    for table in ("feat_inventory_risk", "anomaly_sales", "mart_shelf_swap_recommendations"):
        warehouse.Warehouse(spark, partial).store(table, getattr(stored, table))
    with pytest.raises(FileNotFoundError):
        alerting.alerts_from_warehouse(spark, partial, f"{scratch_dir}/no-logs", RUN)
    assert list_dirs(spark, f"{scratch_dir}/no-logs") == []
