"""Streams compute what they upsert once, though an upsert passes over its rows several times."""

from __future__ import annotations

import datetime as dt

from aislewise.sources import keyed_table
from aislewise.streaming.sales import SalesStreams
from aislewise.streaming.stockout_alerts import STATE_SCHEMA, StockoutAlertStream


def _kept(monkeypatch) -> list[bool]:
    seen = []
    monkeypatch.setattr(keyed_table, "upsert", lambda spark, path, rows, *rest: seen.append(rows.storageLevel.useMemory))
    return seen


def test_latest_snapshots_are_kept_for_their_upsert(spark, scratch_dir, monkeypatch):
    seen = _kept(monkeypatch)
    batch = spark.createDataFrame([("n", "s", "i", dt.date(2025, 1, 1), 3, 0, 2.0, None)], STATE_SCHEMA)
    StockoutAlertStream(spark, f"{scratch_dir}/latest", f"{scratch_dir}/progress")._apply(batch, 0)
    assert seen == [True]


def test_new_scores_are_kept_for_their_upsert(spark, scratch_dir, monkeypatch):
    seen = _kept(monkeypatch)
    batch = spark.createDataFrame([("s", "i", dt.date(2025, 1, 1))], "store_id string, sku_id string, sale_date date")
    SalesStreams(spark, f"{scratch_dir}/daily", f"{scratch_dir}/progress", f"{scratch_dir}/anomalies")._rescore(batch)
    assert seen == [True]
