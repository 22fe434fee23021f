"""The alert feed's order, its counts, the top critical list and the run-stamped CSV log."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aislewise.operators import alerts
from aislewise.plans import alerting
from aislewise.sources import alert_log

SEV = {s: i for i, s in enumerate(alerts.SEVERITY_ORDER)}


def _part(spark, rows):
    # Made-up alerts for the test; some share a store and item, one has no item.
    return spark.createDataFrame(rows, alerts.ALERT_SCHEMA)


def _parts(spark, run_date="2026-01-01 06:00:00"):
    a = [
        ("stockout_risk", "critical", "S2", "K9", "dairy", "low supply", run_date),
        ("stockout_risk", "high", "S1", "K1", "bakery", "low supply", run_date),
        ("stockout_risk", "critical", "S1", "K3", "dairy", "low supply", run_date),
    ]
    b = [
        ("sales_anomaly", "medium", "S1", "K1", None, "spike", run_date),
        ("sales_anomaly", "critical", "S1", "K1", None, "drop", run_date),
        ("sales_anomaly", "critical", "S1", "K1", None, "drop", run_date),
    ]
    c = [("shelf_removal", "low", "S3", None, None, "remove", run_date)]
    return [_part(spark, a), _part(spark, b), _part(spark, c)]


def _expected_order(rows):
    return sorted(rows, key=lambda r: (SEV[r.severity], r.store_id, r.alert_type, r.sku_id or ""))


def _key(r):
    return (r.severity, r.store_id, r.alert_type, r.sku_id)


def test_feed_ranks_follow_severity_store_type_item(spark):
    feed = alerts.alert_feed(_parts(spark)).collect()
    assert sorted(r.feed_rank for r in feed) == list(range(1, 8))
    by_rank = sorted(feed, key=lambda r: r.feed_rank)
    want = _expected_order(feed)
    assert [_key(r) for r in by_rank] == [_key(r) for r in want]


def test_counts_and_top_critical(spark):
    feed = alerts.alert_feed(_parts(spark))
    counts = {r.severity: r.alerts for r in alerts.alert_severity_counts(feed).collect()}
    assert counts == {"critical": 4, "high": 1, "medium": 1, "low": 1, "total": 7}
    top = alerts.alert_top_critical(feed, n=2).collect()
    assert [(r.store_id, r.alert_type, r.sku_id) for r in top] == [
        ("S1", "sales_anomaly", "K1"),
        ("S1", "sales_anomaly", "K1"),
    ]


def test_log_round_trip_replaces_only_its_own_run(spark, scratch_dir):
    root = os.path.join(scratch_dir, "logs")
    feed = alerts.alert_feed(_parts(spark))
    first = alert_log.alert_log_write(feed, root, "2026-01-01 06:00:00")
    second = alert_log.alert_log_write(feed.filter(F.col("severity") == "critical"), root, "2026-01-02 06:00:00")
    assert (first, second) == ("20260101_060000", "20260102_060000")

    latest = alert_log.alert_log_latest(spark, root)
    assert latest.count() == 4 and {r.run_id for r in latest.collect()} == {second}

    # Rewriting the first run replaces that log alone.
    alert_log.alert_log_write(feed.limit(0), root, "2026-01-01 06:00:00")
    summary = {r.run_id: r.alerts for r in alert_log.alert_log_summary(spark, root).collect()}
    assert summary == {first: 0, second: 4}

    # The log keeps the feed's order and all seven columns as text.
    logged = alert_log.read_run(spark, root, second).drop("run_id").collect()
    ranked = feed.filter(F.col("severity") == "critical").orderBy("feed_rank").drop("feed_rank").collect()
    assert [tuple(r) for r in logged] == [tuple(r) for r in ranked]


def test_digest_of_latest_log(spark, scratch_dir):
    root = os.path.join(scratch_dir, "logs")
    alert_log.alert_log_write(alerts.alert_feed(_parts(spark)), root, "2026-01-01 06:00:00")
    digest = alerting.latest_digest(spark, root).collect()
    assert len(digest) == 1
    row = digest[0].asDict()
    assert row["total_alerts"] == 7 and row["critical_alerts"] == 4


def test_empty_log_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "nothing-here")
    assert alert_log.alert_log_latest(spark, root).count() == 0
    assert alert_log.alert_log_summary(spark, root).count() == 0
