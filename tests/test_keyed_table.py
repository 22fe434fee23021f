"""The keyed table behind the streams: upserts replace by key, replays are harmless, untouched folders stay."""

from __future__ import annotations

import datetime as dt
import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from aislewise.sources import keyed_table

SCHEMA = "store_id string, sku_id string, sale_date date, units long"
KEY = ["store_id", "sku_id", "sale_date"]


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(spark, path):
    return sorted(tuple(r) for r in keyed_table.read_table(spark, path, SCHEMA).collect())


def test_upsert_replaces_by_key_and_replay_is_harmless(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    bucket = keyed_table.month_bucket("sale_date")
    jan, feb = dt.date(2025, 1, 5), dt.date(2025, 2, 7)
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", jan, 3), ("s1", "k2", feb, 4)]), KEY, bucket)
    update = _rows(spark, [("s1", "k2", feb, 9), ("s2", "k1", feb, 1)])
    for _ in range(2):  # the second upsert replays the same micro-batch
        keyed_table.upsert(spark, path, update, KEY, bucket)
    assert _table(spark, path) == [("s1", "k1", jan, 3), ("s1", "k2", feb, 9), ("s2", "k1", feb, 1)]


def test_untouched_month_folder_is_not_rewritten(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    bucket = keyed_table.month_bucket("sale_date")
    jan, feb = dt.date(2025, 1, 5), dt.date(2025, 2, 7)
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", jan, 3), ("s1", "k1", feb, 4)]), KEY, bucket)
    (jan_folder,) = glob(os.path.join(path, "data", "*", "bucket=202501"))
    before = sorted((f, os.path.getmtime(os.path.join(jan_folder, f))) for f in os.listdir(jan_folder))
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", feb, 5)]), KEY, bucket)
    after = sorted((f, os.path.getmtime(os.path.join(jan_folder, f))) for f in os.listdir(jan_folder))
    assert before == after
    assert glob(os.path.join(path, "data", "*", "bucket=202501")) == [jan_folder]
    assert _table(spark, path) == [("s1", "k1", jan, 3), ("s1", "k1", feb, 5)]


def test_hash_buckets_keep_other_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "state")
    key = ["store_id", "sku_id"]
    bucket = keyed_table.hash_bucket(key, 4)
    day, later = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", day, 1), ("s1", "k2", day, 2)]), key, bucket)
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", later, 0)]), key, bucket)
    assert _table(spark, path) == [("s1", "k1", later, 0), ("s1", "k2", day, 2)]


def test_empty_upsert_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    bucket = keyed_table.month_bucket("sale_date")
    day = dt.date(2025, 3, 1)
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", day, 1)]), KEY, bucket)
    keyed_table.upsert(spark, path, _rows(spark, []).filter(F.lit(False)), KEY, bucket)
    assert _table(spark, path) == [("s1", "k1", day, 1)]


def test_missing_table_reads_empty(spark, scratch_dir):
    assert _table(spark, os.path.join(scratch_dir, "nothing")) == []


def test_stop_before_publishing_loses_no_row(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "daily")
    bucket, day = keyed_table.month_bucket("sale_date"), dt.date(2025, 1, 5)
    keyed_table.upsert(spark, path, _rows(spark, [("s1", "k1", day, 1), ("s1", "k2", day, 2)]), KEY, bucket)
    update = _rows(spark, [("s1", "k2", day, 7)])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(keyed_table, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            keyed_table.upsert(spark, path, update, KEY, bucket)
    assert _table(spark, path) == [("s1", "k1", day, 1), ("s1", "k2", day, 2)]
    keyed_table.upsert(spark, path, update, KEY, bucket)
    assert _table(spark, path) == [("s1", "k1", day, 1), ("s1", "k2", day, 7)]


def test_old_versions_go_and_null_keys_match(spark, scratch_dir):
    path = os.path.join(scratch_dir, "daily")
    bucket = keyed_table.month_bucket("sale_date")
    for units in range(4):
        keyed_table.upsert(spark, path, _rows(spark, [("s1", None, None, units)]), KEY, bucket)
    assert _table(spark, path) == [("s1", None, None, 3)]
    assert len(glob(os.path.join(path, "data", "*", "bucket=*"))) == keyed_table.KEPT_VERSIONS
