"""The chronological split, category codes and the stamp of input files on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from aislewise.operators import profiling, training
from aislewise.plans import warehouse

ROWS = [(dt.date(2025, 1, d) if d else None, f"s{i % 3}", i) for i, d in enumerate([3, 1, 3, 0, 3, 3, 2, 3, 0, 4, 3])]


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.2, 0.5, 0.8, 0.95, 1.0])
def test_split_cuts_by_row_count_within_a_date(spark, fraction):
    df = spark.createDataFrame(ROWS, "day date, store string, units int")
    split = training.chronological_split(df, ["day", "store"], ["units"], fraction)
    found = {r.units: r.side for r in split.collect()}
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or dt.date.min, r[1], r[2]))
    cut = math.floor(fraction * len(ROWS))
    assert found == {r[2]: "train" if i < cut else "test" for i, r in enumerate(order)}


def test_split_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "day date, store string, units int")
    assert training.chronological_split(df, ["day", "store"], ["units"]).columns == ["day", "store", "units", "side"]
    assert training.chronological_split(df, ["day", "store"], ["units"]).count() == 0


def test_histogram_rows_are_not_shuffled_by_measure(spark):
    df = spark.createDataFrame([(float(i),) for i in range(10)], "v double")
    counts = profiling.profile_histogram({"t": df}, {"t": ("v",)}, bins=5)
    assert [r.row_count for r in counts.orderBy("bin_index").collect()] == [2] * 5
    assert "BroadcastHashJoin" in counts._jdf.queryExecution().executedPlan().toString()


def test_labelled_days_are_not_sent_to_every_executor(spark):
    inputs = "units_on_hand long, is_stocked_out boolean, " + ", ".join(f"{c} int" for c in training.CLASSIFIER_INPUTS[1:])
    rest = [None] * (len(training.CLASSIFIER_INPUTS) - 1)
    days = [("s", "i", dt.date(2025, 1, d), 1, False, *rest) for d in (5, 6, 19, 20)]
    snapshots = spark.createDataFrame(days, f"store_id string, sku_id string, snapshot_date date, {inputs}")
    episodes = spark.createDataFrame([("s", "i", dt.date(2025, 1, 20))] * 2, "store_id string, sku_id string, stockout_date date")
    labelled = training.stockout_training_set(snapshots, episodes)
    assert {r.snapshot_date.day: r[training.LABEL] for r in labelled.collect()} == {5: 0, 6: 1, 19: 1, 20: 0}
    assert "Broadcast" not in labelled._jdf.queryExecution().executedPlan().toString()


def test_input_stamp_sees_nested_folders(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "stores.parquet", "region=North")
    os.makedirs(folder)
    before = warehouse.input_stamp(spark, scratch_dir)
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("made up for the test")
    assert warehouse.input_stamp(spark, scratch_dir) != before
