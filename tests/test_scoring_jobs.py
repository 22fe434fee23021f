"""Jobs that load saved models, and baselines that need none."""

from __future__ import annotations

import datetime as dt

import pytest

from aislewise.operators import models, training
from aislewise.plans import  stockout


def test_majority_baseline_counts_the_later_fifth(spark, sf0001):
    rows = stockout.stockout_training_set(spark, sf0001).dropna(subset=[c for c in training.CLASSIFIER_INPUTS if c != "category"]).collect()
    order = ("snapshot_date", "store_id", "sku_id", "units_on_hand", "units_in_backroom", "days_of_supply")
    rows.sort(key=lambda r: tuple(r[c] for c in order))
    test = rows[len(rows) * 8 // 10 :]
    positives = sum(r.stockout_within_14d for r in test)
    got = stockout.majority_baseline(spark, sf0001).first()
    assert (got.test_rows, got.positives, got.precision, got.recall, got.f1) == (len(test), positives, 0, 0, 0)
    assert got.accuracy == pytest.approx(1 - positives / len(test), abs=5.1e-4)
