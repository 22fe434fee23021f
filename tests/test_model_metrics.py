"""Model metrics against brute-force Python over small tables built here, ties and empty classes included."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aislewise.operators import models, training


def _scored(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        y = 1 if rng.random() < 0.3 else 0
        # Scores on a coarse grid so that many are tied.
        s = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * y, 0.2))), 1)
        rows.append((y, s, 1 if s >= 0.5 else 0))
    return rows


def _brute_auc(rows):
    pos = [s for y, s, _ in rows if y == 1]
    neg = [s for y, s, _ in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_roc_auc_is_the_tie_aware_rank_statistic(spark, seed):
    rows = _scored(seed)
    df = spark.createDataFrame(rows, "stockout_within_14d int, risk_score double, prediction int")
    got = models.roc_auc(df).first()
    assert got.positives == sum(r[0] for r in rows)
    assert got.auc == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_roc_auc_with_one_class_is_null(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (0, 0.9, 1)], "stockout_within_14d int, risk_score double, prediction int")
    assert models.roc_auc(df).first().auc is None


def _round3(x):
    return float(np.sign(x) * np.floor(abs(x) * 1000 + 0.5) / 1000)


@pytest.mark.parametrize("seed", [4, 5])
def test_classification_metrics(spark, seed):
    rows = _scored(seed)
    df = spark.createDataFrame(rows, "stockout_within_14d int, risk_score double, prediction int")
    got = models.classification_metrics(df).first()
    tp = sum(1 for y, _, p in rows if y == 1 and p == 1)
    fp = sum(1 for y, _, p in rows if y == 0 and p == 1)
    fn = sum(1 for y, _, p in rows if y == 1 and p == 0)
    tn = len(rows) - tp - fp - fn
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    assert (got.tp, got.fp, got.fn, got.tn) == (tp, fp, fn, tn)
    assert got.accuracy == pytest.approx((tp + tn) / len(rows))
    assert (got.precision, got.recall, got.f1) == (_round3(precision), _round3(recall), _round3(f1))


def test_classification_metrics_without_positive_predictions(spark):
    df = spark.createDataFrame([(1, 0.1, 0), (0, 0.2, 0)], "stockout_within_14d int, risk_score double, prediction int")
    got = models.classification_metrics(df).first()
    assert (got.precision, got.recall, got.f1, got.accuracy) == (0.0, 0.0, 0.0, 0.5)


def test_forecast_errors_floor_small_values(spark):
    rows = [(0.0, 2.0), (5.0, 4.0), (10.0, None), (0.5, 0.2), (3.0, 9.0)]
    df = spark.createDataFrame(rows, "actual double, predicted double")
    got = models.forecast_errors(df, "actual", "predicted").first()
    kept = [(a, p) for a, p in rows if p is not None]
    mae = sum(abs(a - p) for a, p in kept) / len(kept)
    mape = 100 * sum(abs(max(a, 1) - max(p, 1)) / max(a, 1) for a, p in kept) / len(kept)
    assert got.rows == 4
    assert got.mae == pytest.approx(mae) and got.mape == pytest.approx(mape)


def test_class_weights(spark):
    labels = [0] * 9 + [1] * 3
    df = spark.createDataFrame([(y,) for y in labels], "stockout_within_14d int")
    got = {(r.scheme, r.label): r.weight for r in training.class_weights(df).collect()}
    assert got[("balanced", 0)] == pytest.approx(12 / (2 * 9))
    assert got[("balanced", 1)] == pytest.approx(12 / (2 * 3))
    assert got[("ratio", 0)] == 1.0 and got[("ratio", 1)] == pytest.approx(3.0)


def test_standardize_uses_training_rows_only(spark):
    cols = ["a", "b"]
    train = [(1.0, 5.0), (2.0, 5.0), (6.0, 5.0)]
    test = [(3.0, 7.0), (None, 5.0)]
    rows = [("train", "s", "k", None, a, b, 0) for a, b in train] + [("test", "s", "k", None, a, b, 1) for a, b in test]
    df = spark.createDataFrame(
        rows, "side string, store_id string, sku_id string, snapshot_date date, a double, b double, stockout_within_14d int"
    )
    out = training.standardize_features(df, cols).collect()
    mean, std = np.mean([r[0] for r in train]), np.std([r[0] for r in train])
    got_a = sorted((r.side, r.a) for r in out if r.a is not None)
    want_a = sorted([("train", (x - mean) / std) for x, _ in train] + [("test", (3.0 - mean) / std)])
    assert [g[0] for g in got_a] == [w[0] for w in want_a]
    assert [g[1] for g in got_a] == pytest.approx([w[1] for w in want_a])
    # A column that is constant on the training side scales to 0.
    assert {r.b for r in out} == {0.0}
