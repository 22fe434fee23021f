"""Trained models on the smallest data: exact reload, ranked importances and probability scores."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from aislewise.operators import models, training
from aislewise.plans import stockout


def test_reloaded_models_score_exactly_as_before(spark, sf0001):
    rows = {r.model: r for r in stockout.model_roundtrip(spark, sf0001).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    for r in rows.values():
        assert r.rows > 0 and r.max_abs_diff == 0.0


def test_importances_are_a_ranked_distribution(spark, sf0001):
    rows = stockout.feature_importance(spark, sf0001).orderBy("rank").collect()
    assert len(rows) == 12
    assert [r["rank"] for r in rows] == list(range(1, 13))
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_scores_are_probabilities_of_in_stock_snapshots_from_the_cutoff(spark, sf0001):
    scored = stockout.score_stockout_risk(spark, sf0001)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("risk_score").alias("lo"),
        F.max("risk_score").alias("hi"),
        F.min("snapshot_date").alias("first"),
        F.count_if(F.col("units_on_hand") == 0).alias("stocked_out"),
    ).first()
    assert agg.n > 0
    assert 0.0 <= agg.lo <= agg.hi <= 1.0
    assert agg.first >= dt.date(2025, 8, 4)
    assert agg.stocked_out == 0


@pytest.mark.parametrize("fit", [models.fit_stockout_logistic, lambda rows: models.fit_stockout_forest(rows, trees=2, depth=2)])
def test_fitted_classifiers_score_in_a_session_that_observes_metrics(spark, fit):
    rows = spark.range(40).select(
        *[(F.col("id") % 7 + i).cast("double").alias(c) for i, c in enumerate(training.CLASSIFIER_INPUTS) if c not in (*training.FLAG_INPUTS, "category")],
        *[(F.col("id") % 2 == 0).alias(c) for c in training.FLAG_INPUTS],
        F.concat(F.lit("c"), F.col("id") % 3).alias("category"),
        (F.col("id") % 7 > 3).cast("int").alias(training.LABEL),
        F.lit(1.0).alias(models.WEIGHT),
    )
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 40}
    scores = [r.risk_score for r in models.score(fit(rows), rows, ["category"]).collect()]
    assert len(scores) == 40 and all(0 <= s <= 1 for s in scores)


def test_both_boosted_classifiers_are_fitted_at_the_same_time(spark, sf0001, monkeypatch):
    fit, both = models.fit_stockout_boosted, Barrier(2, timeout=120)

    def fit_with_the_other(train, **how):
        both.wait()
        return fit(train, **how)

    monkeypatch.setattr(models, "fit_stockout_boosted", fit_with_the_other)
    rows = [r.model for r in stockout.train_stockout_boosted(spark, sf0001, rounds=2).collect()]
    assert rows == ["logistic_regression", "random_forest", "gbt_ratio", "gbt_balanced"]
