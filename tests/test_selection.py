"""Exact quantiles by selection equal numpy's linear-interpolation quantiles, whichever path finds them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aislewise.functions.selection import exact_quantiles

PROBS = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)


def _table(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        hot = 42.0 if i % 3 == 0 else None  # a third of the rows share one value
        a = hot if hot is not None else rng.choice([rng.gauss(0, 1000), rng.uniform(-5, 5), float(rng.randint(0, 9))])
        b = None if i % 7 == 0 else float("nan") if i % 11 == 0 else rng.expovariate(0.01)
        rows.append((a, b, None, 3.5))
    return rows, spark.createDataFrame(rows, "a double, b double, empty double, flat double")


@pytest.mark.parametrize("bins", [512, 16])
def test_matches_numpy(spark, bins):
    rows, df = _table(spark)
    got = exact_quantiles(df, ["a", "b", "empty", "flat"], PROBS, bins=bins)
    for i, name in enumerate(["a", "b", "flat"]):
        vals = np.array([r[[0, 1, 3][i]] for r in rows if r[[0, 1, 3][i]] is not None], dtype=float)
        vals = vals[~np.isnan(vals)]
        assert got[name] == pytest.approx(list(np.quantile(vals, PROBS)), rel=1e-12, abs=1e-12)
    assert got["empty"] == [None] * len(PROBS)


def test_single_row(spark):
    df = spark.createDataFrame([(7.0,)], "x double")
    assert exact_quantiles(df, ["x"], (0.25, 0.5), bins=2) == {"x": [7.0, 7.0]}


def test_misleading_brackets_still_give_exact_values(spark):
    # A coarse summary brackets ranks loosely or wrongly; the search must recover.
    rows, df = _table(spark)
    got = exact_quantiles(df, ["a"], PROBS, bins=16, accuracy=1)
    vals = np.array([r[0] for r in rows], dtype=float)
    assert got["a"] == pytest.approx(list(np.quantile(vals, PROBS)), rel=1e-12, abs=1e-12)
