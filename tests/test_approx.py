"""Approximate and sampling queries against brute force: stated rank error, sketch error, sample size and membership."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aislewise.operators.profiling import MEASURES
from aislewise.plans import analysis, star
from aislewise.plans.retail import Retail


def test_approx_quartiles_within_rank_error(spark, sf001):
    accuracy = 10_000
    got = analysis.profile_quantiles_approx(spark, sf001).collect()
    facts = analysis._facts(Retail(spark, sf001))
    assert {(r.table_name, r.column_name) for r in got} == {(t, c) for t, cols in MEASURES.items() for c in cols}
    for r in got:
        vals = np.array(
            [x[0] for x in facts[r.table_name].select(F.col(r.column_name).cast("double")).collect() if x[0] is not None]
        )
        n = len(vals)
        assert r["count"] == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            below, at_most = int((vals < q).sum()), int((vals <= q).sum())
            target = p * n
            # The value's rank interval [below, at_most] must come within n / accuracy of the target rank.
            assert below - n / accuracy - 1 <= target <= at_most + n / accuracy + 1


def test_distinct_items_estimate_is_close(spark, sf001):
    got = {
        (r.region, r.category, r.sale_month): (r.distinct_skus_estimate, r.lines)
        for r in star.distinct_skus_approx(spark, sf001).collect()
    }
    r = Retail(spark, sf001)
    exact = (
        r.fact_sales.join(r.dim_stores.select("store_id", "region"), "store_id", "left")
        .join(r.dim_products.select("sku_id", "category"), "sku_id", "left")
        .groupBy("region", "category", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(F.countDistinct("sku_id").alias("d"), F.count(F.lit(1)).alias("lines"))
        .collect()
    )
    assert len(got) == len(exact)
    for e in exact:
        est, lines = got[(e.region, e.category, e.sale_month)]
        assert lines == e.lines
        assert est == e.d if e.d <= 100 else abs(est - e.d) <= 0.05 * e.d


def test_sample_is_sized_seeded_and_drawn_from_the_table(spark, sf001):
    facts = analysis._facts(Retail(spark, sf001))["fact_sales"]
    population = Counter(tuple(r) for r in facts.collect())
    first = [tuple(r) for r in analysis.sample_rows(spark, sf001, n=1000, seed=3).collect()]
    again = [tuple(r) for r in analysis.sample_rows(spark, sf001, n=1000, seed=3).collect()]
    other = [tuple(r) for r in analysis.sample_rows(spark, sf001, n=1000, seed=4).collect()]
    assert len(first) == 1000
    assert not Counter(first) - population
    assert Counter(first) == Counter(again)
    assert Counter(first) != Counter(other)


def test_sample_larger_than_table_returns_every_row(spark, odd_dir):
    facts = analysis._facts(Retail(spark, odd_dir))["fact_sales"]
    rows = facts.count()
    assert analysis.sample_rows(spark, odd_dir, n=rows + 10).count() == rows
