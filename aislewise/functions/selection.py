"""Exact quantiles by distributed selection.

An exact percentile aggregate keeps every distinct value of its group in one
task. Here each wanted rank is found by narrowing instead. One pass over the
table takes counts, extremes and an approximate quantile summary of bounded
size (``percentile_approx``) per column; the approximate values bracket each
wanted rank. A second pass counts, per rank, the values below its bracket and
the values inside it in equal-width bins; the driver picks the bin holding the
rank from those counts. A bin holding a single distinct value ends the
search; a wider one becomes the next bracket. If a bracket ever misses its rank
the search restarts over the column's whole range, so the result is exact
whatever the approximation did. Each pass is a distributed aggregation with
partial aggregation before its shuffle, and what reaches the driver is bounded
by the number of targets times ``bins``, never by the data.

Quantiles use linear interpolation between the two closest ranks, over
non-null, non-NaN values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(i).alias("cid"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]
    return (
        df.select(F.explode(F.array(*pairs)).alias("m"))
        .select("m.cid", "m.v")
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    bins: int = 512,
    accuracy: int = 1_000,
) -> dict[str, list[float | None]]:
    """``{column: [quantile per prob]}`` (``None`` for a column without values)."""
    return exact_quantiles_with(df, columns, probs, (), bins, accuracy)[0]


def exact_quantiles_with(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    extra: Sequence[Column],
    bins: int = 512,
    accuracy: int = 1_000,
) -> tuple[dict[str, list[float | None]], Row]:
    """Like ``exact_quantiles``, also returning the ``extra`` aggregates from the first pass."""
    spark = df.sparkSession
    slack = 3.0 / accuracy
    edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-slack, slack)})
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        clean = F.when(~F.isnan(v), v)
        aggs += [
            F.count(clean).alias(f"n{i}"),
            F.min(clean).alias(f"lo{i}"),
            F.max(clean).alias(f"hi{i}"),
            F.percentile_approx(clean, edges, accuracy).alias(f"q{i}"),
        ]
    head = df.agg(*aggs, *extra).first()
    stats = {i: (head[f"n{i}"], head[f"lo{i}"], head[f"hi{i}"]) for i in range(len(columns)) if head[f"n{i}"]}
    approx = {i: dict(zip(edges, head[f"q{i}"])) for i in stats}

    # One search per (column, rank), holding its current bracket [lo, hi].
    searches: dict[tuple[int, int], list[float]] = {}
    for cid, (n, lo, hi) in stats.items():
        for p in probs:
            h = (n - 1) * p
            bracket = [
                approx[cid][min(1.0, max(0.0, p - slack))],
                approx[cid][min(1.0, max(0.0, p + slack))],
            ]
            for rank in {math.floor(h), min(math.floor(h) + 1, n - 1)}:
                searches[(cid, rank)] = list(bracket)
    values = _long(df, columns)
    found: dict[tuple[int, int], float] = {}

    while len(found) < len(searches):
        pending = [k for k in searches if k not in found]
        ids = {k: i for i, k in enumerate(pending)}
        bounds = spark.createDataFrame(
            [(ids[k], k[0], float(searches[k][0]), float(searches[k][1])) for k in pending],
            "tid int, cid int, lo double, hi double",
        )
        v, lo, hi = F.col("v"), F.col("lo"), F.col("hi")
        inside = F.when(hi > lo, F.least(F.floor((v - lo) / (hi - lo) * F.lit(bins)), F.lit(bins - 1))).otherwise(
            F.lit(0)
        )
        # -1 counts the values below the bracket; values above it are dropped.
        bin_of = F.when(v < lo, F.lit(-1)).when(v <= hi, inside)
        # The bounds table has one row per open search: a size known before the join.
        counted = (
            values.join(F.broadcast(bounds), "cid")
            .withColumn("b", bin_of)
            .filter(F.col("b").isNotNull())
            .groupBy("tid", "b")
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
            .collect()
        )
        per_search: dict[int, list] = {}
        for r in counted:
            per_search.setdefault(r["tid"], []).append(r)
        for key in pending:
            cum, hit = 0, False
            for r in sorted(per_search.get(ids[key], []), key=lambda r: r["b"]):
                if r["b"] >= 0 and cum + r["c"] > key[1]:
                    hit = True
                    if r["bmin"] == r["bmax"]:
                        found[key] = r["bmin"]
                    else:
                        searches[key] = [r["bmin"], r["bmax"]]
                    break
                if r["b"] < 0 and r["c"] > key[1]:
                    break
                cum += r["c"]
            if not hit:
                _, gmin, gmax = stats[key[0]]
                searches[key] = [gmin, gmax]

    out: dict[str, list[float | None]] = {}
    for cid, name in enumerate(columns):
        if cid not in stats:
            out[name] = [None for _ in probs]
            continue
        n = stats[cid][0]
        qs = []
        for p in probs:
            h = (n - 1) * p
            lo_rank = math.floor(h)
            a, b = found[(cid, lo_rank)], found[(cid, min(lo_rank + 1, n - 1))]
            qs.append(a + (h - lo_rank) * (b - a))
        out[name] = qs
    return out, head
