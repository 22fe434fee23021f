"""Statistical aggregate expressions shared by the profiling and validation jobs.

They are ordinary aggregate columns, so several of them share one pass over
the data, and partial aggregation happens before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.columns import col_
from aislewise.functions.selection import exact_quantiles_with


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both values are present.

    Null when fewer than two complete pairs exist or either side is constant.
    Spark's own ``corr`` divides by zero on a constant side, so the ratio is
    formed with ``try_divide`` from the sample covariance and deviations.
    """
    xc, yc = col_(x).cast("double"), col_(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xm = F.when(both, xc)
    ym = F.when(both, yc)
    sx, sy = F.stddev_samp(xm), F.stddev_samp(ym)
    den = F.when((sx > 0) & (sy > 0), sx * sy)
    return F.try_divide(F.covar_samp(xm, ym), den)


def complete_pairs(x: Column | str, y: Column | str) -> Column:
    return F.count_if(col_(x).isNotNull() & col_(y).isNotNull())


DESCRIBE_DDL = (
    "count long, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """(column, count, mean, std, min, q25, q50, q75, max) per column, exact quartiles included.

    The plain aggregates ride along with the first pass of the quartile
    search, so describing a table costs the passes of the search alone.
    """
    extra = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        extra += [
            F.count(v).alias(f"_{i}_count"),
            F.avg(v).alias(f"_{i}_mean"),
            F.stddev_samp(v).alias(f"_{i}_std"),
            F.min(v).alias(f"_{i}_min"),
            F.max(v).alias(f"_{i}_max"),
        ]
    qs, head = exact_quantiles_with(df, columns, (0.25, 0.5, 0.75), extra)
    return [
        (
            c,
            head[f"_{i}_count"],
            head[f"_{i}_mean"],
            head[f"_{i}_std"],
            head[f"_{i}_min"],
            *qs[c],
            head[f"_{i}_max"],
        )
        for i, c in enumerate(columns)
    ]
