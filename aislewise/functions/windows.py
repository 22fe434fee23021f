"""Window helpers: trailing row frames, rolling z-scores and top-k per group.

Every window is partitioned by a series or group key, so Spark sorts each
partition independently; none of them runs as a single global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.columns import col_

SERIES_KEY = ("store_id", "sku_id")


def series_window(keys: Sequence[str], order: Sequence[Column | str]):
    return Window.partitionBy(*keys).orderBy(*[col_(o) for o in order])


def trailing(keys: Sequence[str], order: Sequence[Column | str], rows: int):
    """The ``rows`` rows before the current one, excluding it."""
    return series_window(keys, order).rowsBetween(-rows, -1)


def rolling_zscore(
    value: Column | str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    window: int = 30,
) -> tuple[Column, Column, Column]:
    """Mean, sample std and z-score of ``value`` against its trailing window.

    The current row is excluded from its own baseline. z is null when the
    deviation is 0 or null, or the value is null.
    """
    frame = trailing(keys, order, window)
    v = col_(value).cast("double")
    mean = F.avg(v).over(frame)
    std = F.stddev_samp(v).over(frame)
    z = F.when(std != 0, (v - mean) / std)
    return mean, std, z


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "_rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``.

    A filter on ``row_number`` lets Spark plan a per-partition group limit
    before the window sort, so only k rows per group survive the shuffle side.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k).drop(rank_col)
