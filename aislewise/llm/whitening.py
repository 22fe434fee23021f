"""Whiten embedding vectors: uncorrelated components of unit variance along the directions in which the vectors vary most.

Rows are centred and reduced to one triangular factor by blockwise QR: every task folds its rows, block by block, into a square
matrix as wide as a vector, and these are folded into each other in rounds. Its singular vectors (see ``singular``) are the
covariance's eigenvectors. The covariance itself, whose formation would halve the accuracy, is never computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.singular import leading_directions
from aislewise.sources.raw import new_work_dir

#: Entries become whole numbers, so that sums are exact and don't depend on the order of rows.
SCALE, OFFSET = 1024, 100_000
BLOCK_ROWS = 4096
#: Triangular factors that are folded into one at a time.
FOLD = 64
#: Greater entries don't fit a long once scaled; they count as not finite.
LIMIT = 2.0**42


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, width) + OFFSET


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of ``rows``, padded with zero rows if they are few."""
    factor = np.linalg.qr(rows, "r")
    return np.vstack([factor, np.zeros((rows.shape[1] - len(factor), rows.shape[1]))])


def _folded(width: int, blocks):
    """Fold all blocks of a task's batches into one triangular factor."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((width, width))
        for batch in batches:
            rows = blocks(batch)
            for at in range(0, len(rows), BLOCK_ROWS):
                factor = _triangle(np.vstack([factor, rows[at : at + BLOCK_ROWS]]))
        yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], ["factor"])

    return of_batches


def _read_factors(factors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(factors.to_pylist()), np.float64).reshape(-1, width)


def common_factor(vectors: DataFrame, column: str, sums: np.ndarray, n: int) -> np.ndarray:
    """The triangular factor of all centred rows: its Gram matrix is ``n`` times their covariance."""
    width = len(sums)
    factors = vectors.select(column).mapInArrow(_folded(width, lambda b: _whole(b.column(0), width) - sums / n), "factor binary")
    parts = vectors.rdd.getNumPartitions()
    while parts > FOLD:
        parts = -(-parts // FOLD)
        factors = factors.repartition(parts).mapInArrow(_folded(width, lambda b: _read_factors(b.column(0), width)), "factor binary")
    # At most FOLD square matrices.
    return _triangle(np.vstack([np.frombuffer(r.factor, np.float64).reshape(width, width) for r in factors.collect()]))


def whitened(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 8) -> DataFrame:
    """One row for each usable row of ``vectors`` and component, numbered from 1 by falling variance.

    Columns: ``key``; ``component``; ``n``, the usable rows; ``deviation``, ``n`` squared times the row's squared distance from the
    mean of the scaled vectors (exact; null where it doesn't fit a long); ``whitened``; ``explained``, the component's share of
    all variance; and ``identity_error``, by how much the whitened vectors' covariance differs from the identity at most.

    Rows whose vector is null, or has null, non-finite or huge entries, are left out, as are vectors of another width than the
    most common one (the greatest of equally common ones). Components without variance can't be whitened and are missing. Repeated
    rows count each time.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    usable = vectors.select(F.col(key), F.col(column).cast("array<double>").alias("vector"))
    usable = usable.where(F.forall("vector", lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False))) & (F.size("vector") > 0))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    out = f"component int, n long, deviation long, whitened double, explained double, identity_error double"
    if widths is None:
        return spark.createDataFrame([], vectors.select(key).schema).select(key, *(F.lit(None).cast(t).alias(c) for c, t in map(str.split, out.split(", "))))
    width, n = widths
    usable = usable.where(F.size("vector") == width)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _whole(batch.column(0), width).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["place", "total"])

    totals = usable.select("vector").mapInArrow(summed, "place long, total long").groupBy("place").sum("total").collect()
    sums = np.array([total for _, total in sorted(map(tuple, totals))])
    values, directions = leading_directions(common_factor(usable, "vector", sums, n), components)
    found = directions.shape[1]
    projection = directions / np.sqrt(values[:found] / n)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _whole(batch.column(1), width)
            apart = n * rows - sums
            fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((apart**2).sum(1), mask=~fits)
            scores = pa.FixedSizeListArray.from_arrays(pa.array(((rows - sums / n) @ projection).ravel()), found) if found else None
            scores = pa.array([[]] * len(rows), pa.list_(pa.float64())) if scores is None else scores.cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, scores], [key, "deviation", "scores"])

    kind = dict(usable.dtypes)[key]
    usable.mapInArrow(projected, f"`{key}` {kind}, deviation long, scores array<double>").write.parquet(work)
    rows = spark.read.parquet(work)
    pairs = [(i, j) for i in range(found) for j in range(i + 1)]
    measured = [F.abs(F.covar_pop(F.col("scores")[i], F.col("scores")[j]) - float(i == j)) for i, j in pairs]
    error = max(rows.agg(*measured).first()) if pairs else None
    share = F.array(*(F.lit(float(v)) for v in values[:found] / values.sum())) if found else F.array().cast("array<double>")
    return rows.select(key, "deviation", F.posexplode("scores").alias("place", "whitened")).select(
        key,
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share[F.col("place")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
