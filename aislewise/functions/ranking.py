"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and numbering inside key groups puts a hot group into one task. Instead the
rows are range-partitioned on the full sort order plus a unique input-order
tiebreak, so even a single repeated key is spread over many partitions. The
sorted layout is checkpointed to the shared folder, each partition's row
count (one small row per partition) gives its starting offset, and every row's
position is its offset plus its place inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.sources.raw import ensure_checkpoint_dir


def global_position(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (ties in input order).

    The checkpoint fixes the partition layout, so the offsets computed from
    one pass over it line up with the numbering of another, whatever adaptive
    execution does to upstream shuffles; it also survives lost executors.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [*order, F.col("_input_order")]
    laid_out = (
        df.withColumn("_input_order", F.monotonically_increasing_id())
        .repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .checkpoint(eager=True)
    )
    tagged = laid_out.withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_first", "_offset")
    )
    # One row per partition: a size bound known before the join.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_seq", "_first", "_offset", "_input_order")
    )
