"""Model-fit inputs are laid out alike whatever the partitions they arrive in."""

from __future__ import annotations

from pyspark.sql import functions as F

from aislewise.operators import models


def test_layout_depends_on_rows_only(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    parts = [
        models.fit_layout(df.repartition(n), ["k", "id"], 5).select(F.spark_partition_id().alias("p"), "k", "id").collect()
        for n in (1, 9)
    ]
    assert parts[0] == parts[1]
    assert len({r.p for r in parts[0]}) == 5


def test_large_fits_get_more_tasks():
    assert [models.fit_partitions(n) for n in (0, 2_000_000, 2_000_001, 20_000_000)] == [8, 8, 9, 80]
