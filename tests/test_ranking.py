"""Global positions equal a brute-force row_number, also with one hot key, nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from aislewise.functions.ranking import global_position


def _rows():
    rows = []
    # One key holds about a third of the rows, including exact repeats.
    for i in range(300):
        rows.append(("2025-01-01", 7, i % 5))
    for i in range(600):
        rows.append((f"2025-01-{1 + i % 28:02d}", i % 13, i))
    rows += [(None, 1, 1), (None, None, None), ("2025-01-03", None, 2)]
    return rows


def test_positions_match_brute_force(spark):
    df = spark.createDataFrame(_rows(), "d string, store int, v int")
    order = [F.col("d").asc_nulls_first(), F.col("store").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = global_position(df, order, out="pos", partitions=7)
    positions = [r.pos for r in got.select("pos").collect()]
    assert sorted(positions) == list(range(1, df.count() + 1))

    brute = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    # Rows with equal keys may swap places; compare each key's set of positions.
    def by_key(frame):
        return {
            (r.d, r.store, r.v): sorted(r.ps)
            for r in frame.groupBy("d", "store", "v").agg(F.collect_list("pos").alias("ps")).collect()
        }

    assert by_key(got) == by_key(brute)


def test_hot_key_is_spread_over_partitions(spark):
    df = spark.createDataFrame([("a", 1)] * 1000 + [("b", 2)] * 10, "k string, v int")
    got = global_position(df, [F.col("k")], out="pos", partitions=4)
    parts = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in parts) < 1000
    assert sorted(r.pos for r in got.collect()) == list(range(1, 1011))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert global_position(df, [F.col("k")], partitions=3).count() == 0
