"""Hand-computed cases at the edges of rules, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from aislewise.operators import models, profiling, training
from aislewise.operators.alerts import ALERT_COLUMNS
from aislewise.sources import alert_log, keyed_table


def test_stockout_label_covers_the_next_14_days(spark):
    day = dt.date(2025, 3, 1)
    inputs = ", ".join(f"CAST(1 AS INT) AS {c}" for c in training.CLASSIFIER_INPUTS)
    snapshots = spark.sql(f"SELECT 's' AS store_id, explode(array('k0', 'k1', 'k14', 'k15', 'none')) AS sku_id, DATE'2025-03-01' AS snapshot_date, false AS is_stocked_out, {inputs}")
    episodes = [("s", f"k{n}", day + dt.timedelta(n)) for n in (0, 1, 14, 15)]
    stockouts = spark.createDataFrame([*episodes, ("s", None, day)], "store_id string, sku_id string, stockout_date date")
    got = training.stockout_training_set(snapshots, stockouts).collect()
    assert {r.sku_id: r[training.LABEL] for r in got} == {"k0": 0, "k1": 1, "k14": 1, "k15": 0, "none": 0}


def test_demand_model_takes_forty_categories(spark):
    rows = spark.range(400).withColumn("n", F.col("id") % 40)
    values = {c: F.col("n").cast("double") for c in training.FORECAST_INPUTS}
    values |= {c: F.concat(F.lit("c"), F.col("n")) for c in models.FORECAST_CATEGORICALS}
    values |= {c: F.col("n") > 20 for c in models.FORECAST_FLAGS}
    train = rows.withColumns(values | {"daily_units_sold": F.col("n").cast("double")})
    fitted = models.fit_demand_gbt(train, rounds=2, depth=2)
    assert fitted.transform(train).count() == 400


def test_sample_does_not_depend_on_file_splits(spark):
    df = spark.range(5000).withColumn("v", F.col("id") % 11)
    one, other = (sorted(profiling.sample_rows(df.repartition(n), 100, seed=5).collect()) for n in (1, 13))
    assert one == other and len(one) == 100


def test_alert_log_keeps_outer_spaces_and_quotes(spark, scratch_dir):
    row = {c: None for c in ALERT_COLUMNS} | {"sku_id": "K1 ", "store_id": ' a "b" \\'}
    feed = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    run = alert_log.alert_log_write(feed, scratch_dir, "2026-01-01 06:00:00")
    (read,) = alert_log.read_run(spark, scratch_dir, run).collect()
    assert (read.sku_id, read.store_id) == (row["sku_id"], row["store_id"])


def test_keyed_table_grows_from_an_empty_first_write(spark, scratch_dir):
    path, schema = os.path.join(scratch_dir, "t"), "store_id string, sale_date date, units long"
    bucket, day = keyed_table.month_bucket("sale_date"), dt.date(2025, 1, 5)
    for rows in ([], [("s", day, 3)], [("s", day, 4)]):
        keyed_table.upsert(spark, path, spark.createDataFrame(rows, schema), ["store_id", "sale_date"], bucket)
        assert [tuple(r) for r in keyed_table.read_table(spark, path, schema).collect()] == rows


def test_copies_of_a_repeated_row_are_drawn_independently(spark):
    df = spark.range(50).selectExpr("id % 5 AS v", "'x' AS w")
    drawn = [Counter(r.v for r in profiling.sample_rows(df, 10, seed=s).collect()) for s in range(6)]
    assert all(sum(c.values()) == 10 and max(c.values()) < 10 for c in drawn)
    assert max(len(c) for c in drawn) >= 4 and len({tuple(sorted(c.items())) for c in drawn}) > 1
