"""How far the inputs of a model have moved between two periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.sqltext import with_ctes
from aislewise.operators.backtest import CUTOFF
from aislewise.operators.features import RISK_CTES
from aislewise.operators.training import CLASSIFIER_INPUTS, FLAG_INPUTS
from aislewise.sources.raw import ensure_checkpoint_dir

PERIODS = ("before", "after")
KINDS = ("category", *FLAG_INPUTS)


def input_drift(rows: DataFrame, cutoff: str = CUTOFF, inputs: Sequence[str] = CLASSIFIER_INPUTS, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Missing values and drift of each input, ``snapshot_date`` before ``cutoff`` against from then on.

    For numbers, drift is the largest distance between the two periods' cumulative distributions; for ``kinds``, half the sum of the
    differences between shares. Either way 0 means equal and 1 disjoint. It is null if a period has no value.

    Rows are counted by distinct value first. Those are spread over tasks by range, and each range adds the totals of those before it.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    none = F.lit(None)
    values = (
        F.struct(
            F.lit(c).alias("input_name"),
            (none if c in kinds else F.col(c)).cast("double").alias("number"),
            (F.col(c) if c in kinds else none).cast("string").alias("kind"),
        )
        for c in inputs
    )
    later = F.col("snapshot_date") >= F.lit(cutoff).cast("date")
    counted = (
        rows.select(later.alias("later"), F.explode(F.array(*values)).alias("v"))
        .groupBy("v.input_name", "v.number", "v.kind")
        .agg(F.count_if(~F.col("later")).alias("before"), F.count_if("later").alias("after"))
        .repartitionByRange("input_name", "number", "kind")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    known = F.col("number").isNotNull() | F.col("kind").isNotNull()
    totals = counted.groupBy("input_name").agg(
        *(F.sum(p).alias(f"rows_{p}") for p in PERIODS), *(F.sum(F.when(known, F.col(p))).alias(f"known_{p}") for p in PERIODS)
    )
    ranges = counted.where("number is not null").groupBy("input_name", "range").agg(*(F.sum(p).alias(p) for p in PERIODS))
    lower = Window.partitionBy("input_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("input_name", "range", *(F.coalesce(F.sum(p).over(lower), F.lit(0)).alias(f"lower_{p}") for p in PERIODS))
    up_to = Window.partitionBy("input_name", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = counted.where("number is not null").join(ranges, ["input_name", "range"])
    numbers = numbers.select("input_name", F.lit(False).alias("is_kind"), *((F.col(f"lower_{p}") + F.sum(p).over(up_to)).alias(p) for p in PERIODS))
    groups = counted.where("kind is not null").select("input_name", F.lit(True).alias("is_kind"), *PERIODS)
    share = lambda p: F.col(p) / F.nullif(F.col(f"known_{p}"), F.lit(0))
    apart = F.abs(share("before") - share("after"))
    moved = (
        numbers.unionByName(groups)
        .join(totals, "input_name")
        .groupBy("input_name")
        .agg(F.when(F.first("is_kind"), F.sum(apart) / 2).otherwise(F.max(apart)).alias("drift"))
    )
    missing = (
        (100 * (F.col(f"rows_{p}") - F.coalesce(f"known_{p}", F.lit(0))) / F.nullif(F.col(f"rows_{p}"), F.lit(0))).alias(f"null_pct_{p}")
        for p in PERIODS
    )
    names = spark.createDataFrame([(c,) for c in inputs], "input_name string")
    return names.join(totals, "input_name", "left").join(moved, "input_name", "left").select("input_name", *missing, "drift")


def _drift_sql(name: str) -> str:
    upto, step = ("PARTITION BY v", "sum(abs(b - a)) / 2") if name in KINDS else ("ORDER BY v", "max(abs(b - a))")
    missing = f"100.0 * count(*) FILTER (WHERE {name} IS NULL) / nullif(count(*), 0)"
    return f"""SELECT '{name}' AS input_name, (SELECT {missing} FROM stocked WHERE NOT later) AS null_pct_before,
       (SELECT {missing} FROM stocked WHERE later) AS null_pct_after, (
  SELECT {step} FROM (
    SELECT sum(b) OVER ({upto}) / nullif(sum(b) OVER (), 0) AS b, sum(a) OVER ({upto}) / nullif(sum(a) OVER (), 0) AS a FROM (
      SELECT {name} AS v, count(*) FILTER (WHERE NOT later) AS b, count(*) FILTER (WHERE later) AS a
      FROM stocked WHERE {name} IS NOT NULL GROUP BY v))) AS drift"""


_STOCKED = ("stocked", f"SELECT *, snapshot_date >= DATE '{CUTOFF}' AS later FROM feat_inventory_risk WHERE NOT is_stocked_out")
MODEL_INPUT_DRIFT_SQL = with_ctes([*RISK_CTES, _STOCKED], "\nUNION ALL\n".join(map(_drift_sql, CLASSIFIER_INPUTS)))
