"""Training data: stockout labels, demand lags, the chronological split and encodings.

The stockout label asks whether an episode starts within the next 14 days.
Rather than a range join of snapshots against episodes (snapshots × episodes
per key), each episode is expanded to the 14 dates whose snapshots it labels;
after ``distinct`` that table is joined to the snapshots on an exact
(store, item, date) key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.columns import flag_to_int
from aislewise.functions.ranking import global_position
from aislewise.functions.sqltext import with_ctes
from aislewise.functions.windows import SERIES_KEY, series_window, trailing
from aislewise.operators.features import DAILY_CTES
from aislewise.sources.raw import ensure_checkpoint_dir

LABEL = "stockout_within_14d"

# The twelve stockout classifier inputs, as stored in the training set.
CLASSIFIER_INPUTS: tuple[str, ...] = (
    "units_on_hand",
    "units_in_backroom",
    "days_of_supply",
    "reorder_point",
    "safety_stock",
    "below_reorder_point",
    "insufficient_supply_for_leadtime",
    "low_reliability_supplier",
    "is_perishable",
    "category",
    "reliability_score",
    "lead_time_days_avg",
)
FLAG_INPUTS: tuple[str, ...] = (
    "below_reorder_point",
    "insufficient_supply_for_leadtime",
    "low_reliability_supplier",
    "is_perishable",
)
# The same inputs after encoding: the category becomes its code.
ENCODED_INPUTS: tuple[str, ...] = tuple("category_code" if c == "category" else c for c in CLASSIFIER_INPUTS)

FORECAST_CATEGORICALS: tuple[str, ...] = ("region", "foot_traffic_tier", "category")
FORECAST_FLAGS: tuple[str, ...] = ("is_weekend", "is_december", "is_holiday_season", "is_perishable")
FORECAST_LAGS: tuple[str, ...] = ("units_lag_1d", "units_lag_7d", "units_rolling_avg_7d", "units_rolling_avg_30d")
# The thirteen demand inputs.
FORECAST_INPUTS: tuple[str, ...] = (
    "month",
    "day_of_week",
    "is_weekend",
    "is_december",
    "is_holiday_season",
    "region",
    "foot_traffic_tier",
    "category",
    "is_perishable",
) + FORECAST_LAGS

STOCKOUT_ORDER_LEAD = ("snapshot_date", "store_id")
STOCKOUT_ORDER_REST = ("sku_id", "units_on_hand", "units_in_backroom", "days_of_supply")
FORECAST_ORDER_LEAD = ("sale_date", "store_id")
FORECAST_ORDER_REST = ("sku_id",)


def stockout_training_set(feat_inventory_risk: DataFrame, stockouts: DataFrame, horizon: int = 14) -> DataFrame:
    """In-stock snapshots with the 12 inputs and whether the item stocks out in (date, date + horizon]."""
    labelled_days = (
        stockouts.filter(F.col("sku_id").isNotNull())
        .select(
            "store_id",
            "sku_id",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda k: F.date_sub(F.col("stockout_date"), k))
            ).alias("snapshot_date"),
        )
        .distinct()
        .withColumn("_hit", F.lit(1))
        # Spark judges the size of this table by the episodes, of which it has many times the rows, and would send all of it around.
        .hint("merge")
    )
    snaps = feat_inventory_risk.filter(F.col("is_stocked_out") == F.lit(False))
    return snaps.join(labelled_days, ["store_id", "sku_id", "snapshot_date"], "left").select(
        "store_id",
        "sku_id",
        "snapshot_date",
        *CLASSIFIER_INPUTS,
        F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias(LABEL),
    )


def class_balance(training_set: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value and the positive percentage of all rows."""
    return (
        training_set.groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
        # The window spans the two label rows of the aggregate, not the training set.
        .withColumn("share_pct", F.col("rows") * F.lit(100.0) / F.sum("rows").over(Window.partitionBy(F.lit(0))))
    )


def forecast_training_set(feat_sales_daily: DataFrame) -> DataFrame:
    """Daily sales with 1- and 7-row lags and 7- and 30-row trailing means (rows, not days)."""
    order = [F.col("sale_date")]
    w = series_window(SERIES_KEY, order)
    units = F.col("daily_units_sold")
    with_lags = feat_sales_daily.select(
        "store_id",
        "sku_id",
        "sale_date",
        "daily_units_sold",
        "month",
        "day_of_week",
        "is_weekend",
        "is_december",
        "is_holiday_season",
        "region",
        "foot_traffic_tier",
        "category",
        "is_perishable",
        F.lag(units, 1).over(w).alias("units_lag_1d"),
        F.lag(units, 7).over(w).alias("units_lag_7d"),
        F.avg(units).over(trailing(SERIES_KEY, order, 7)).alias("units_rolling_avg_7d"),
        F.avg(units).over(trailing(SERIES_KEY, order, 30)).alias("units_rolling_avg_30d"),
    )
    return with_lags.filter(F.col("units_lag_7d").isNotNull() & F.col("units_rolling_avg_30d").isNotNull())


def chronological_split(
    df: DataFrame,
    lead: Sequence[str] = STOCKOUT_ORDER_LEAD,
    rest: Sequence[str] = STOCKOUT_ORDER_REST,
    fraction: float = 0.8,
    side_col: str = "side",
) -> DataFrame:
    """Label the first floor(fraction × n) rows in (lead, rest) order ``train``, the rest ``test``.

    The split is by row count, so one date may fall on both sides. ``lead``
    starts with the date. Row counts per date show on which date the cut falls;
    only that date's rows are sorted, by range, never in a global window.
    """
    date, *within = lead
    # One row per calendar day.
    days = sorted(map(tuple, df.groupBy(date).count().collect()), key=lambda d: (d[0] is not None, d[0]))
    left = math.floor(fraction * sum(n for _, n in days))
    for day, n in days:
        if left < n:
            break
        left -= n
    else:
        return df.withColumn(side_col, F.lit("train"))
    on_day = F.col(date).eqNullSafe(F.lit(day))
    earlier = F.lit(False) if day is None else F.col(date).isNull() | (F.col(date) < F.lit(day))
    whole_days = df.filter(~on_day).withColumn(side_col, F.when(earlier, "train").otherwise("test"))
    cut_day = global_position(df.filter(on_day), [F.col(c).asc_nulls_first() for c in (*within, *rest)], out="_pos")
    cut_day = cut_day.withColumn(side_col, F.when(F.col("_pos") <= left, "train").otherwise("test")).drop("_pos")
    return whole_days.unionByName(cut_day)


def split_summary(split: DataFrame, date_col: str, label: str = LABEL) -> DataFrame:
    return split.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_if(F.col(label) == 1).alias("positives"),
    )


#: A mapping of this many categories takes a few MB.
MOST_BROADCAST_CODES = 100_000


def category_codes(df: DataFrame, column: str = "category") -> DataFrame:
    """Zero-based codes of the distinct non-null values in code-point order (a catalog-sized table)."""
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return values.withColumn(
        f"{column}_code", (F.row_number().over(Window.orderBy(F.col(column).cast("binary"))) - 1).cast("int")
    )


def encode_features(df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Categories to codes (null or unseen −1) and flags to 0/1, keeping keys and the label.

    ``codes`` is the fitted mapping; by default it is fitted on ``df`` itself.
    Applying one mapping to later scoring data keeps codes stable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    codes = (codes if codes is not None else category_codes(df)).checkpoint()
    # A few categories hold all rows, so the rows stay where they are unless the mapping is too large to send around.
    enc = df.join(F.broadcast(codes) if codes.count() <= MOST_BROADCAST_CODES else codes, "category", "left")
    cols: list[Column] = [F.col("store_id"), F.col("sku_id"), F.col("snapshot_date")]
    for c in CLASSIFIER_INPUTS:
        if c == "category":
            cols.append(F.coalesce(F.col("category_code"), F.lit(-1)).cast("int").alias("category_code"))
        elif c in FLAG_INPUTS:
            cols.append(flag_to_int(c).alias(c))
        else:
            cols.append(F.col(c))
    if LABEL in df.columns:
        cols.append(F.col(LABEL))
    return enc.select(*cols)


def drop_null_inputs(df: DataFrame, inputs: Sequence[str] = ENCODED_INPUTS) -> DataFrame:
    return df.dropna(subset=list(inputs))


def standardization_stats(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population standard deviation of each column (two numbers per column)."""
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"m_{i}"] or 0.0, row[f"s_{i}"] or 0.0) for i, c in enumerate(columns)}


def standardized(c: str, mean: float, std: float) -> Column:
    """(x − mean) / std, or 0 when the training deviation is 0."""
    if std == 0:
        return F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c)
    return ((F.col(c).cast("double") - F.lit(mean)) / F.lit(std)).alias(c)


def standardize_features(split: DataFrame, columns: Sequence[str] = ENCODED_INPUTS) -> DataFrame:
    """Scale every row by the training side's mean and population deviation."""
    stats = standardization_stats(split.filter(F.col("side") == "train"), columns)
    return split.select(
        "side",
        "store_id",
        "sku_id",
        "snapshot_date",
        *[standardized(c, *stats[c]) for c in columns],
        LABEL,
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (2 × class rows) and ratio weights (positives n0/n1, negatives 1)."""
    counts = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    n, n0, n1 = F.col("n").cast("double"), F.col("n0"), F.col("n1")

    def w(c: Column, expr: Column) -> Column:
        return F.when(c > 0, expr)

    def row(scheme: str, label: int, rows: Column, weight: Column) -> Column:
        return F.struct(
            F.lit(scheme).alias("scheme"),
            F.lit(label).alias("label"),
            rows.alias("class_rows"),
            weight.alias("weight"),
        )

    rows = F.array(
        row("balanced", 0, n0, w(n0, n / (2.0 * n0))),
        row("balanced", 1, n1, w(n1, n / (2.0 * n1))),
        row("ratio", 0, n0, w(n0, F.lit(1.0))),
        row("ratio", 1, n1, w(n1, n0.cast("double") / n1)),
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def with_class_weight(train: DataFrame, scheme: str = "balanced", label: str = LABEL, out: str = "weight") -> DataFrame:
    """Attach the scheme's per-row weight; the two class counts are computed once, as scalars."""
    row = train.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).first()
    n0, n1 = row["n0"], row["n1"]
    n = n0 + n1
    if scheme == "balanced":
        w0 = n / (2.0 * n0) if n0 else 0.0
        w1 = n / (2.0 * n1) if n1 else 0.0
    elif scheme == "ratio":
        w0, w1 = 1.0, (n0 / n1 if n1 else 0.0)
    else:
        raise ValueError(f"unknown weighting scheme {scheme!r}")
    return train.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

FORECAST_TRAINING_SET_CTE = (
    "forecast_training_set",
    """SELECT * FROM (
  SELECT store_id, sku_id, sale_date, daily_units_sold, month, day_of_week, is_weekend, is_december,
         is_holiday_season, region, foot_traffic_tier, category, is_perishable,
         lag(daily_units_sold, 1) OVER w AS units_lag_1d,
         lag(daily_units_sold, 7) OVER w AS units_lag_7d,
         avg(daily_units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS units_rolling_avg_7d,
         avg(daily_units_sold) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS units_rolling_avg_30d
  FROM feat_sales_daily
  WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY sale_date)
) x WHERE units_lag_7d IS NOT NULL AND units_rolling_avg_30d IS NOT NULL""",
)

FORECAST_CTES = DAILY_CTES + [FORECAST_TRAINING_SET_CTE]

FORECAST_TRAINING_SET_SQL = with_ctes(FORECAST_CTES, "SELECT * FROM forecast_training_set")
FORECAST_FEATURES_SQL = with_ctes(
    FORECAST_CTES, f"SELECT store_id, sku_id, sale_date, daily_units_sold, {', '.join(FORECAST_LAGS)} FROM forecast_training_set"
)
