"""Profiles of the facts and dimensions: the tables behind the exploratory charts.

Every profile reads each fact once: the measures of a table are stacked or
aggregated together, so adding a measure adds columns to one aggregate rather
than another scan. Aggregates are partial per partition before any shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.columns import count_true, pct
from aislewise.functions.sqltext import sql_round, with_ctes
from aislewise.functions.selection import exact_quantiles
from aislewise.functions.stats import DESCRIBE_DDL, describe_columns
from aislewise.operators.core import INVENTORY_CTES, REPLENISHMENT_CTES, SALES_CTES, STOCKOUT_CTES
from aislewise.sources.schemas import RAW_SCHEMAS

# The thirteen measures profiled, by fact table.
MEASURES: dict[str, tuple[str, ...]] = {
    "fact_sales": ("units_sold", "unit_price_actual", "revenue", "gross_margin"),
    "fact_stockouts": ("duration_days", "estimated_lost_units", "estimated_lost_revenue"),
    "fact_inventory": ("days_of_supply", "units_on_hand", "units_in_backroom"),
    "fact_replenishment": ("lead_time_actual", "lead_time_variance", "replenishment_cost"),
}

# Measures screened for interquartile-range outliers.
OUTLIER_MEASURES: tuple[tuple[str, str], ...] = (
    ("fact_sales", "units_sold"),
    ("fact_stockouts", "duration_days"),
    ("fact_replenishment", "lead_time_actual"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows_of(agg_row: DataFrame, structs: list[Column], alias: str = "r") -> DataFrame:
    return agg_row.select(F.explode(F.array(*structs)).alias(alias)).select(f"{alias}.*")


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent per column holding at least one null, one pass per table."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        structs = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).alias("null_count"),
                pct(F.col(c), F.col("_rows")).alias("null_pct"),
            )
            for c in cols
        ]
        frames.append(_rows_of(agg, structs))
    return _union(frames).filter(F.col("null_count") > 0)



def profile_describe(facts: dict[str, DataFrame], measures: dict[str, tuple[str, ...]] = MEASURES) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each measure (one small row each)."""
    rows = [(name, *stats) for name, cols in measures.items() for stats in describe_columns(facts[name], cols)]
    spark = next(iter(facts.values())).sparkSession
    return spark.createDataFrame(rows, f"table_name string, column_name string, {DESCRIBE_DDL}")


def profile_quantiles_approx(
    facts: dict[str, DataFrame], measures: dict[str, tuple[str, ...]] = MEASURES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles (rank error at most n / ``accuracy``) with exact counts.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per
    measure, so memory does not grow with the number of distinct values.
    """
    frames = []
    for name, cols in measures.items():
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            aggs += [
                F.count(v).alias(f"_{i}_count"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_{i}_q"),
            ]
        agg = facts[name].agg(*aggs)
        structs = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"_{i}_count").alias("count"),
                F.col(f"_{i}_q").getItem(0).alias("q25"),
                F.col(f"_{i}_q").getItem(1).alias("q50"),
                F.col(f"_{i}_q").getItem(2).alias("q75"),
            )
            for i, c in enumerate(cols)
        ]
        frames.append(_rows_of(agg, structs))
    return _union(frames)


def _stacked(df: DataFrame, table: str, cols: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, v) for every non-null measure value."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]
    return (
        df.select(F.explode(F.array(*structs)).alias("m"))
        .select(F.lit(table).alias("table_name"), "m.column_name", "m.v")
        .filter(F.col("v").isNotNull())
    )


def profile_histogram(
    facts: dict[str, DataFrame], measures: dict[str, tuple[str, ...]] = MEASURES, bins: int = 50
) -> DataFrame:
    """Equal-width bin counts over [min, max]; the maximum falls in the last bin.

    Per-measure bounds come from one small aggregate; the bin counts are a
    second aggregate whose map-side combine leaves at most ``bins`` rows per
    measure and partition to shuffle. Empty bins are listed with count 0.
    """
    frames = []
    for name, cols in measures.items():
        stacked = _stacked(facts[name], name, cols)
        bounds = stacked.groupBy("table_name", "column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
        lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")
        b = F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo)), F.lit(bins - 1))
        )
        counts = (
            # One row of bounds per measure.
            stacked.join(F.broadcast(bounds), ["table_name", "column_name"])
            .groupBy("table_name", "column_name", b.cast("int").alias("bin_index"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        grid = bounds.select(
            "table_name", "column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin_index")
        )
        width = (hi - lo) / F.lit(float(bins))
        frames.append(
            grid.join(counts, ["table_name", "column_name", "bin_index"], "left").select(
                "table_name",
                "column_name",
                "bin_index",
                (lo + F.col("bin_index") * width).alias("bin_start"),
                (lo + (F.col("bin_index") + 1) * width).alias("bin_end"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            )
        )
    return _union(frames)


#: Bandwidths from a value at which the Gaussian kernel underflows to 0.
KERNEL_REACH = 39.0


def profile_density(
    facts: dict[str, DataFrame], measures: dict[str, tuple[str, ...]] = MEASURES, points: int = 200
) -> DataFrame:
    """Gaussian kernel density of each measure on ``points`` grid points.

    Bandwidth is Scott's rule, sample std × n^(−1/5); the grid runs from
    min − 3h to max + 3h. Values are first counted per distinct value, so a
    measure with few distinct values (units, durations) costs a few thousand
    kernel evaluations however many rows it has. Each distinct value then
    contributes to the grid points near it, beyond which the kernel is 0 in
    double precision, and the per-point sums aggregate with a map-side
    combine. With more rows the kernel gets narrower and meets fewer points.
    """
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    frames = []
    keys = ["table_name", "column_name"]
    for name, cols in measures.items():
        stacked = _stacked(facts[name], name, cols)
        stats = (
            stacked.groupBy(*keys)
            .agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .filter((F.col("n") >= 2) & (F.col("s") > 0))
            .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        )
        values = stacked.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
        lo, hi, h = F.col("lo"), F.col("hi"), F.col("h")
        k = F.col("point_index")
        step = (hi - lo + F.lit(6.0) * h) / F.lit(float(points - 1))
        place = lambda at: ((at - lo + F.lit(3.0) * h) / step).cast("int")
        # The least value meets all points, so that none is missing from the curve.
        near = F.sequence(
            F.when(F.col("v") == lo, 0).otherwise(F.greatest(place(F.col("v") - KERNEL_REACH * h), F.lit(0))),
            F.when(F.col("v") == lo, points - 1).otherwise(F.least(place(F.col("v") + KERNEL_REACH * h) + 1, F.lit(points - 1))),
        )
        x = (lo - F.lit(3.0) * h) + k * ((hi + F.lit(3.0) * h) - (lo - F.lit(3.0) * h)) / F.lit(float(points - 1))
        u = (F.col("x") - F.col("v")) / h
        frames.append(
            # One row of statistics per measure.
            values.join(F.broadcast(stats), keys)
            .withColumn("point_index", F.explode(near))
            .withColumn("x", x)
            .groupBy(*keys, "point_index", "x", "n", "h")
            .agg(F.sum(F.col("c") * F.exp(F.lit(-0.5) * u * u)).alias("_d"))
            .select(
                *keys,
                "point_index",
                "x",
                (F.col("_d") * F.lit(norm) / (F.col("n") * F.col("h"))).alias("density"),
            )
        )
    return _union(frames)


def outliers_iqr(facts: dict[str, DataFrame], measures=OUTLIER_MEASURES, k: float = 1.5) -> DataFrame:
    """Values strictly outside ``k`` interquartile ranges beyond the exact quartiles."""
    frames = []
    for table, column in measures:
        df = facts[table]
        v = F.col(column).cast("double")
        q1, q3 = exact_quantiles(df, [column], (0.25, 0.75))[column]
        if q1 is None:
            lower = upper = None
            outside = F.lit(False)
        else:
            lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            outside = (v < F.lit(lower)) | (v > F.lit(upper))
        frames.append(
            df.agg(
                count_true(outside).alias("outlier_rows"),
                F.count(F.lit(1)).alias("total_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(q1).cast("double").alias("q1"),
                F.lit(q3).cast("double").alias("q3"),
                F.lit(lower).cast("double").alias("lower"),
                F.lit(upper).cast("double").alias("upper"),
                "outlier_rows",
                "total_rows",
                pct("outlier_rows", "total_rows").alias("outlier_pct"),
            )
        )
    return _union(frames)


def pearson_from_moments(n, sx, sy, sxx, syy, sxy, x_constant: Column, y_constant: Column) -> Column:
    """Pearson correlation from pair counts and sums; null under two pairs or a constant side."""
    cov = sxy - sx * sy / n
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    ok = (n >= 2) & ~x_constant & ~y_constant & (vx > 0) & (vy > 0)
    return F.when(ok, cov / F.sqrt(vx * vy))


def corr_leadtime_duration(fact_replenishment: DataFrame, fact_stockouts: DataFrame) -> DataFrame:
    """Correlation of lead-time deviation and stockout duration over all same-key pairs.

    The pairs are the per-(store, item) products of orders and episodes, so
    their sums follow from per-key counts and sums on each side; no pair is
    materialized and a hot key costs one row per side. Values are centred by
    their global means first to keep the sums well conditioned.
    """
    key = ["store_id", "sku_id"]
    x_mean = fact_replenishment.agg(F.avg("lead_time_variance")).first()[0] or 0.0
    y_mean = fact_stockouts.agg(F.avg("duration_days")).first()[0] or 0.0
    x = F.col("lead_time_variance") - F.lit(x_mean)
    y = F.col("duration_days").cast("double") - F.lit(y_mean)
    left = fact_replenishment.groupBy(*key).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(x).alias("a"),
        F.sum(x).alias("sx"),
        F.sum(x * x).alias("sxx"),
        F.min(x).alias("xmin"),
        F.max(x).alias("xmax"),
    )
    right = fact_stockouts.groupBy(*key).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count(y).alias("b"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.min(y).alias("ymin"),
        F.max(y).alias("ymax"),
    )
    j = left.join(right, key)
    both = (F.col("a") > 0) & (F.col("b") > 0)
    sums = j.agg(
        F.sum(F.col("orders") * F.col("episodes")).alias("pairs"),
        F.sum(F.col("a") * F.col("b")).alias("complete_pairs"),
        F.sum(F.when(both, F.col("sx") * F.col("b"))).alias("sx"),
        F.sum(F.when(both, F.col("sy") * F.col("a"))).alias("sy"),
        F.sum(F.when(both, F.col("sxx") * F.col("b"))).alias("sxx"),
        F.sum(F.when(both, F.col("syy") * F.col("a"))).alias("syy"),
        F.sum(F.when(both, F.col("sx") * F.col("sy"))).alias("sxy"),
        F.min(F.when(both, F.col("xmin"))).alias("xmin"),
        F.max(F.when(both, F.col("xmax"))).alias("xmax"),
        F.min(F.when(both, F.col("ymin"))).alias("ymin"),
        F.max(F.when(both, F.col("ymax"))).alias("ymax"),
    )
    n = F.col("complete_pairs").cast("double")
    corr = pearson_from_moments(
        n,
        F.col("sx"),
        F.col("sy"),
        F.col("sxx"),
        F.col("syy"),
        F.col("sxy"),
        F.col("xmin") == F.col("xmax"),
        F.col("ymin") == F.col("ymax"),
    )
    return sums.select(
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("complete_pairs"), F.lit(0)).cast("long").alias("complete_pairs"),
        corr.alias("corr"),
    )


def revenue_by_traffic_tier(fact_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Mean revenue per line by store traffic tier, highest first (unknown stores drop out)."""
    return (
        fact_sales.join(stores.select("store_id", "foot_traffic_tier"), "store_id", "inner")
        .groupBy("foot_traffic_tier")
        .agg(F.avg("revenue").alias("avg_revenue"), F.count(F.lit(1)).alias("lines"))
        .orderBy(F.col("avg_revenue").desc_nulls_last(), "foot_traffic_tier")
    )


def revenue_monthly(fact_sales: DataFrame) -> DataFrame:
    return (
        fact_sales.groupBy(F.trunc("sale_date", "month").alias("sale_month"))
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy("sale_month")
    )


def revenue_by_weekday(fact_sales: DataFrame) -> DataFrame:
    """Mean revenue per line by weekday name, Monday first."""
    order = ((F.dayofweek("sale_date") + 5) % 7 + 1).cast("int")
    return (
        fact_sales.groupBy(F.date_format("sale_date", "EEEE").alias("weekday"), order.alias("weekday_order"))
        .agg(F.avg("revenue").alias("avg_revenue"))
        .orderBy("weekday_order")
    )


def negative_margin_worst(fact_sales: DataFrame, products: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most negative-margin lines of known items, ties broken by id, store, item, date."""
    return (
        fact_sales.filter(F.col("gross_margin") < 0)
        .join(products.select("sku_id", "category", "unit_cost"), "sku_id", "inner")
        .orderBy("gross_margin", "transaction_id", "store_id", "sku_id", "sale_date")
        .limit(n)
        .select(
            "transaction_id",
            "store_id",
            "sku_id",
            "category",
            "unit_price_actual",
            "unit_cost",
            "units_sold",
            "gross_margin",
            "is_promoted",
        )
    )


def negative_margin_summary(fact_sales: DataFrame) -> DataFrame:
    neg = F.col("gross_margin") < 0
    return fact_sales.agg(
        count_true(neg).alias("negative_margin_txns"),
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(neg, F.col("gross_margin"))).alias("total_negative_margin_impact"),
    ).select(
        "negative_margin_txns",
        pct("negative_margin_txns", "_all", 3).alias("pct_of_all_txns"),
        "total_negative_margin_impact",
    )


def shortfall_flag_counts(fact_replenishment: DataFrame) -> DataFrame:
    return fact_replenishment.groupBy("had_shortfall").agg(F.count(F.lit(1)).alias("orders"))


def shortfall_preview(fact_replenishment: DataFrame, n: int = 10) -> DataFrame:
    return (
        fact_replenishment.orderBy("replenishment_id", "units_ordered", "units_received")
        .limit(n)
        .select("replenishment_id", "units_ordered", "units_received", "had_shortfall")
    )


def sample_rows(df: DataFrame, n: int = 200_000, seed: int = 0, margin: float = 6.0) -> DataFrame:
    """A uniform sample of exactly min(n, rows) rows without replacement.

    A hash of the seed, the row and the number of its copy gives every row its key, so the same seed and rows give the
    same sample however the files are split, and copies of a repeated row are drawn independently; the n smallest
    keys form the sample. A pre-filter keeps about ``n + margin·√n`` candidates so the final ordering
    sorts only those, never the whole table, and the threshold is widened in
    the rare case that too few pass.
    """
    total = df.count()
    if total <= n:
        return df
    # Only rows whose hash repeats are grouped to number their copies; the others stay where they are.
    hashed = df.withColumn("_h", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_h").count().where("count > 1").select("_h")
    copies = hashed.join(repeated, "_h", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    numbered = copies.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    rows = hashed.join(repeated, "_h", "left_anti").select(*df.columns, F.lit(1).alias("_copy")).union(numbered)
    keyed = rows.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(2**53)) / F.lit(float(2**53)))
    p = min(1.0, (n + margin * math.sqrt(n) + 100) / total)
    while True:
        candidates = keyed.filter(F.col("_u") < p)
        if p >= 1.0 or candidates.count() >= n:
            return candidates.orderBy("_u", *df.columns).limit(n).select(df.columns)
        p = min(1.0, p * 1.5)


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

ALL_FACT_CTES = SALES_CTES + STOCKOUT_CTES + INVENTORY_CTES + REPLENISHMENT_CTES


def _describe_select(table: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count({v}) AS BIGINT) AS count,
       avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min,
       quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, quantile_cont({v}, 0.75) AS q75,
       max({v}) AS max FROM {table}"""


PROFILE_DESCRIBE_SQL = with_ctes(
    ALL_FACT_CTES, "\nUNION ALL\n".join(_describe_select(t, c) for t, cols in MEASURES.items() for c in cols)
)


def _histogram_select(table: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(g.i AS INTEGER) AS bin_index,
       b.lo + g.i * (b.hi - b.lo) / 50.0 AS bin_start, b.lo + (g.i + 1) * (b.hi - b.lo) / 50.0 AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT min({v}) AS lo, max({v}) AS hi FROM {table} WHERE {column} IS NOT NULL) b
CROSS JOIN range(50) g(i)
LEFT JOIN (
  SELECT CASE WHEN b2.hi = b2.lo THEN 0 ELSE least(floor(50.0 * ({v} - b2.lo) / (b2.hi - b2.lo)), 49) END AS i,
         count(*) AS n
  FROM {table}, (SELECT min({v}) AS lo, max({v}) AS hi FROM {table}) b2
  WHERE {column} IS NOT NULL GROUP BY 1
) c ON c.i = g.i
WHERE b.lo IS NOT NULL"""


PROFILE_HISTOGRAM_SQL = with_ctes(
    ALL_FACT_CTES, "\nUNION ALL\n".join(_histogram_select(t, c) for t, cols in MEASURES.items() for c in cols)
)


def _density_select(table: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(g.k AS INTEGER) AS point_index, g.x,
       sum(exp(-0.5 * ((g.x - {v}) / g.h) * ((g.x - {v}) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM (
  SELECT k, lo - 3 * h + k * ((hi + 3 * h) - (lo - 3 * h)) / 199.0 AS x, h, n
  FROM (SELECT count({v}) AS n, stddev_samp({v}) * pow(count({v}), -0.2) AS h, min({v}) AS lo, max({v}) AS hi
        FROM {table}) s, range(200) r(k)
  WHERE n >= 2 AND h > 0
) g, {table}
WHERE {column} IS NOT NULL
GROUP BY g.k, g.x, g.h, g.n"""


PROFILE_DENSITY_SQL = with_ctes(
    ALL_FACT_CTES, "\nUNION ALL\n".join(_density_select(t, c) for t, cols in MEASURES.items() for c in cols)
)


def _outlier_select(table: str, column: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper, outlier_rows, total_rows,
       {sql_round("100.0 * outlier_rows / total_rows", 2)} AS outlier_pct
FROM (
  SELECT q1, q3,
         CAST((SELECT count(*) FROM {table} WHERE {v} < q1 - 1.5 * (q3 - q1) OR {v} > q3 + 1.5 * (q3 - q1)) AS BIGINT)
           AS outlier_rows,
         CAST((SELECT count(*) FROM {table}) AS BIGINT) AS total_rows
  FROM (SELECT quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.75) AS q3 FROM {table}) q
) o"""


OUTLIERS_IQR_SQL = with_ctes(
    ALL_FACT_CTES, "\nUNION ALL\n".join(_outlier_select(t, c) for t, c in OUTLIER_MEASURES)
)

CORR_LEADTIME_DURATION_SQL = with_ctes(
    REPLENISHMENT_CTES + STOCKOUT_CTES,
    """SELECT CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE r.lead_time_variance IS NOT NULL AND s.duration_days IS NOT NULL) AS BIGINT)
         AS complete_pairs,
       CASE WHEN stddev_samp(CASE WHEN s.duration_days IS NOT NULL THEN r.lead_time_variance END) > 0
             AND stddev_samp(CASE WHEN r.lead_time_variance IS NOT NULL THEN s.duration_days END) > 0
            THEN corr(r.lead_time_variance, s.duration_days) END AS corr
FROM fact_replenishment r JOIN fact_stockouts s ON r.store_id = s.store_id AND r.sku_id = s.sku_id""",
)

REVENUE_BY_TRAFFIC_TIER_SQL = with_ctes(
    SALES_CTES,
    """SELECT st.foot_traffic_tier, avg(f.revenue) AS avg_revenue, CAST(count(*) AS BIGINT) AS lines
FROM fact_sales f JOIN stores st ON f.store_id = st.store_id GROUP BY 1 ORDER BY 2 DESC""",
)

REVENUE_MONTHLY_SQL = with_ctes(
    SALES_CTES,
    """SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, sum(revenue) AS total_revenue
FROM fact_sales GROUP BY 1 ORDER BY 1""",
)

REVENUE_BY_WEEKDAY_SQL = with_ctes(
    SALES_CTES,
    """SELECT dayname(sale_date) AS weekday, CAST(isodow(sale_date) AS INTEGER) AS weekday_order,
       avg(revenue) AS avg_revenue
FROM fact_sales GROUP BY 1, 2 ORDER BY 2""",
)

NEGATIVE_MARGIN_WORST_SQL = with_ctes(
    SALES_CTES,
    """SELECT f.transaction_id, f.store_id, f.sku_id, p.category, f.unit_price_actual, p.unit_cost, f.units_sold,
       f.gross_margin, f.is_promoted
FROM fact_sales f JOIN products p ON f.sku_id = p.sku_id
WHERE f.gross_margin < 0
ORDER BY f.gross_margin, f.transaction_id, f.store_id, f.sku_id, f.sale_date
LIMIT 15""",
)

NEGATIVE_MARGIN_SUMMARY_SQL = with_ctes(
    SALES_CTES,
    f"""SELECT CAST(count(*) FILTER (WHERE gross_margin < 0) AS BIGINT) AS negative_margin_txns,
       {sql_round("100.0 * count(*) FILTER (WHERE gross_margin < 0) / count(*)", 3)} AS pct_of_all_txns,
       sum(CASE WHEN gross_margin < 0 THEN gross_margin END) AS total_negative_margin_impact
FROM fact_sales""",
)

SHORTFALL_FLAG_COUNTS_SQL = with_ctes(
    REPLENISHMENT_CTES,
    "SELECT had_shortfall, CAST(count(*) AS BIGINT) AS orders FROM fact_replenishment GROUP BY 1",
)

SHORTFALL_PREVIEW_SQL = with_ctes(
    REPLENISHMENT_CTES,
    """SELECT replenishment_id, units_ordered, units_received, had_shortfall FROM fact_replenishment
ORDER BY replenishment_id, units_ordered, units_received LIMIT 10""",
)

# Columns of the seven profiled tables, as their queries define them.
PROFILED_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_sales": (
        "transaction_id", "store_id", "sku_id", "sale_date", "units_sold", "unit_price_actual", "revenue",
        "gross_margin", "is_promoted", "promotion_id",
    ),
    "fact_stockouts": (
        "stockout_id", "store_id", "sku_id", "stockout_date", "restock_date", "duration_days",
        "estimated_lost_units", "estimated_lost_revenue", "root_cause", "is_ongoing",
    ),
    "fact_inventory": (
        "snapshot_id", "store_id", "sku_id", "snapshot_date", "units_on_hand", "units_in_backroom",
        "days_of_supply", "expiry_nearest_date", "below_reorder_point", "is_stocked_out", "is_phantom_inventory",
    ),
    "fact_replenishment": (
        "replenishment_id", "store_id", "sku_id", "replenishment_date", "trigger_type", "units_ordered",
        "units_received", "had_shortfall", "replenishment_cost", "lead_time_actual", "lead_time_variance",
    ),
    "dim_stores": tuple(f.name for f in RAW_SCHEMAS["stores"].fields),
    "dim_products": tuple(f.name for f in RAW_SCHEMAS["products"].fields),
    "dim_suppliers": tuple(f.name for f in RAW_SCHEMAS["suppliers"].fields),
}

_DIM_SOURCES = {"dim_stores": "stores", "dim_products": "products", "dim_suppliers": "suppliers"}


def _nulls_select(table: str, columns: tuple[str, ...]) -> str:
    source = _DIM_SOURCES.get(table, table)
    rows = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
        f" AS null_count, count(*) AS n FROM {source}"
        for c in columns
    )
    return rows


PROFILE_NULLS_SQL = with_ctes(
    ALL_FACT_CTES,
    f"""SELECT table_name, column_name, null_count, {sql_round("100.0 * null_count / n", 2)} AS null_pct
FROM (
{chr(10).join(["UNION ALL" + chr(10) + _nulls_select(t, c) if i else _nulls_select(t, c)
               for i, (t, c) in enumerate(PROFILED_COLUMNS.items())])}
) x WHERE null_count > 0""",
)
