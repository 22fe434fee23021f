"""Where stock went and what to order next.

Counts, sales and deliveries meet as one row per store, item and day, and running totals along each series say how much moved
between two days. Orders and stockouts meet the same way. So no count, order or stockout is joined with all lines around it.

Tables come as landed: rows equal in every column are repeated deliveries and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["store_id", "sku_id"]
#: Days until a delivery where the supplier's own lead time is unknown.
USUAL_LEAD_DAYS = 7
#: Days of recent sales that stand for demand.
DEMAND_DAYS = 30


def daily_stock(snapshots: DataFrame, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """``sold``, ``received`` and ``counted`` units per store, item and ``day``.

    ``counted`` is the stock by the day's last count, null on days without one. Counts that lack the units on hand or in the
    backroom are left out.
    """
    stock = (F.col("units_on_hand") + F.col("units_in_backroom")).alias("units")
    counts = snapshots.select(
        *SERIES, F.col("snapshot_date").alias("day"), F.struct("snapshot_time", "snapshot_id", stock).alias("count")
    ).where("count.units is not null")
    sold = sales.distinct().select(*SERIES, F.col("sale_date").alias("day"), F.col("units_sold").alias("sold"))
    received = orders.distinct().select(*SERIES, F.col("receive_date").alias("day"), F.col("units_received").alias("received"))
    moved = sold.unionByName(received.where("day is not null"), allowMissingColumns=True)
    return moved.unionByName(counts, allowMissingColumns=True).groupBy(*SERIES, "day").agg(
        F.coalesce(F.sum("sold"), F.lit(0)).alias("sold"),
        F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
        F.max("count")["units"].alias("counted"),
    )


def inventory_reconciliation(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Each count against the one before it: what sales and deliveries explain, and the rest in units and at cost.

    ``daily`` is that of ``daily_stock``. What moved on the day of a count is taken to follow it.
    """
    days = Window.partitionBy(*SERIES).orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    counts = daily.select(
        *SERIES, "day", "counted", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("sold", "received"))
    ).where("counted is not null")
    since = lambda c: F.col(c) - F.lag(c).over(days)
    changes = counts.select(
        *SERIES,
        F.lag("day").over(days).alias("from_date"),
        F.col("day").alias("to_date"),
        F.lag("counted").over(days).alias("stock_before"),
        since("received").alias("units_received"),
        since("sold").alias("units_sold"),
        F.col("counted").alias("stock_after"),
    ).where("from_date is not null")
    expected = F.col("stock_before") + F.col("units_received") - F.col("units_sold")
    rest = changes.withColumn("unexplained_units", F.col("stock_after") - expected)
    costs = products.select("sku_id", "unit_cost")
    return rest.join(costs, "sku_id", "left").select(
        *rest.columns, (F.col("unexplained_units") * F.col("unit_cost")).alias("unexplained_cost")
    )


def stock_position(daily: DataFrame) -> DataFrame:
    """Current stock of each store and item with a count: its last count and what moved from that day on."""
    last = F.max(F.when(F.col("counted").isNotNull(), F.col("day"))).over(Window.partitionBy(*SERIES))
    since = daily.withColumn("count_date", last).where("day >= count_date").groupBy(*SERIES, "count_date")
    totals = since.agg(
        F.max("counted").alias("units_counted"), F.sum("received").alias("units_received"), F.sum("sold").alias("units_sold")
    )
    return totals.withColumn("stock_now", F.expr("units_counted + units_received - units_sold"))


def lead_days(average: str = "lead_time_days_avg") -> Column:
    """A supplier's average lead time in whole days, rounded down."""
    return F.coalesce(F.col(average).cast("int"), F.lit(USUAL_LEAD_DAYS))


def reorder_proposals(daily: DataFrame, sales: DataFrame, orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """What each store should order: items whose stock and open orders don't last until a delivery.

    An item is due at its reorder point or at the demand of its lead time, whichever is greater. The order, in whole packs, lifts it
    above that and its safety stock. ``meets_minimum`` tells whether a store's orders from a supplier reach the least that it accepts.
    """
    latest = sales.agg(F.max("sale_date")).first()[0]
    recent = daily.where(F.col("day").between(F.date_sub(F.lit(latest), DEMAND_DAYS - 1), F.lit(latest)))
    demand = recent.groupBy(*SERIES).agg(F.sum("sold").alias("units_sold_30d"))
    opened = orders.where("receive_date is null").distinct().groupBy(*SERIES).agg(F.sum("units_ordered").alias("open_units"))
    items = products.select("sku_id", "supplier_id", "reorder_point", "safety_stock", "pack_size")
    terms = suppliers.select("supplier_id", "lead_time_days_avg", "min_order_qty")
    known = (
        stock_position(daily)
        .join(demand, SERIES, "left")
        .join(opened, SERIES, "left")
        .join(items.join(terms, "supplier_id", "left"), "sku_id")
        .select(
            *SERIES,
            "supplier_id",
            (F.greatest("stock_now", F.lit(0)) + F.coalesce("open_units", F.lit(0))).alias("units_available"),
            F.coalesce("units_sold_30d", F.lit(0)).alias("units_sold_30d"),
            lead_days().alias("lead_time_days"),
            "reorder_point",
            F.coalesce("safety_stock", F.lit(0)).alias("safety_stock"),
            F.greatest("pack_size", F.lit(1)).alias("pack_size"),
            "min_order_qty",
        )
    )
    # All in units times days of demand, which keeps the threshold whole.
    threshold = F.greatest(DEMAND_DAYS * F.col("reorder_point"), F.col("units_sold_30d") * F.col("lead_time_days"))
    missing = known.withColumn("missing", threshold - DEMAND_DAYS * F.col("units_available")).where("missing >= 0")
    packs = F.floor((F.col("missing") + DEMAND_DAYS * F.col("safety_stock")) / (DEMAND_DAYS * F.col("pack_size"))) + 1
    due = missing.withColumn("order_units", packs * F.col("pack_size"))
    together = F.sum("order_units").over(Window.partitionBy("store_id", "supplier_id"))
    return due.select(
        *SERIES,
        "supplier_id",
        "units_available",
        "units_sold_30d",
        "lead_time_days",
        "order_units",
        (together >= F.col("min_order_qty")).alias("meets_minimum"),
    )


def stockout_supply_trace(stockouts: DataFrame, orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each stockout with the state of supply on the day before: orders on their way, overdue ones, and the last delivery's shortfall.

    An order changes that state on up to four days: when it is placed, when its lead time has passed, when it has come, and when it
    stops being overdue. A stockout sums up the changes of all days before it.
    """
    leads = products.join(suppliers, "supplier_id", "left").select("sku_id", "lead_time_days_avg")
    due = F.date_add("order_date", F.greatest(lead_days(), F.lit(0)))
    placed = orders.distinct().join(leads, "sku_id", "left").withColumn("due", due)
    came = F.when(F.col("receive_date").isNotNull(), F.greatest("receive_date", "order_date"))
    # What came on one day is one delivery, as far as its orders were placed by then.
    delivery = Window.partitionBy(*SERIES, "receive_date").orderBy(F.unix_date("came")).rangeBetween(Window.unboundedPreceding, 0)
    short = F.sum(F.col("units_ordered") - F.col("units_received")).over(delivery)
    known = placed.withColumn("came", came).withColumn("short", short).withColumn("units", F.coalesce("units_ordered", F.lit(0)))

    def change(day: Column, orders: int = 0, overdue: int = 0, placed: bool = False, came: bool = False) -> Column:
        last = F.struct("receive_date", "came", "short")
        return F.struct(
            F.unix_date(day).alias("day"),
            F.lit(orders).alias("orders"),
            (orders * F.col("units")).alias("units"),
            F.lit(overdue).alias("overdue"),
            F.when(F.lit(placed), F.col("order_date")).alias("placed"),
            F.when(F.lit(came), last).alias("delivery"),
        )

    changes = F.array(
        change(F.col("order_date"), orders=1, placed=True),
        change(F.col("due"), overdue=1),
        change(F.col("came"), orders=-1, came=True),
        change(F.when(F.col("came").isNotNull(), F.greatest("came", "due")), overdue=-1),
    )
    supply = known.select(*SERIES, F.explode(changes).alias("c")).select(*SERIES, "c.*").where("day is not null")
    shown = F.struct("stockout_id", "stockout_date", "root_cause")
    episodes = stockouts.select(*SERIES, F.unix_date("stockout_date").alias("day"), shown.alias("episode"))
    before = Window.partitionBy(*SERIES).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c)
    traced = supply.unionByName(episodes, allowMissingColumns=True).select(
        *SERIES,
        "episode",
        F.max("placed").over(before).alias("last_order_date"),
        *map(total, ("orders", "units", "overdue")),
        F.max("delivery").over(before)["short"].alias("last_shortfall_units"),
    )
    return traced.where("episode is not null").select(
        "episode.stockout_id",
        *SERIES,
        "episode.stockout_date",
        "episode.root_cause",
        "last_order_date",
        F.col("orders").alias("outstanding_orders"),
        F.col("units").alias("outstanding_units"),
        F.col("overdue").alias("overdue_orders"),
        "last_shortfall_units",
    )


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

_COUNTS = """counts AS (
  SELECT store_id, sku_id, snapshot_date AS day, units_on_hand + units_in_backroom AS units FROM inventory_snapshots
  WHERE units_on_hand + units_in_backroom IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, snapshot_date ORDER BY snapshot_time DESC, snapshot_id DESC) = 1
), sold AS (SELECT DISTINCT * FROM sales_transactions
), ordered AS (SELECT DISTINCT * FROM replenishment_logs)"""

INVENTORY_RECONCILIATION_SQL = f"""WITH {_COUNTS}, pairs AS (
  SELECT store_id, sku_id, lag(day) OVER w AS from_date, day AS to_date, lag(units) OVER w AS stock_before, units AS stock_after
  FROM counts WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY day)
), s AS (
  SELECT p.store_id, p.sku_id, p.to_date, sum(units_sold) AS n FROM pairs p
  JOIN sold x ON x.store_id = p.store_id AND x.sku_id = p.sku_id AND x.sale_date >= from_date AND x.sale_date < to_date GROUP BY ALL
), r AS (
  SELECT p.store_id, p.sku_id, p.to_date, sum(units_received) AS n FROM pairs p
  JOIN ordered x ON x.store_id = p.store_id AND x.sku_id = p.sku_id AND x.receive_date >= from_date AND x.receive_date < to_date
  GROUP BY ALL
), changes AS (
  SELECT p.store_id, p.sku_id, from_date, p.to_date, stock_before, CAST(coalesce(r.n, 0) AS BIGINT) AS units_received,
         CAST(coalesce(s.n, 0) AS BIGINT) AS units_sold, stock_after
  FROM pairs p LEFT JOIN s USING (store_id, sku_id, to_date) LEFT JOIN r USING (store_id, sku_id, to_date)
  WHERE from_date IS NOT NULL
)
SELECT c.*, stock_after - stock_before - units_received + units_sold AS unexplained_units,
       (stock_after - stock_before - units_received + units_sold) * unit_cost AS unexplained_cost
FROM changes c LEFT JOIN products USING (sku_id)"""

REORDER_PROPOSALS_SQL = f"""WITH {_COUNTS}, latest AS (
  SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY day DESC) = 1
), stock AS (
  SELECT l.store_id, l.sku_id,
    units
    + coalesce((SELECT sum(units_received) FROM ordered o WHERE o.store_id = l.store_id AND o.sku_id = l.sku_id AND receive_date >= day), 0)
    - coalesce((SELECT sum(units_sold) FROM sold s WHERE s.store_id = l.store_id AND s.sku_id = l.sku_id AND sale_date >= day), 0) AS now,
    coalesce((SELECT sum(units_ordered) FROM ordered o
              WHERE o.store_id = l.store_id AND o.sku_id = l.sku_id AND receive_date IS NULL), 0) AS opened,
    coalesce((SELECT sum(units_sold) FROM sold s WHERE s.store_id = l.store_id AND s.sku_id = l.sku_id
              AND sale_date > (SELECT max(sale_date) FROM sales_transactions) - 30), 0) AS month
  FROM latest l
), terms AS (
  SELECT store_id, sku_id, p.supplier_id, greatest(now, 0) + opened AS available, month,
         CAST(coalesce(trunc(lead_time_days_avg), 7) AS INTEGER) AS lead, reorder_point, coalesce(safety_stock, 0) AS safety,
         greatest(pack_size, 1) AS pack, min_order_qty
  FROM stock JOIN products p USING (sku_id) LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
), due AS (
  SELECT *, (greatest(30 * reorder_point, month * lead) + 30 * safety - 30 * available) // (30 * pack) * pack + pack AS units
  FROM terms WHERE 30 * available <= greatest(30 * reorder_point, month * lead)
)
SELECT store_id, sku_id, supplier_id, CAST(available AS BIGINT) AS units_available, CAST(month AS BIGINT) AS units_sold_30d,
       lead AS lead_time_days, CAST(units AS BIGINT) AS order_units,
       sum(units) OVER (PARTITION BY store_id, supplier_id) >= min_order_qty AS meets_minimum
FROM due"""

STOCKOUT_SUPPLY_TRACE_SQL = """WITH episodes AS (SELECT *, row_number() OVER () AS n FROM stockout_events
), ordered AS (
  SELECT DISTINCT o.*, CAST(coalesce(trunc(lead_time_days_avg), 7) AS INTEGER) AS lead
  FROM replenishment_logs o LEFT JOIN products p ON p.sku_id = o.sku_id LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
), pairs AS (
  SELECT e.n, e.stockout_date, o.*, coalesce(receive_date < stockout_date, false) AS came,
         max(CASE WHEN receive_date < stockout_date THEN receive_date END) OVER (PARTITION BY e.n) AS last_delivery
  FROM episodes e JOIN ordered o ON o.store_id = e.store_id AND o.sku_id = e.sku_id AND order_date < stockout_date
), traced AS (
  SELECT n, max(order_date) AS last_order_date, count(*) FILTER (WHERE NOT came) AS orders,
         sum(units_ordered) FILTER (WHERE NOT came) AS units,
         count(*) FILTER (WHERE NOT came AND stockout_date - order_date > lead) AS overdue,
         sum(units_ordered - units_received) FILTER (WHERE receive_date = last_delivery) AS short
  FROM pairs GROUP BY n
)
SELECT stockout_id, store_id, sku_id, stockout_date, root_cause, last_order_date, coalesce(orders, 0) AS outstanding_orders,
       CAST(coalesce(units, 0) AS BIGINT) AS outstanding_units, coalesce(overdue, 0) AS overdue_orders,
       CAST(short AS BIGINT) AS last_shortfall_units
FROM episodes LEFT JOIN traced USING (n)"""
