"""The bounded sales stream on made-up lines: what is late, what is kept, what is forgotten."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aislewise.sources.schemas import RAW_SCHEMAS
from aislewise.streaming.bounded_sales import BoundedSalesStream

UTC = dt.timezone.utc


def line(n: int, sold: str, arrived: str, units: int = 1) -> tuple:
    day, at = dt.date.fromisoformat(sold), dt.datetime.fromisoformat(arrived).replace(tzinfo=UTC)
    return (f"t{n}", "s", f"i{n % 2}", day, units, 2.0, 2.0 * units, False, None, at)


def test_late_lines_go_apart_and_old_days_are_forgotten(spark, scratch_dir, sf0001):
    schema = RAW_SCHEMAS["sales_transactions"]
    files = [
        [line(0, "2025-01-01", "2025-01-01 10:00:00"), line(2, "2025-01-01", "2025-01-01 10:00:00", 4), line(1, "2025-02-01", "2025-01-02 00:00:00")],
        # The last moment that counts for January 1, and the first that doesn't.
        [line(4, "2025-01-01", "2025-02-15 23:59:59", 10), line(6, "2025-01-01", "2025-02-16 00:00:00", 100)],
        [line(n, "2025-06-01", "2025-06-01 12:00:00") for n in (8, 8, 9)],
        [line(11, "2025-06-02", "2025-06-03 12:00:00"), line(10, "2025-01-01", "2025-06-03 12:00:00", 1000)],
    ]
    stores, products = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("stores", "products"))
    stream = BoundedSalesStream(spark, f"{scratch_dir}/stream")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/landing/{i}")
        arriving = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/landing")
        queries = stream.start(arriving, stores, products)
        for q in queries:
            q.awaitTermination()
    days = {(r.sku_id, str(r.sale_date), r.in_time): r.daily_units_sold for r in stream.all_days(stores, products).collect()}
    assert days == {
        ("i0", "2025-01-01", True): 15,
        ("i0", "2025-01-01", False): 1100,
        ("i1", "2025-02-01", True): 1,
        ("i0", "2025-06-01", True): 2,
        ("i1", "2025-06-01", True): 1,
        ("i1", "2025-06-02", True): 1,
    }
    assert {r.transaction_id for r in stream.late_lines().collect()} == {"t6", "t10"}
    # Only days that lines in time can still reach have state.
    assert queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    assert stream.daily().where(F.col("sale_date") < "2025-06-01").count() == 2
