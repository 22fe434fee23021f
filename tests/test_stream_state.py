"""Sales streams keep their state on disk, where it can outgrow the heap."""

from __future__ import annotations

import datetime as dt

import pytest

from aislewise.sources.schemas import RAW_SCHEMAS
from aislewise.streaming.bounded_sales import BoundedSalesStream
from aislewise.streaming.sales import SalesStreams
from aislewise.streaming.state import PROVIDER


@pytest.fixture()
def arrived(spark, scratch_dir):
    """A stream of two made-up sales lines of one day, with empty stores and products."""
    schema = RAW_SCHEMAS["sales_transactions"]
    day = dt.date(2025, 1, 1)
    rows = [(f"t{n}", "s", "i", day, n, 2.0, 2.0 * n, False, None, dt.datetime(2025, 1, 2)) for n in (1, 2)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/landing")
    lines = spark.readStream.schema(schema).parquet(f"{scratch_dir}/landing")
    return lines, *(spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ("stores", "products"))


def _state_is_on_disk(query) -> bool:
    query.awaitTermination()
    return any(m.startswith("rocksdb") for m in query.recentProgress[0]["stateOperators"][0]["customMetrics"])


def test_daily_sales_keep_their_state_on_disk(spark, scratch_dir, arrived):
    before = spark.conf.get(PROVIDER, None)
    stream = SalesStreams(spark, f"{scratch_dir}/daily", f"{scratch_dir}/progress")
    assert _state_is_on_disk(stream.start(*arrived))
    assert [r.daily_units_sold for r in stream.daily().collect()] == [3]
    assert spark.conf.get(PROVIDER, None) == before


def test_bounded_sales_keep_their_state_on_disk(spark, scratch_dir, arrived):
    daily, late = BoundedSalesStream(spark, f"{scratch_dir}/stream").start(*arrived)
    assert _state_is_on_disk(daily)
    late.awaitTermination()
