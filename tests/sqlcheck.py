"""Compare a Spark result with the DuckDB statement that states it."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from aislewise.sources.schemas import RAW_TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row, digits):
    return tuple(_norm(v, digits) for v in row)


def assert_same_rows(df: DataFrame, root: str, sql: str, digits: int = 10) -> int:
    """Same columns, same multiset of rows (doubles compared to ``digits`` significant digits)."""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    actual = [tuple(r) for r in df.collect()]
    a = Counter(_key(r, digits) for r in actual)
    e = Counter(_key(r, digits) for r in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(actual)} rows, sql {len(expected)} rows\n"
            f" only in sql:   {missing}\n only in spark: {extra}"
        )
    return len(actual)
