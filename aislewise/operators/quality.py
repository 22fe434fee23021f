"""Data-quality rules declared on the raw tables, as operators returning violations.

Eighteen rules: the key column of six tables must be unique and present (12),
and three foreign keys must be present and point at an existing parent (6).
Values compare exactly; case and spaces matter. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sqltext import with_ctes

KEYED_TABLES: tuple[tuple[str, str], ...] = (
    ("stores", "store_id"),
    ("products", "sku_id"),
    ("suppliers", "supplier_id"),
    ("stockout_events", "stockout_id"),
    ("replenishment_logs", "replenishment_id"),
    ("sales_transactions", "transaction_id"),
)

# (child table, child column, parent table, parent column)
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("stockout_events", "store_id", "stores", "store_id"),
    ("stockout_events", "sku_id", "products", "sku_id"),
)

NOT_NULL_RULES: tuple[tuple[str, str], ...] = KEYED_TABLES + tuple((c, col) for c, col, _, _ in RELATIONSHIPS)

Tables = Callable[[str], DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dq_unique(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Non-null key values held by more than one row."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "key_value",
            "occurrences",
        )
    )


def dq_not_null(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Null rows per required column, counted for all columns in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        ).alias("r")
    ).select(F.lit(table_name).alias("table_name"), "r.column_name", "r.null_rows")


def dq_relationships(
    child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Distinct non-null child values with no parent, with the child rows holding each."""
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("orphan_value"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("orphan_value")).filter(F.col("orphan_value").isNotNull())
    return values.join(parents, "orphan_value", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(column).alias("child_column"),
        "orphan_value",
        "orphan_rows",
    )


def all_unique_violations(tables: Tables) -> DataFrame:
    return _union([dq_unique(tables(t), t, c) for t, c in KEYED_TABLES])


def all_not_null_counts(tables: Tables) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_RULES:
        by_table.setdefault(t, []).append(c)
    return _union([dq_not_null(tables(t), t, cols) for t, cols in by_table.items()])


def all_orphans(tables: Tables) -> DataFrame:
    return _union([dq_relationships(tables(c), c, col, tables(p), pc) for c, col, p, pc in RELATIONSHIPS])


def quality_report(tables: Tables) -> DataFrame:
    """One row per rule: test, table, column, violations and a pass flag."""
    unique = all_unique_violations(tables).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("violations")
    )
    unique_rules = _union(
        [
            tables(t).sparkSession.range(1).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"))
            for t, c in KEYED_TABLES
        ]
    )
    unique_rows = unique_rules.join(unique, ["table_name", "column_name"], "left").select(
        F.lit("unique").alias("test"),
        "table_name",
        "column_name",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )
    not_null_rows = all_not_null_counts(tables).select(
        F.lit("not_null").alias("test"), "table_name", "column_name", F.col("null_rows").alias("violations")
    )
    orphan_counts = all_orphans(tables).groupBy("child_table", "child_column").agg(
        F.sum("orphan_rows").alias("violations")
    )
    rel_rules = _union(
        [
            tables(c).sparkSession.range(1).select(F.lit(c).alias("child_table"), F.lit(col).alias("child_column"))
            for c, col, _, _ in RELATIONSHIPS
        ]
    )
    rel_rows = rel_rules.join(orphan_counts, ["child_table", "child_column"], "left").select(
        F.lit("relationships").alias("test"),
        F.col("child_table").alias("table_name"),
        F.col("child_column").alias("column_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )
    return _union([unique_rows, not_null_rows, rel_rows]).withColumn("passed", F.col("violations") == 0)


def with_broken_rules(tables: Tables, table: str) -> DataFrame:
    """A table's distinct rows with ``broken_rules``: the rules that each breaks, as ``test:column`` in alphabetical order.

    All rows that share a key break its uniqueness. Parents count as they are in the raw tables, whatever rules they break.
    """
    key = dict(KEYED_TABLES)[table]
    # Equal rows share their key, so one shuffle by key serves to drop repeats, to count keys and to join the counts.
    rows = tables(table).repartition(key).distinct()
    columns = rows.columns
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("_repeated"))
    rows = rows.join(repeated, key, "left")
    broken = [F.when(F.col("_repeated"), F.lit(f"unique:{key}"))]
    broken += [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for t, c in NOT_NULL_RULES if t == table]
    for child, column, parent, parent_column in RELATIONSHIPS:
        if child == table:
            known = tables(parent).select(F.col(parent_column).alias(column), F.lit(True).alias(f"_known_{column}")).distinct()
            rows = rows.join(known, column, "left")
            orphan = F.col(column).isNotNull() & F.col(f"_known_{column}").isNull()
            broken.append(F.when(orphan, F.lit(f"relationships:{column}")))
    return rows.select(*columns, F.array_sort(F.array_compact(F.array(*broken))).alias("broken_rules"))


def broken_rules_by_key(set_aside: DataFrame, table: str, key: str) -> DataFrame:
    """Rows set aside per key, and every rule that one of them breaks."""
    rules = F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken_rules"))))
    return set_aside.groupBy(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).alias("rows_set_aside"), F.array_join(rules, ",").alias("broken_rules")
    )


# ---------------------------------------------------------------------------
# SQL checks (DuckDB over the raw tables).

DQ_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
    for t, c in KEYED_TABLES
)

DQ_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows
FROM {t}"""
    for t, c in NOT_NULL_RULES
)

DQ_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, {col} AS orphan_value, CAST(count(*) AS BIGINT) AS orphan_rows
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
GROUP BY {col}"""
    for c, col, p, pc in RELATIONSHIPS
)

RUN_QUALITY_TESTS_SQL = with_ctes(
    [
        ("dq_unique", DQ_UNIQUE_SQL),
        ("dq_not_null", DQ_NOT_NULL_SQL),
        ("dq_relationships", DQ_RELATIONSHIPS_SQL),
        (
            "rules",
            "\nUNION ALL\n".join(
                [f"SELECT 'unique' AS test, '{t}' AS table_name, '{c}' AS column_name" for t, c in KEYED_TABLES]
                + [f"SELECT 'relationships', '{c}', '{col}'" for c, col, _, _ in RELATIONSHIPS]
            ),
        ),
    ],
    """SELECT r.test, r.table_name, r.column_name,
       CAST(coalesce(CASE WHEN r.test = 'unique' THEN u.n ELSE o.n END, 0) AS BIGINT) AS violations,
       coalesce(CASE WHEN r.test = 'unique' THEN u.n ELSE o.n END, 0) = 0 AS passed
FROM rules r
LEFT JOIN (SELECT table_name, column_name, count(*) AS n FROM dq_unique GROUP BY 1, 2) u
  ON r.test = 'unique' AND r.table_name = u.table_name AND r.column_name = u.column_name
LEFT JOIN (SELECT child_table, child_column, sum(orphan_rows) AS n FROM dq_relationships GROUP BY 1, 2) o
  ON r.test = 'relationships' AND r.table_name = o.child_table AND r.column_name = o.child_column
UNION ALL
SELECT 'not_null', table_name, column_name, null_rows, null_rows = 0 FROM dq_not_null""",
)


def _broken_select(table: str, key: str) -> str:
    rules = [f"SELECT *, 'unique:{key}' AS rule FROM d WHERE {key} IN (SELECT {key} FROM d GROUP BY 1 HAVING count(*) > 1)"]
    rules += [f"SELECT *, 'not_null:{c}' FROM d WHERE {c} IS NULL" for t, c in NOT_NULL_RULES if t == table]
    rules += [
        f"SELECT *, 'relationships:{c}' FROM d WHERE {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
        for t, c, p, pc in RELATIONSHIPS
        if t == table
    ]
    return f"""SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, CAST(count(DISTINCT n) AS BIGINT) AS rows_set_aside,
       string_agg(DISTINCT rule, ',' ORDER BY rule) AS broken_rules
FROM (WITH d AS (SELECT *, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM {table})) {" UNION ALL ".join(rules)}) GROUP BY {key}"""


ROWS_SET_ASIDE_SQL = "\nUNION ALL\n".join(_broken_select(t, c) for t, c in KEYED_TABLES)
