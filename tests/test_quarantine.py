"""Cleaned tables lose nothing but repeats and rows that are stored apart."""

from __future__ import annotations

from aislewise.operators import quality
from aislewise.plans import quarantine
from aislewise.sources.raw import RawTables
from aislewise.sources.schemas import RAW_SCHEMAS


def test_rows_are_loaded_set_aside_or_repeats(spark, odd_dir, scratch_dir):
    report = {r.table_name: r for r in quarantine.load_clean_tables(spark, odd_dir, scratch_dir).collect()}
    raw, clean = RawTables(spark, odd_dir), RawTables(spark, f"{scratch_dir}/clean")
    assert set(report) == {t for t, _ in quality.KEYED_TABLES}
    for table, r in report.items():
        distinct = raw[table].distinct()
        aside = spark.read.parquet(f"{scratch_dir}/set_aside/{table}.parquet")
        assert r.rows_read == raw[table].count() and r.repeats_dropped == r.rows_read - distinct.count()
        assert (r.rows_loaded, r.rows_set_aside) == (clean[table].count(), aside.count())
        both = clean[table].union(aside.select(clean[table].columns))
        assert both.exceptAll(distinct).isEmpty() and distinct.exceptAll(both).isEmpty()
    assert sum(r.rows_set_aside for r in report.values()) > 0
    # Loading the cleaned tables again finds no repeated keys and no missing values.
    again = f"{scratch_dir}/again"
    quarantine.load_clean_tables(spark, f"{scratch_dir}/clean", again)
    assert all("unique" not in r.broken_rules and "not_null" not in r.broken_rules for r in quarantine.rows_set_aside(spark, again).collect())


def test_rows_are_shuffled_once_by_key(spark, capsys):
    rows = {t: spark.createDataFrame([], schema) for t, schema in RAW_SCHEMAS.items()}
    quality.with_broken_rules(rows.__getitem__, "sales_transactions").explain()
    by_key = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(transaction_id" in line]
    assert by_key and all("REPARTITION_BY_COL" in line for line in by_key)
