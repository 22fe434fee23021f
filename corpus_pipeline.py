"""From raw documents to shuffled training shards, one stored stage after another.

Rejects low-quality documents, keeps one of each group of near duplicates, drops documents that contain benchmark
items, mixes the sources to their target weights and writes the result in random order as shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.decontamination import with_test_items
from aislewise.llm.mixing import mixed_documents
from aislewise.llm.near_duplicates import without_near_duplicates
from aislewise.llm.quality_rules import judged
from aislewise.llm.sharding import write_shards
from aislewise.sources.raw import new_work_dir, raw_path

SHARDS = 8


def _where(docs: DataFrame, judge, condition: str) -> DataFrame:
    """Rows of ``docs`` whose text ``judge`` gives a row that meets ``condition``; other columns can't clash with its own."""
    names = {c: "text" if c == "text" else f"own {i}" for i, c in enumerate(docs.columns)}
    found = judge(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))).where(condition)
    return found.select(*(F.col(f"`{n}`").alias(c) for c, n in names.items()))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _where(docs, judged, "kept")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    items = spark.read.parquet(raw_path(root, "benchmark"))
    return _where(docs, lambda df: with_test_items(df, items), "size(test_items) = 0")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return write_shards(docs, SHARDS)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next one starts."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(raw_path(root, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
