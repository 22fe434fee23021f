"""Readers for the landed raw tables and the shared work folder.

A raw root holds one Parquet data set per table, named ``<table>.parquet``.
Reads are lazy and use the declared schemas, so Catalyst prunes columns and
pushes filters into each scan.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.schemas import RAW_SCHEMAS


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


class RawTables:
    """Lazy access to the raw tables of one root, by attribute or by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)


def raw_row_counts(spark: SparkSession, root: str, tables=tuple(RAW_SCHEMAS)) -> DataFrame:
    """Row count of every raw table, as one small table (each count is a distributed aggregate)."""
    frames = [
        read_raw(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, frames)


RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_SCHEMAS
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables, logs, models or streaming progress without an
    explicit location put them under this folder, never on a machine-local
    disk, so that a lost executor or a restarted driver still finds them.
    """
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location and sc.master.startswith("local"):
        # A single-machine session has no cluster to share with: a scratch folder serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
        location = sc.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output location "
            "or configure a shared checkpoint folder for the session"
        )
    return location.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/aislewise/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder (idempotent)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/aislewise/checkpoints")
