"""Folder listing and stored-table helpers over the Hadoop FileSystem of a path.

Listing goes through Spark's Hadoop configuration, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def remove(spark: SparkSession, location: str) -> None:
    """Delete a folder that the caller itself wrote."""
    fs, path = _fs_and_path(spark, location)
    fs.delete(path, True)


def list_dirs(spark: SparkSession, location: str) -> list[str]:
    """Names of the sub-folders of ``location`` (empty when it does not exist)."""
    fs, path = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path) if s.isDirectory())


def is_complete(spark: SparkSession, location: str) -> bool:
    """True when a Spark write to ``location`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{location.rstrip('/')}/_SUCCESS")


def store_parquet(df: DataFrame, location: str) -> None:
    """Replace the data set at ``location`` with ``df``.

    Spark's commit protocol writes task output to a staging area and only
    moves it into place, followed by the ``_SUCCESS`` marker, when the job
    commits; readers that check the marker never take a half-written data
    set for a complete one.
    """
    df.write.mode("overwrite").parquet(location)


def read_complete_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a stored data set, refusing one whose write never committed."""
    if not is_complete(spark, location):
        raise FileNotFoundError(f"no committed data set at {location}")
    return spark.read.parquet(location)
