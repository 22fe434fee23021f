"""A Parquet table kept current by key, for streams that upsert changed rows.

Rows are spread over folders by a bucket expression of the key columns: a
calendar month for tables keyed by day, where new and late rows touch few
months, or a hash of the key for latest-state tables. An upsert rewrites only
the folders its rows touch, as new versions beside the old ones, and then
publishes a new list of current folders. A stop at any point leaves the last
published list, and with it the whole table, in place.
Replacing is idempotent: upserting the same rows twice leaves the same table,
which makes a replayed micro-batch harmless. A table has one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.storage import is_complete, list_dirs, remove

BUCKET = "bucket"
LIST_SCHEMA = "name string, folder string"
# Versions of a folder that stay: the current one and the one that running readers may still use.
KEPT_VERSIONS = 2
# Folders that this process wrote, oldest first, by table and bucket. Only these are ever removed.
_written: dict[tuple[str, str], list[str]] = defaultdict(list)


def hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def month_bucket(date_col: str) -> Column:
    """``yyyyMM`` of a date column."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def _versions(spark: SparkSession, path: str) -> list[str]:
    return list_dirs(spark, f"{path}/lists")


def _current_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The current folder of each bucket, from the last list whose write committed."""
    for version in reversed(_versions(spark, path)):
        if is_complete(spark, f"{path}/lists/{version}"):
            rows = spark.read.schema(LIST_SCHEMA).parquet(f"{path}/lists/{version}").collect()
            return {r["name"]: r["folder"] for r in rows}
    return {}


def _read(spark: SparkSession, path: str, folders: Sequence[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/data/{f}" for f in folders))


def _publish(spark: SparkSession, path: str, version: str, folders: dict[str, str]) -> None:
    spark.createDataFrame(sorted(folders.items()), LIST_SCHEMA).coalesce(1).write.parquet(f"{path}/lists/{version}")


def _remove_old(spark: SparkSession, table: str, name: str, folder: str) -> None:
    """Note that this process wrote ``folder`` and remove what it wrote there before, but for the last versions."""
    own = _written[table, name]
    own.append(folder)
    while len(own) > KEPT_VERSIONS:
        remove(spark, own.pop(0))


def read_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """The current rows (without the bucket column); empty when nothing was written yet."""
    return _read(spark, path, list(_current_folders(spark, path).values()), schema_ddl)


def upsert(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    replace_keys: Sequence[str],
    bucket: Column,
) -> None:
    """Replace stored rows matching ``rows`` on ``replace_keys`` with ``rows``; null keys match null keys.

    ``bucket`` must be computable from the ``replace_keys`` columns alone.
    Only the touched buckets are read and written anew.
    """
    names = F.concat(F.lit(f"{BUCKET}="), F.coalesce(bucket.cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
    touched = [r[0] for r in rows.select(names).distinct().collect()]
    if not touched:
        return
    folders = _current_folders(spark, path)
    current = _read(spark, path, [folders[n] for n in touched if n in folders], rows.schema)
    replaced = rows.select(*(F.col(k).alias(f"new_{k}") for k in replace_keys)).distinct()
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in replace_keys))
    merged = current.join(replaced, same, "left_anti").unionByName(rows).withColumn(BUCKET, bucket)
    last = max((int(v.split("-")[0]) for v in _versions(spark, path)), default=0)
    version = f"{last + 1:012d}-{uuid4().hex[:12]}"
    merged.write.partitionBy(BUCKET).parquet(f"{path}/data/{version}")
    _publish(spark, path, version, folders | {n: f"{version}/{n}" for n in touched})
    for name in touched:
        _remove_old(spark, path, name, f"{path}/data/{version}/{name}")
    _remove_old(spark, path, "lists", f"{path}/lists/{version}")
