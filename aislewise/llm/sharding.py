"""Shuffle a corpus too large for memory in two passes and write it as shards.

The first pass scatters whole records over buckets that fit in memory, by a seeded hash; the second shuffles each
bucket (Fisher-Yates) and writes it. Buckets follow one another in the shards, so shards are equally long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislewise.sources.raw import new_work_dir

LEAST_BUCKETS = 64


def write_shards(
    documents: DataFrame, shards: int, location: str | None = None, bucket_bytes: int = 32 << 20, seed: int = 29
) -> DataFrame:
    """Write ``documents`` in random order as ``shards`` folders of Parquet files, and read them back.

    Every row gets ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in the shard, gapless from 0); own columns of these
    names are replaced. Shards differ by one row at most. The order depends only on the rows and the seed. An
    empty table has no shards. ``location`` defaults to a new folder under the shared one.
    """
    documents = documents.drop("shard", "slot")
    location = location or new_work_dir(documents.sparkSession, "shards")
    rows, size = documents.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    buckets = max(LEAST_BUCKETS, (size or 0) // bucket_bytes + 1)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *documents.columns), F.lit(buckets)).alias("bucket")
    counts = documents.select(bucket).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    # One number for each bucket_bytes of text.
    starts = {b: n for b, n in counts.collect()}
    first = np.concatenate([[0], np.cumsum([starts.get(b, 0) for b in range(buckets)])])

    def shuffled(key: tuple[pa.Scalar], records: pa.Table) -> pa.Table:
        b = key[0].as_py()
        # Rows arrive in any order; a fixed one makes the shuffle repeatable.
        order = np.argsort(records.column("tie").to_numpy(), kind="stable")
        order = order[np.random.default_rng([seed, b]).permutation(len(order))]
        place = first[b] + np.arange(len(order))
        shard = place * shards // rows
        slot = place + (-rows * shard // shards)
        return pa.table([records.column("document").take(pa.array(order)), pa.array(shard, pa.int32()), pa.array(slot)], ["document", "shard", "slot"])

    schema = T.StructType([T.StructField("document", documents.schema), T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    (
        documents.select(bucket, F.struct("*").alias("document"), F.xxhash64(F.lit(seed + 1), *documents.columns).alias("tie"))
        .groupBy("bucket")
        .applyInArrow(shuffled, schema)
        .select("document.*", "shard", "slot")
        .write.partitionBy("shard")
        .parquet(location)
    )
    written = T.StructType([*documents.schema, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return documents.sparkSession.read.schema(written).parquet(location)
