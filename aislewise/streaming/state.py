"""Where streaming queries keep what they remember between batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore"
PROVIDER = f"{STATE_STORE}.providerClass"
ON_DISK = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor.
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks instead of their heaps.

    A state store that the session names itself is left as it is, and so is that of a query with earlier progress.
    """
    if spark.conf.get(PROVIDER, None) is not None:
        yield
        return
    before = {k: spark.conf.get(k, None) for k in ON_DISK}
    try:
        for k, v in ON_DISK.items():
            if before[k] is None:
                spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
