"""Build a Spark session tuned for these jobs and run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; every job also runs with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single client or market can skew a join, and splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # File sizes underestimate table sizes severalfold, so broadcast all but the smallest only on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Use a shuffled hash join when every build-side partition fits, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One report compiles a few hundred classes, which overflows the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile longer methods, which aggregations with dozens of sums would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # These jobs have far more groups than the small first-level hash map can hold.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Every sorter and hash table zeroes a memory page on initialization, 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Likewise, every stage zeroes a block to broadcast its task binary.
    "spark.broadcast.blockSize": "512k",
    # AQE regenerates the full plan description at each step, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Checkpoints are serialized row by row, which is slow with the default serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Delete checkpoint files once the DataFrames that read them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Arbitrarily late data is accepted, so streaming state is never evicted; keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelflens")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This overlaps the short final stages of one action with the work of the others. Each action
    inherits the caller's job group and tags, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
