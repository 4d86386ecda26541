"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Required for correct results: day boundaries are in UTC, and only microsecond timestamps get Parquet statistics.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Applied only if not already set on the cluster.
PREFERRED_SETTINGS = {
    # A single account can make up a third of a feed, so lower the skew thresholds and force skew join optimization.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Transactions compress to about 20 bytes per row, so even a small batch benefits from multiple tasks.
    "spark.sql.files.openCostInBytes": "2m",
    # The same row takes 300 bytes in a sort or aggregation, so Spark's default 128 MB split would need gigabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled keys and counts also expand severalfold on read, so keep post-shuffle partitions equally small.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Streaming state grows with key cardinality and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set at session startup. A load runs about forty small query plans, so planning overhead matters.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every sort and aggregation zeroes at least one memory page (up to 64 MB by default), regardless of row count.
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "txnmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. The master and resources come from ``settings`` or ``spark-submit``."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first error is raised, so no writes are in progress when the caller handles it.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
