"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, isnotnull, transform

from txnmart.llm.batches import CHUNK_BYTES
from txnmart.operators.joins import lookup_join
from txnmart.scratch import materialize
from txnmart.sources.tables import ExportFolder

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, and cap Arrow batches at ``CHUNK_BYTES`` unless the session sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)
    return ExportFolder(spark, folder).read_as_stored(name)


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately, as they are no longer needed."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return one ``(key, value)`` row per key, keeping the maximum value and dropping null keys.

    Only the keys are shuffled to detect duplicates, since values can be large and duplicates are rare.
    """
    df = df.filter(isnotnull(key)).select(key, value)
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize_and_free_shuffles(duplicate_keys)
    deduplicated = (
        lookup_join(df, duplicate_keys, [key], "left_semi")
        .groupBy(key)
        .agg(F.max(value).alias(value))
    )
    return lookup_join(df, duplicate_keys, [key], "left_anti").unionByName(deduplicated)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per ``doc_id``, using ``deduplicate_by_key``."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, which inside a lambda means once per array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``num_folds - 1``: the CRC-32 of the key string, modulo ``num_folds``."""
    return crc32(col(key).cast("string")) % num_folds
