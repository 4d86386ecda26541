"""Shuffle and sort helpers that bound the rows held per task, regardless of input splits and session configuration."""

from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, spark_partition_id

from txnmart.session import get_shuffle_partitions

# When the row count is known, a shuffle gets at least one task per this many rows.
ROWS_PER_TASK = 500_000
# Largest partition that Spark sorts in full. For transactions, this takes about 300 MB.
MAX_SORTED_ROWS = 1_000_000
# Larger partitions are sorted in chunks of this in-memory size. Each chunk fills several Parquet row groups.
PIECE_BYTES = 64 << 20


def get_shuffle_partition_override(spark: SparkSession, num_rows: int) -> int | None:
    """Return the partition count needed to shuffle ``num_rows`` rows, or None if the session setting is sufficient."""
    num_partitions = ceil(num_rows / ROWS_PER_TASK)
    return num_partitions if num_partitions > get_shuffle_partitions(spark) else None


def range_partition_and_sort(
    df: DataFrame, sort_cols: Sequence[str], expected_rows: int = 0
) -> DataFrame:
    """Range-partition and sort by ``sort_cols``, scaling the number of partitions with ``expected_rows``."""
    num_partitions = get_shuffle_partition_override(df.sparkSession, expected_rows)
    partitioned_df = (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else df.repartitionByRange(*sort_cols)
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def sort_partitions_in_chunks(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort within partitions, or within chunks of each partition if any is too large. Rows are not repartitioned.

    Chunk-level ordering is sufficient for Parquet statistics. Rows are counted first because split size is a poor
    estimate of row count: a row group is never split, and duplicates compress to almost nothing. If the input is empty,
    such as when a reload has replaced every row in some files, the source is not scanned a second time.
    """
    partition_counts = (
        df.select(spark_partition_id().alias("partition")).groupBy("partition").count()
    )
    largest_partition = partition_counts.orderBy(desc("count")).first()
    if largest_partition is None:
        return df.limit(0)
    if largest_partition["count"] <= MAX_SORTED_ROWS:
        return df.sortWithinPartitions(*sort_cols)
    sort_keys = [(name, "ascending") for name in sort_cols]
    max_chunk_bytes = PIECE_BYTES

    def sort_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            chunk_bytes = first_batch.nbytes
            while (
                chunk_bytes < max_chunk_bytes
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
                chunk_bytes += batch.nbytes
            yield from pa.Table.from_batches(chunk).sort_by(sort_keys).to_batches(
                first_batch.num_rows
            )

    return df.mapInArrow(sort_chunks, df.schema)
