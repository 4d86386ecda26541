"""Helpers for streaming Arrow data through Python tasks in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnmart.llm.arrays import lengths_to_offsets, find_runs, mix_hash64, to_list_array

# Text is processed in chunks of about this size to bound a task's temporary arrays. Rows are never split.
CHUNK_BYTES = 3 << 20
# Approximate number of partial sums to buffer before bucketing them.
_MAX_BUFFERED_SUMS = 500_000


def chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield the start and length of consecutive row ranges that each hold about ``CHUNK_BYTES`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    yield from zip(*find_runs(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES))
    # Python workers are reused across tasks, so Arrow would otherwise hold its peak memory during later stages.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, length in chunk_bounds(batch[column]):
            yield batch.slice(start, length)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[object, Iterator[dict]], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(key, rows)`` for each group, streaming its rows as dicts sorted ascending by ``order_by``.

    Unlike ``applyInArrow``, this sorts the rows within a group, never loads a whole group into memory, and has almost
    no per-group overhead. Array columns are passed as NumPy arrays.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*map(_split_list_column, batch.columns))
        )
        for key, group in groupby(records, itemgetter(*keys)):
            yield from func(key, group)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def bucket_partial_sums(
    partial_sums: Iterable[pa.RecordBatch], bundles: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition rows of an id and its partial sums by id: one row per ``bundle``, with an array per column.

    A task emits partial sums for many documents, and arrays are far cheaper to shuffle than one row per document.
    """

    def pack_buckets(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        bucket_ids = (
            mix_hash64(combined[0].to_numpy().view(np.uint64)).view(np.int64) % bundles
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = find_runs(bucket_ids[order])
        arrays = (
            to_list_array(column, lengths) for column in combined.take(order).columns
        )
        return pa.record_batch(
            [bucket_ids[order[starts]], *arrays], ["bundle", *combined.column_names]
        )

    buffer, buffered_rows = [], 0
    for batch in partial_sums:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _MAX_BUFFERED_SUMS:
            yield pack_buckets(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pack_buckets(buffer)


def merge_partial_sums(bucketed_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``bucket_partial_sums`` into one row of totals per id."""
    key, *sum_columns = column_names = bucketed_df.columns[1:]

    def sum_bucket(bucket: pa.Table) -> pa.Table:
        flattened = pa.table(
            {name: pc.list_flatten(bucket[name]) for name in column_names}
        )
        totals = flattened.group_by(key, use_threads=False).aggregate(
            [(name, "sum") for name in sum_columns]
        )
        return totals.rename_columns(column_names)

    schema = ", ".join(
        f"{name} {bucketed_df.schema[name].dataType.elementType.simpleString()}"
        for name in column_names
    )
    return bucketed_df.groupBy("bundle").applyInArrow(sum_bucket, schema)


def _split_list_column(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    elements = np.asarray(column.values)
    return [elements[start:end] for start, end in pairwise(column.offsets.to_pylist())]
