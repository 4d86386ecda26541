"""Deterministic sampling for any table, independent of row order and partitioning."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from txnmart.operators.ordered import index_by_hash
from txnmart.scratch import materialize
from txnmart.session import get_shuffle_partitions

ROW_ID = "row_id"

# Duplicate rows are re-expanded in blocks of this size, so that a very large group is spread across many tasks.
COPIES_PER_BLOCK = 10_000

# Radix selection of the k-th smallest value resolves this many bits per pass, until few enough candidates are left to
# sort.
BITS_PER_PASS = 12
MAX_SORTED_CANDIDATES = 100_000


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add ``row_id`` if it is missing: a 64-bit content hash that also distinguishes exact duplicates.

    The result is materialized because sampling makes several passes over the ids.
    """
    if ROW_ID in rows.columns:
        return rows
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    copy_count = col("_copies")
    block_start = col("_start")
    small_groups = row_counts.filter(copy_count <= COPIES_PER_BLOCK).withColumn(
        "_start", lit(1).cast("long")
    )
    large_groups = (
        row_counts.filter(copy_count > COPIES_PER_BLOCK)
        .withColumn(
            "_start", explode(sequence(lit(1), copy_count, lit(COPIES_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "_start", *rows.columns)
    )
    copy_no = explode(
        sequence(block_start, least(block_start + (COPIES_PER_BLOCK - 1), copy_count))
    )
    # xxhash64 skips nulls, so include null flags to distinguish (null, x) from (x, null).
    hash_inputs = (part for name in rows.columns for part in (isnull(name), name))
    expanded = small_groups.unionByName(large_groups).withColumn("_copy_no", copy_no)
    return materialize(
        expanded.select(*rows.columns, xxhash64(*hash_inputs, "_copy_no").alias(ROW_ID))
    )


def exact_sample_condition(rows: DataFrame, random_bits: Column, rate: float) -> Column:
    """Build a predicate matching exactly ``floor(n * rate)`` of the n rows: those with the lowest ``random_bits``.

    The threshold is found from histograms of the leading bits, which avoids sorting or shuffling the full input.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"A rate must be between 0 and 1, not {rate}")
    candidates = rows.select(random_bits.alias("bits"))
    rank = None
    for shift in range(64 - BITS_PER_PASS, 0, -BITS_PER_PASS):
        prefix = shiftright("bits", shift)
        histogram = sorted(candidates.groupBy(prefix).count().collect())
        if rank is None:
            rank = int(sum(size for _, size in histogram) * Fraction(str(rate)))
        if rank == 0:
            return lit(False)
        for bucket, size in histogram:
            if rank <= size:
                break
            rank -= size
        candidates = candidates.filter(prefix == bucket)
        if size <= MAX_SORTED_CANDIDATES:
            break
    (threshold,) = candidates.orderBy("bits").limit(rank).agg(F.max("bits")).first()
    return random_bits <= threshold


def sample_from_pool(
    rows: DataFrame, pool: DataFrame, id_column: str, random_bits: Column
) -> DataFrame:
    """Join each row to one ``pool`` row, sampled uniformly with replacement using ``random_bits``.

    ``id_column`` must uniquely identify the pool's rows. An empty pool yields nulls.
    """
    indexed_pool = materialize(index_by_hash(pool, id_column, "_ticket"))
    indexed_rows = rows.withColumn(
        "_ticket", pmod(random_bits, lit(max(indexed_pool.count(), 1)))
    )
    return indexed_rows.join(indexed_pool, "_ticket", "left").drop("_ticket")
