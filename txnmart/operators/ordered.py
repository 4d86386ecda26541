"""Running aggregates and row numbers over groups of any size.

A regular window sends an entire group to one task. This module range-partitions the rows into evenly sized buckets
instead. Each bucket is processed independently and combined with the totals of the group's preceding buckets.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from txnmart.operators.skew import null_safe_join
from txnmart.scratch import materialize

_BUCKET_COLUMN = "_slice"


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null if there are no non-null values."""
    return RunningAggregate(value, F.max, greatest)


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same key in ascending ``order``.

    ``keys`` and ``order`` together should be unique, because tied rows all land in the same bucket.
    """
    # Every job resamples the range boundaries, so materialize the buckets before reading them twice.
    bucketed = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _BUCKET_COLUMN, spark_partition_id()
        )
    )
    return _aggregate_buckets(bucketed, keys, order, aggregates)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``columns``; null for each key's first row."""
    return aggregate_preceding_rows(
        rows, keys, order, previous=running_max(struct(*order, *columns))
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], output_column: str = "row_no"
) -> DataFrame:
    """Number all rows from 1 in ascending ``order``."""
    return aggregate_preceding_rows(
        rows, [], order, **{output_column: running_sum(lit(1))}
    ).withColumn(output_column, col(output_column) + 1)


def index_by_hash(rows: DataFrame, id_column: str, output_column: str) -> DataFrame:
    """Index the rows from 0 to n - 1, in an arbitrary order determined only by their unique ``id_column``.

    Hashing produces even buckets without sampling, so this is cheaper than ``with_global_row_number``.
    """
    bucketed = rows.withColumn(_BUCKET_COLUMN, shiftright(xxhash64(id_column), 48))
    return _aggregate_buckets(
        bucketed, [], [id_column], {output_column: running_sum(lit(1))}
    )


def _aggregate_buckets(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(_BUCKET_COLUMN, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = {f"_carried_{name}": agg for name, agg in aggregates.items()}

    # Only a bucket's first key can continue from a preceding bucket, so at most one row per bucket is broadcast.
    prefix_totals = (
        bucketed.groupBy(*keys, _BUCKET_COLUMN)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in prefix_aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg.aggregate(col(name)).over(preceding_buckets)
                for name, agg in prefix_aggregates.items()
            }
        )
        .dropna(how="all", subset=list(prefix_aggregates))
    )
    results = {
        name: agg.combine(
            col(prefix_column), agg.aggregate(agg.value).over(preceding_rows)
        )
        for name, (prefix_column, agg) in zip(aggregates, prefix_aggregates.items())
    }
    return (
        null_safe_join(bucketed, broadcast(prefix_totals), [*keys, _BUCKET_COLUMN])
        .withColumns(results)
        .drop(_BUCKET_COLUMN, *prefix_aggregates)
    )


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no`` using a regular window. Intended for reports whose groups are already aggregated or limited."""
    return rows.withColumn(
        "row_no", row_number().over(Window.partitionBy(*within).orderBy(*order))
    )


def top_n_per_group(
    rows: DataFrame,
    order: Sequence[Column | str],
    limit: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``row_no``. Each task emits only its local top rows."""
    if not within:
        return with_row_number(rows.orderBy(*order).limit(limit), order)
    return with_row_number(rows, order, within).filter(col("row_no") <= limit)
