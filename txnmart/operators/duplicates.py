"""Duplicate detection by key, either across all rows or within a time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    unix_micros,
    xxhash64,
)

from txnmart.operators.joins import Lookup, all_not_null, lookup_join, apply_lookups
from txnmart.operators.sieve import are_key_hashes_compatible, sift
from txnmart.operators.skew import fits_broadcast
from txnmart.scratch import materialize

# Time bucket width, as a multiple of the lookback span. About one row in this many is replicated to the next bucket.
SPANS_PER_BUCKET = 16
# With a digest of this many bits, about one in a thousand of a billion distinct keys has a hash collision.
DIGEST_BITS = 40


def find_candidate_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key of every duplicate row, plus a few false positives. Only short hash digests are shuffled."""
    if not are_key_hashes_compatible(rows, rows, keys):
        return rows.select(*keys)
    hashed_df = rows.select(
        *keys, shiftrightunsigned(xxhash64(*keys), 64 - DIGEST_BITS).alias("_digest")
    )
    duplicate_digests = hashed_df.groupBy("_digest").count().filter(col("count") > 1)
    return sift(hashed_df, {("_digest",): duplicate_digests})[0].drop("_digest")


def duplicate_keys_lookup(rows: DataFrame, keys: Sequence[str], count: str) -> Lookup:
    """Build a lookup of duplicate keys and their row counts. Nulls compare as equal.

    Partial aggregation reduces a hot key before the shuffle, whereas a window would send all its rows to one task. The
    result is materialized eagerly so that Spark knows its size: if there are few duplicate keys, the rows joined to the
    lookup are not shuffled at all.
    """
    candidates_df = (
        rows if fits_broadcast(rows) else find_candidate_duplicate_keys(rows, keys)
    )
    duplicate_keys = (
        candidates_df.groupBy(*keys)
        .agg(F.count("*").alias(count))
        .filter(col(count) > 1)
    )
    return Lookup(
        materialize(duplicate_keys), tuple(keys), otherwise={count: 1}, rare=True
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return lookup_join(
        rows, duplicate_keys_lookup(rows, keys, "_copies").table, keys, "left_semi"
    )


def with_key_count(
    rows: DataFrame, keys: Sequence[str], name: str = "copies"
) -> DataFrame:
    """Add a column with the number of rows that have each row's key."""
    return apply_lookups(rows, [duplicate_keys_lookup(rows, keys, name)])


def find_duplicates_within_window(
    rows: DataFrame, keys: Sequence[str], time: str, span: timedelta
) -> DataFrame:
    """Return the rows that occur strictly after, and at most ``span`` after, another row with the same key.

    Adds ``earlier_cnt``, the number of such earlier rows, and ``previous_time``, the timestamp of the latest one. Rows
    with a null key or time are ignored. To avoid a pairwise self-join, rows are counted per timestamp, and the count
    within the span is the difference of two running totals, partitioned by key and time bucket.
    """
    span_micros = span // timedelta(microseconds=1)
    bucket_width = span_micros * SPANS_PER_BUCKET
    valid_df = rows.filter(all_not_null([*keys, time]))

    time_micros = unix_micros(time)
    start_bucket = time_micros - pmod(time_micros, lit(bucket_width))
    end_bucket = (
        time_micros + span_micros - pmod(time_micros + span_micros, lit(bucket_width))
    )
    timestamp_counts = (
        valid_df.groupBy(*keys, time)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_slice", explode(sequence(start_bucket, end_bucket, lit(bucket_width)))
        )
    )

    window = Window.partitionBy(*keys, "_slice").orderBy(time_micros)
    count_before_current = F.sum("_rows").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    count_before_span = F.sum("_rows").over(
        window.rangeBetween(Window.unboundedPreceding, -span_micros - 1)
    )
    duplicates_df = (
        timestamp_counts.withColumns(
            {
                "earlier_cnt": count_before_current
                - coalesce(count_before_span, lit(0)),
                "previous_time": lag(time).over(window),
            }
        )
        .filter((col("_slice") == start_bucket) & (col("earlier_cnt") > 0))
        .drop("_rows", "_slice")
    )
    return lookup_join(valid_df, materialize(duplicates_df), [*keys, time], "inner")
