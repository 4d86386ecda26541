"""Bloom filters that rule out most non-matching rows before a shuffle join with a table too large to broadcast.

A Bloom filter has false positives but no false negatives, so it is always followed by an exact join or count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from txnmart.operators.positions import single_bit_mask

# Maximum number of 64-bit words per filter, which bounds the broadcast size. The false positive rate is about 1% at
# four million keys and rises with more.
WORDS = 1 << 20


def are_key_hashes_compatible(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> bool:
    """Check that equal keys hash equally on both sides, which may not hold across types or under a collation."""
    key_types = rows.select(*keys).dtypes
    return key_types == table.select(*keys).dtypes and not any(
        "collate" in dtype for _, dtype in key_types
    )


def sift(
    rows: DataFrame, tables: Mapping[tuple[str, ...], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match one of ``tables`` on its keys and those that cannot (null-safe)."""
    hash_code = col("_code")
    word_index = pmod(hash_code, lit(WORDS))
    first_bit, second_bit, third_bit = (
        single_bit_mask(shiftright(hash_code, shift)) for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    flagged = rows.withColumn("_possible", lit(False))
    for keys, table in tables.items():
        if not are_key_hashes_compatible(rows, table, keys):
            return rows, rows.limit(0)
        key_hash = xxhash64(*keys).alias("_code")
        bloom_filter = (
            table.select(key_hash)
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
        )
        flagged = flagged.select("*", key_hash).join(
            broadcast(bloom_filter), word_index == col("_word"), "left"
        )
        might_match = col("_possible") | col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        flagged = flagged.withColumn("_possible", might_match).drop(
            "_code", "_word", "_bits"
        )
    return flagged.filter("_possible").drop("_possible"), flagged.filter(
        "NOT _possible"
    ).drop("_possible")
