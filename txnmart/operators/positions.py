"""Bitmaps of row positions in Parquet files, which let a later scan select those rows without a shuffle.

A bitmap takes one bit per row, so it can still be broadcast when the keys of the same rows would be far too large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    zeroifnull,
)

FILE, ROW = "_file", "_row"

# Bitmaps are stored in blocks of this many 64-bit words.
WORDS_PER_BLOCK = 64
# This many blocks take about 50 MB and cover up to 268 million rows. Larger bitmaps use a shuffle join.
MAX_BROADCAST_BLOCKS = 65_536


def single_bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only bit ``number`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add the file path (``FILE``) and row index (``ROW``) to a DataFrame read directly from Parquet files."""
    return scan.withColumns(
        {FILE: col("_metadata.file_path"), ROW: col("_metadata.row_index")}
    )


def pack_positions(rows: DataFrame) -> DataFrame:
    """Pack the ``FILE`` and ``ROW`` positions into a bitmap with one row per file and block."""
    words = rows.groupBy(FILE, _block().alias("_block"), _word().alias("_word"))
    words = words.agg(bit_or(single_bit_mask(col(ROW))).alias("_bits"))
    words_by_index = map_from_entries(collect_list(struct("_word", "_bits"))).alias(
        "_words"
    )
    word_array = transform(
        sequence(lit(0), lit(WORDS_PER_BLOCK - 1)), lambda index: col("_words")[index]
    )
    return (
        words.groupBy(FILE, "_block")
        .agg(words_by_index)
        .withColumn("_words", word_array)
    )


def split_by_position(
    scan: DataFrame, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``scan`` into the rows set in ``bitmap``, a materialized result of ``pack_positions``, and the rest."""
    # Choose the join strategy by block count: full blocks compress so well that Spark would broadcast any number.
    bitmap = bitmap.hint(
        "broadcast" if bitmap.count() <= MAX_BROADCAST_BLOCKS else "merge"
    )
    rows = (
        with_file_position(scan)
        .withColumn("_block", _block())
        .join(bitmap, [FILE, "_block"], "left")
    )
    is_selected = (
        zeroifnull(get("_words", _word())).bitwiseAND(single_bit_mask(col(ROW))) != 0
    )
    return rows.filter(is_selected).select(*scan.columns), rows.filter(
        ~is_selected
    ).select(*scan.columns)


def _block() -> Column:
    return expr(f"{ROW} div {64 * WORDS_PER_BLOCK}")


def _word() -> Column:
    return (shiftright(ROW, 6) % WORDS_PER_BLOCK).cast("int")
