"""Key salting, which spreads the rows of a hot join key across many tasks.

Adaptive query execution (AQE) also splits skewed joins, but by compressed size. Duplicate rows compress extremely well,
so a large number of them would go undetected or be split into partitions with a hundred times too many rows. This
module detects skew by row count instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from txnmart.operators.frames import estimate_size_bytes
from txnmart.scratch import materialize
from txnmart.session import get_shuffle_partitions

SAMPLE_SHARE = 0.001
# Target number of rows per salt value. Keys with fewer rows are not salted.
ROWS_PER_SALT = 20_000
# Maximum number of salted keys per shuffle partition, which bounds the broadcast size. Any remaining key has less than
# half the rows of an average task.
HOT_KEYS_PER_PARTITION = 2
# Hash tables cannot spill, so limit the on-disk size of each task's build side. This is about 100 MB in memory.
HASHED_BYTES_PER_PARTITION = 4 << 20

# The id of a row's input partition. It distinguishes duplicate rows and, unlike a random number, is stable when a lost
# task is retried.
ORIGIN_COLUMN = "_origin"


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether Spark's size estimate for the table is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_hash_join(table: DataFrame) -> bool:
    """Check whether a materialized table is small enough for a shuffle hash join, which avoids sorting either side."""
    return estimate_size_bytes(
        table
    ) <= HASHED_BYTES_PER_PARTITION * get_shuffle_partitions(table.sparkSession)


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality.

    The null-safe condition also forces a separate shuffle of an aggregated ``table``, without which AQE would not
    split a skewed join at all.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def sample_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample the key columns for hot key detection, materialized so both sides of a join see the same hot keys."""
    return materialize(rows.select(*columns).sample(SAMPLE_SHARE, seed=0))


def with_origin(rows: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMN`` unless it is already present from an earlier join."""
    return (
        rows
        if ORIGIN_COLUMN in rows.columns
        else rows.withColumn(ORIGIN_COLUMN, spark_partition_id())
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    sample: DataFrame,
    how: str,
    hashed: bool = False,
) -> DataFrame:
    """Run a salted ``null_safe_join``, replicating each hot key's ``table`` row once per salt value.

    ``rows`` must have ``ORIGIN_COLUMN``. With ``hashed``, use a shuffle hash join to avoid sorting, provided the table
    passes ``fits_hash_join``.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    required_salts = ceil(count("*") / (SAMPLE_SHARE * ROWS_PER_SALT))
    hot_keys = broadcast(
        sample.groupBy(*keys)
        .agg(required_salts.alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *keys)
        .limit(int(HOT_KEYS_PER_PARTITION * num_partitions))
    )
    num_salts = least(coalesce("_salts", lit(1)), lit(num_partitions))
    salted_rows = null_safe_join(rows, hot_keys, keys).withColumn(
        "_salt", col(ORIGIN_COLUMN) % num_salts
    )
    replicated_table = null_safe_join(table, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if hashed and fits_hash_join(table):
        replicated_table = replicated_table.hint("shuffle_hash")
    return null_safe_join(
        salted_rows.drop("_salts"),
        replicated_table.drop("_salts"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")
