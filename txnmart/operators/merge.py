"""Upserts, conditional updates and surrogate key assignment as pure DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from txnmart.operators.frames import union_all
from txnmart.session import get_shuffle_partitions

# Surrogate key sequences are hash-partitioned, so each partition needs several to keep all tasks busy.
SEQUENCES_PER_PARTITION = 4


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Insert new ``source`` rows and update the ``target`` rows with matching keys. Source nulls overwrite values.

    Updated rows keep their values in the ``preserve`` columns and in columns missing from ``source``.
    """
    update_columns = [
        name for name in target.columns if name in source.columns and name not in keys
    ]
    existing = target.withColumn("_stored", lit(True))
    incoming = source.select(*keys, struct(*update_columns).alias("_new"))
    is_insert = isnull("_stored")
    in_source = isnotnull("_new")
    values = {
        name: when(
            is_insert if name in preserve else in_source, col(f"_new.{name}")
        ).otherwise(col(name))
        for name in update_columns
    }
    return (
        existing.join(incoming, list(keys), "full")
        .withColumns(values)
        .select(*target.columns)
    )


def update_where(
    rows: DataFrame, *cases: tuple[Column, Mapping[str, object]]
) -> DataFrame:
    """Update columns on the rows that match each condition. All conditions are evaluated on the original values."""
    updates: dict[str, Column] = {}
    for condition, values in cases:
        for name, value in values.items():
            updates[name] = when(condition, lit(value)).otherwise(
                updates.get(name, col(name))
            )
    return rows.withColumns(updates)


def assign_surrogate_keys(
    rows: DataFrame, surrogate_key: str, natural_key: str, above: int | Column
) -> DataFrame:
    """Fill null ``surrogate_key`` values with unique values greater than ``above``, keeping existing ones.

    The natural key's hash selects one of several interleaved sequences, so new rows are spread across tasks and
    assignment is deterministic on task retry. The generated keys are not contiguous.
    """
    sequence_id, num_sequences = _get_key_sequence(rows, natural_key)
    position = row_number().over(
        Window.partitionBy(sequence_id).orderBy(
            asc_nulls_first(surrogate_key), natural_key
        )
    )
    generated_key = (
        (position.cast("long") - 1) * num_sequences + sequence_id + (above + 1)
    )
    return rows.withColumn(surrogate_key, coalesce(surrogate_key, generated_key))


def upsert_with_surrogate_keys(
    target: DataFrame,
    source: DataFrame,
    surrogate_key: str,
    natural_key: str,
    above: int,
) -> DataFrame:
    """Combine ``upsert`` with ``assign_surrogate_keys`` for the upserted rows, shuffling both sides only once.

    Rows with the same natural key share a sequence, so they are already co-located in the task that assigns their key.
    """
    update_columns = [
        name
        for name in target.columns
        if name in source.columns and name != natural_key
    ]
    incoming = source.select(natural_key, struct(*update_columns).alias("_new"))
    sequence_id, _ = _get_key_sequence(target, natural_key)
    key_window = Window.partitionBy(sequence_id, natural_key)
    is_target_row = isnull("_new")
    in_source = isnotnull("_given")
    combined = union_all([target, incoming]).repartition(sequence_id)
    combined = combined.withColumns(
        {
            "_given": F.max("_new").over(key_window),
            "_known": F.max(is_target_row).over(key_window),
        }
    )
    merged = combined.filter(is_target_row | ~col("_known")).withColumn(
        "_number", col(surrogate_key)
    )
    values = {name: col("_given")[name] for name in update_columns} | {
        surrogate_key: col("_number")
    }
    return update_where(
        assign_surrogate_keys(merged, "_number", natural_key, above),
        (in_source, values),
    ).select(*target.columns)


def _get_key_sequence(rows: DataFrame, natural_key: str) -> tuple[Column, int]:
    """Return the sequence id for each row's natural key, and the number of sequences."""
    num_sequences = SEQUENCES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return pmod(xxhash64(natural_key), lit(num_sequences)), num_sequences
