"""Raw layer profiling: column statistics, currency spellings and orphan keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from txnmart.operators.joins import distinct_keys
from txnmart.quality.bank_rules import ALLOWED_CURRENCIES, with_standard_currency
from txnmart.schemas import TEXT


def occurrence_aggregates(count_alias: str = "row_cnt") -> list[Column]:
    """Return aggregate expressions for the row count and the first and last ingestion times in a raw table."""
    ingestion_time = col("ingestion_time")
    return [
        count("*").alias(count_alias),
        F.min(ingestion_time).alias("first_seen"),
        F.max(ingestion_time).alias("last_seen"),
    ]


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and top value frequency in a single scan.

    Returns one row per column. String columns also get a blank count and a maximum length.
    """
    # Unpivot to one row per cell, with one value column per data type, to count values without casting them to string.
    data_types = list(dict.fromkeys([TEXT, *(field.dataType for field in df.schema)]))
    value_cols = [f"slot_{index}" for index in range(len(data_types))]
    typed_nulls = [
        lit(None).cast(data_type).alias(name)
        for data_type, name in zip(data_types, value_cols)
    ]
    cell_structs = []
    for position, field in enumerate(df.schema):
        index = data_types.index(field.dataType)
        value_exprs = [
            *typed_nulls[:index],
            col(field.name).alias(value_cols[index]),
            *typed_nulls[index + 1 :],
        ]
        cell_structs.append(
            struct(
                lit(position).alias("position"),
                isnull(field.name).alias("missing"),
                *value_exprs,
            )
        )

    text_value = col(value_cols[0])
    frequency = col("count")
    is_null = col("missing")
    count_exprs = {
        "row_cnt": F.sum(frequency),
        "null_cnt": F.sum(when(is_null, frequency)),
        "distinct_cnt": count_if(~is_null),
        "top_cnt": F.max(when(~is_null, frequency)),
    }
    stats_df = (
        df.select(inline(array(*cell_structs)))
        .groupBy("position", "missing", *value_cols)
        .count()
        .groupBy("position")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum(when(trim(text_value) == "", frequency)).alias("blank_cnt"),
            F.max(length(text_value)).alias("max_length"),
        )
    )
    indexed_names = posexplode(lit(df.columns)).alias("position", "column_name")
    is_text = col("column_name").isin(
        [field.name for field in df.schema if field.dataType == TEXT]
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(indexed_names)
        .join(stats_df, "position", "left")
        .select(
            "column_name",
            *(zeroifnull(name).alias(name) for name in count_exprs),
            when(is_text, zeroifnull("blank_cnt")).alias("blank_cnt"),
            "max_length",
        )
    )


def profile_currency_spellings(transactions_df: DataFrame) -> DataFrame:
    """Classify each source's raw currency values as 'valid' (as received), 'repaired' or 'rejected'."""
    spellings_df = with_standard_currency(
        transactions_df.groupBy("source_system", "currency").agg(
            *occurrence_aggregates()
        )
    )
    currency_std = col("currency_std")
    accepted_outcome = when(currency_std == col("currency"), "valid").otherwise(
        "repaired"
    )
    outcome = when(currency_std.isin(*ALLOWED_CURRENCIES), accepted_outcome).otherwise(
        "rejected"
    )
    return spellings_df.select(
        "source_system",
        "currency",
        currency_std,
        outcome.alias("outcome"),
        "row_cnt",
        "first_seen",
        "last_seen",
    )


def find_orphan_keys(
    transactions_df: DataFrame, master_df: DataFrame, key: str
) -> DataFrame:
    """Find ``key`` values missing from ``master_df``, suggesting a master id that matches once trimmed and uppercased."""
    master_keys_df = distinct_keys(master_df, [key])
    normalized_key = upper(trim(key)).alias("loose_id")
    suggestions_df = master_keys_df.groupBy(normalized_key).agg(
        F.min(key).alias("suggested_id")
    )
    referenced_keys_df = (
        transactions_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(*occurrence_aggregates())
    )
    orphan_keys_df = referenced_keys_df.join(master_keys_df, key, "left_anti").select(
        "*", normalized_key
    )
    return orphan_keys_df.join(suggestions_df, "loose_id", "left").select(
        lit(key).alias("column_name"),
        col(key).alias("orphan_id"),
        "row_cnt",
        "first_seen",
        "last_seen",
        "suggested_id",
    )
