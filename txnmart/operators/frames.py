"""Small helpers for creating, combining and inspecting DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType, TimestampType

from txnmart.functions.times import EPOCH


def create_single_row_df(spark: SparkSession, /, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals in the JVM, without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema.toNullable()).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_columns_by_key(
    dfs: Iterable[DataFrame], keys: Iterable[str] = ()
) -> DataFrame:
    """Combine the columns of DataFrames that each have one row per key, using a single shuffle.

    Without keys, each input must have at most one row, and the result has exactly one.
    """
    unioned_df, keys = union_all(dfs), list(keys)
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned_df.columns if name not in keys)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For file-backed data, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def collect_first_row(df: DataFrame) -> dict[str, Any] | None:
    """Return the first row as a dict, or None if empty. Timestamps are in UTC, regardless of the system time zone."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    row = df.withColumns({name: unix_micros(name) for name in timestamp_cols}).first()
    if row is None:
        return None
    return row.asDict() | {
        name: EPOCH + timedelta(microseconds=row[name])
        for name in timestamp_cols
        if row[name] is not None
    }


def conform_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Select and cast columns by name so that ``df`` has exactly the columns and types of ``schema``.

    Missing columns are filled with their default or null. With ``lenient``, values that cannot be cast become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    select_exprs = []
    for name, target_type in ((field.name, field.dataType) for field in schema):
        if source_types.get(name) == target_type:
            select_exprs.append(name)
            continue
        value = col(name) if name in source_types else lit((defaults or {}).get(name))
        select_exprs.append(
            (value.try_cast(target_type) if lenient else value.cast(target_type)).alias(
                name
            )
        )
    return df.select(*select_exprs)
