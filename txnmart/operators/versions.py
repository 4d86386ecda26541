"""Operators for versioned tables: latest-version deduplication, as-of joins and change logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    equal_null,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    negative,
    sort_array,
    struct,
    unix_micros,
)

from txnmart.operators.frames import union_all
from txnmart.operators.joins import all_not_null, lookup_join
from txnmart.operators.ordered import (
    aggregate_preceding_rows,
    running_max,
    with_previous_row,
)
from txnmart.scratch import materialize

# As-of joins use an array search for keys with up to this many versions, and a timeline merge for longer histories.
SHORT_HISTORY = 64


def get_latest_per_key(
    versions: DataFrame, keys: Sequence[str], time_column: str = "ingestion_time"
) -> DataFrame:
    """Return the latest row for each key, breaking ties by the other columns in ascending order, nulls last.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    tie_breakers = (
        field
        for name in value_columns
        for field in (isnull(name).alias(f"_no_{name}"), name)
    )
    sort_key = struct(negative(unix_micros(time_column)).alias("_age"), *tie_breakers)
    latest = versions.groupBy(*keys).agg(F.min(sort_key).alias("_winner"))
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in versions.columns)
    )


def get_current_versions(
    versions: DataFrame, key: str, time_column: str = "ingestion_time"
) -> DataFrame:
    """Return the latest row for each non-null key, using ``get_latest_per_key``."""
    return get_latest_per_key(versions.filter(isnotnull(key)), [key], time_column)


def get_version_history(
    versions: DataFrame, key: str, time_column: str = "ingestion_time"
) -> DataFrame:
    """Deduplicate to one version per non-null key and timestamp, breaking ties as in ``get_latest_per_key``."""
    return get_latest_per_key(
        versions.filter(all_not_null([key, time_column])),
        [key, time_column],
        time_column,
    )


def build_change_log(
    versions: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    time_column: str = "ingestion_time",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a change log with one row per version and tracked column that differs from the key's previous version.

    Returns the key, ``changed_at``, ``column_name``, ``old_value``, ``new_value`` and the ``keep`` columns.
    """
    history = get_version_history(versions, key, time_column).select(
        key, time_column, *tracked_columns, *keep
    )
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_columns
    )
    return (
        with_previous_row(history, [key], [time_column], tracked_columns)
        .filter(isnotnull("previous"))
        .select(
            key,
            col(time_column).alias("changed_at"),
            inline(array(*comparisons)),
            *keep,
        )
        .filter(~equal_null("old_value", "new_value"))
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_column: str,
    columns: Sequence[str],
    time_column: str = "ingestion_time",
) -> DataFrame:
    """Add ``version``, a struct of ``time_column`` and ``columns`` from the latest version as of ``as_of_column``.

    Each input row appears exactly once, with a null ``version`` if its key has none at or before that time. Rows are
    never joined to every version of their key, so a key can have both many rows and many versions.
    """
    history = materialize(
        get_version_history(versions, key, time_column).select(
            key, struct(time_column, *columns).alias("version")
        )
    )
    long_history_keys = (
        history.groupBy(key).count().filter(col("count") > SHORT_HISTORY).select(key)
    )
    if long_history_keys.isEmpty():
        return _as_of_join_by_array_search(
            rows, history, key, as_of_column, time_column
        )

    long_history_keys = materialize(long_history_keys)
    short_history_inputs = (
        lookup_join(df, long_history_keys, [key], "left_anti") for df in (rows, history)
    )
    long_history_inputs = (
        lookup_join(df, long_history_keys, [key], "left_semi") for df in (rows, history)
    )
    return _as_of_join_by_array_search(
        *short_history_inputs, key, as_of_column, time_column
    ).unionByName(
        _as_of_join_by_timeline_merge(
            *long_history_inputs, key, as_of_column, time_column
        )
    )


def _as_of_join_by_array_search(
    rows: DataFrame, history: DataFrame, key: str, as_of_column: str, time_column: str
) -> DataFrame:
    sorted_versions = history.groupBy(key).agg(
        sort_array(collect_list("version"), asc=False).alias("version")
    )
    eligible_versions = F.filter(
        "version", lambda version: version[time_column] <= col(as_of_column)
    )
    return lookup_join(rows, sorted_versions, [key]).withColumn(
        "version", get(eligible_versions, 0)
    )


def _as_of_join_by_timeline_merge(
    rows: DataFrame, history: DataFrame, key: str, as_of_column: str, time_column: str
) -> DataFrame:
    probes = (
        rows.filter(isnotnull(as_of_column))
        .select(key, as_of_column)
        .distinct()
        .withColumn("_asks", lit(True))
    )
    updates = history.withColumns(
        {as_of_column: col("version")[time_column], "_asks": lit(False)}
    )
    timeline = aggregate_preceding_rows(
        union_all([updates, probes]),
        [key],
        [as_of_column, "_asks"],
        _known=running_max(col("version")),
    )
    matched_versions = timeline.filter("_asks").select(
        key, as_of_column, col("_known").alias("version")
    )
    return lookup_join(rows, matched_versions, [key, as_of_column])
