"""Select the raw rows for each batch."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from txnmart.functions.times import timestamp_literal
from txnmart.schemas import RAW_TABLES, TableSpec
from txnmart.sources.tables import TableProvider

EVENT_TIME = "txn_time"
ARRIVAL_TIME = "ingestion_time"


def extract_incremental(
    raw_df: DataFrame, watermark: datetime | None, cursor: str = EVENT_TIME
) -> DataFrame:
    """Return the rows strictly after the watermark, or all rows if there is no watermark.

    An event-time cursor permanently skips late-arriving rows and rows with a null timestamp. An ingestion-time cursor
    skips nothing.
    """
    return (
        raw_df
        if watermark is None
        else raw_df.filter(col(cursor) > timestamp_literal(watermark))
    )


def extract_for_replay(
    raw_df: DataFrame,
    start: datetime | None,
    end: datetime | None,
    cursor: str = EVENT_TIME,
) -> DataFrame:
    """Return the rows in an earlier run's logged watermark range, excluding any that have since arrived past its end."""
    return extract_incremental(raw_df, start, cursor).filter(
        (col(cursor) <= timestamp_literal(end)) | isnull(cursor)
    )


def split_by_arrival(raw_df: DataFrame, cutoffs: Sequence[datetime]) -> list[DataFrame]:
    """Split a backlog at ascending ingestion-time cutoffs: one batch before each cutoff, plus one for the remainder."""
    if not cutoffs:
        return [raw_df]
    arrival_time = col(ARRIVAL_TIME)
    range_filters = (
        (arrival_time >= start) & (arrival_time < end)
        for start, end in pairwise(cutoffs)
    )
    return [
        raw_df.filter(condition)
        for condition in (
            arrival_time < cutoffs[0],
            *range_filters,
            (arrival_time >= cutoffs[-1]) | arrival_time.isNull(),
        )
    ]


def split_raw_layer(
    tables: TableProvider, cutoffs: Sequence[datetime]
) -> list[dict[TableSpec, DataFrame]]:
    """Apply ``split_by_arrival`` to every raw table and group the results by batch."""
    batches_per_table = (
        split_by_arrival(tables.read(spec), cutoffs) for spec in RAW_TABLES
    )
    return [dict(zip(RAW_TABLES, batch_dfs)) for batch_dfs in zip(*batches_per_table)]
