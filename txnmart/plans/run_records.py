"""Pure functions that read the run log and feed watermarks and compute their updated rows."""

from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from txnmart.functions.times import timestamp_literal
from txnmart.operators.frames import (
    conform_schema,
    collect_first_row,
    create_single_row_df,
)
from txnmart.operators.merge import update_where, upsert
from txnmart.plans.extract import EVENT_TIME
from txnmart.schemas import RUN_COUNTERS, RUN_LOG, TEXT, TableSpec, columns

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
UNDONE = "undone"
MAX_ERROR_LENGTH = 4000

# The cursor column for each feed's watermark. Feeds without an entry default to event time.
FEED_CURSORS = TableSpec(
    "meta",
    "feed_cursors",
    columns({"pipeline_name", "cursor"}, pipeline_name=TEXT, cursor=TEXT),
    unique=(("pipeline_name",),),
)


@dataclass(frozen=True)
class Run:
    """A load run. It reads the rows after ``watermark_start``, up to and including ``watermark_end``."""

    run_id: str
    pipeline_name: str
    start_time: datetime
    watermark_start: datetime | None = None
    watermark_end: datetime | None = None
    rows_raw: int = 0
    rows_stg: int = 0
    rows_mart: int = 0
    rows_quarantine: int = 0


@dataclass(frozen=True)
class RunLogEntry:
    """The log entry for a run id's latest attempt. The watermarks come from its last successful attempt."""

    pipeline_name: str
    status: str
    watermark_start: datetime | None
    watermark_end: datetime | None
    rows_raw: int | None

    @property
    def ever_succeeded(self) -> bool:
        return self.status == SUCCESS or self.watermark_end is not None


def get_cursor(cursors_df: DataFrame, feed: str) -> str:
    row = collect_first_row(cursors_df.filter(col("pipeline_name") == feed))
    return row["cursor"] if row else EVENT_TIME


def set_cursor(cursors_df: DataFrame, feed: str, cursor: str) -> DataFrame:
    return upsert(
        cursors_df,
        create_single_row_df(
            cursors_df.sparkSession, pipeline_name=feed, cursor=cursor
        ),
        ["pipeline_name"],
    )


def get_watermark(state: DataFrame, feed: str) -> datetime | None:
    row = collect_first_row(
        state.filter(col("pipeline_name") == feed).select("last_watermark")
    )
    return row["last_watermark"] if row else None


def advance_watermark(
    state: DataFrame, feed: str, watermark: datetime | None, as_of: datetime
) -> DataFrame:
    """Update the feed's watermark, unless the stored watermark is later."""
    matches_feed = col("pipeline_name") == feed
    updated_df = state.filter(matches_feed).agg(
        lit(feed).alias("pipeline_name"),
        greatest(F.max("last_watermark"), timestamp_literal(watermark)).alias(
            "last_watermark"
        ),
        lit(as_of).alias("updated_at"),
    )
    return state.filter(~matches_feed).unionByName(updated_df)


def reset_watermark(state: DataFrame, feed: str) -> DataFrame:
    return state.filter(col("pipeline_name") != feed)


def get_log_entry(log_df: DataFrame, run_id: str) -> RunLogEntry | None:
    row = collect_first_row(
        log_df.filter(col("run_id") == run_id).select(
            *(field.name for field in fields(RunLogEntry))
        )
    )
    return RunLogEntry(**row) if row else None


def log_run_start(log_df: DataFrame, run: Run) -> DataFrame:
    """Build the run's log entry with status 'running'.

    Reusing a run id resets its counters, end time and error. Its ``created_at`` is preserved, as is the watermark range
    of its last successful attempt, so that a failed replay can be retried.
    """
    preserved_df = log_df.filter(col("run_id") == run.run_id).agg(
        coalesce(F.max("created_at"), timestamp_literal(run.start_time)).alias(
            "created_at"
        ),
        *(F.max(name).alias(name) for name in ("watermark_start", "watermark_end")),
    )
    values = {
        "run_id": run.run_id,
        "pipeline_name": run.pipeline_name,
        "start_time": run.start_time,
        "status": RUNNING,
    }
    return conform_schema(preserved_df, RUN_LOG.schema, {**RUN_LOG.defaults, **values})


def log_run_success(log_df: DataFrame, run: Run, end_time: datetime) -> DataFrame:
    success_fields = {
        "status": SUCCESS,
        "end_time": end_time,
        "watermark_start": timestamp_literal(run.watermark_start),
        "watermark_end": timestamp_literal(run.watermark_end),
        **{name: getattr(run, name) for name in RUN_COUNTERS},
    }
    return update_where(log_df, (col("run_id") == run.run_id, success_fields))


def log_run_failure(
    log_df: DataFrame, run: Run, error: str, end_time: datetime
) -> DataFrame:
    return update_where(
        log_df, (col("run_id") == run.run_id, _failure_fields(error, end_time))
    )


def recover_log(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Mark runs interrupted by an outage as failed, and reset previously failed runs to a fresh 'running' state."""
    null_fields = dict.fromkeys(
        ("end_time", "watermark_start", "watermark_end", "error_message")
    )
    restart_fields = {
        "status": RUNNING,
        "start_time": as_of,
        **null_fields,
        **dict.fromkeys(RUN_COUNTERS, 0),
    }
    status = col("status")
    return update_where(
        log_df,
        (status == RUNNING, _failure_fields("stopped", as_of)),
        (status == FAILED, restart_fields),
    )


def _failure_fields(error: str, end_time: datetime) -> dict[str, object]:
    return {
        "status": FAILED,
        "end_time": end_time,
        "error_message": error[:MAX_ERROR_LENGTH],
    }
