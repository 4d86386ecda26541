"""Audits of the full run log. The log can be skewed toward one feed, so no step processes a whole feed in one task."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnmart.functions.times import MICROS_PER_SECOND, duration_micros, duration_seconds
from txnmart.operators.frames import combine_columns_by_key
from txnmart.operators.joins import all_not_null, lookup_join
from txnmart.operators.ordered import aggregate_preceding_rows, running_max, running_sum
from txnmart.plans.run_records import FAILED, SUCCESS
from txnmart.schemas import RUN_COUNTERS
from txnmart.session import run_in_parallel

_FEED_KEY = ["pipeline_name"]
_RUN_ORDER = ["start_time", "run_id"]


def audit_run_log(run_log: DataFrame) -> DataFrame:
    """Audit successful runs and return one row per run and finding.

    'counts': row counts do not reconcile. 'future_watermark': the watermark is later than the run's end time.
    'gap' and 'overlap': the watermark range does not start where the feed's previous incremental run ended.
    """
    successful_runs = (
        run_log.filter(col("status") == SUCCESS)
        .drop("error_message")
        .fillna(0, RUN_COUNTERS)
    )
    has_range = all_not_null(["watermark_start", "watermark_end"])
    runs = aggregate_preceding_rows(
        successful_runs,
        _FEED_KEY,
        _RUN_ORDER,
        previous=running_max(when(has_range, struct(*_RUN_ORDER, "watermark_end"))),
    )
    rows_raw = col("rows_raw")
    start = col("watermark_start")
    previous_end = col("previous.watermark_end")
    conditions = {
        "counts": (rows_raw != col("rows_stg"))
        | (rows_raw != col("rows_mart") + col("rows_quarantine")),
        "future_watermark": col("watermark_end") > col("end_time"),
        "gap": has_range & (start > previous_end),
        "overlap": has_range & (start < previous_end),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return runs.select("run_id", explode(findings).alias("finding"), "pipeline_name")


def summarize_feed_health(
    run_log: DataFrame, state: DataFrame, as_of: datetime
) -> DataFrame:
    """Return run and failure counts, longest failure streak, pass rate, median duration and watermark lag per feed."""
    succeeded = col("status") == SUCCESS
    rows_loaded, rows_extracted = (
        F.sum(when(succeeded, zeroifnull(name))) for name in ("rows_mart", "rows_raw")
    )
    totals = run_log.groupBy(*_FEED_KEY).agg(
        count("*").alias("run_cnt"),
        count_if(col("status") == FAILED).alias("failed_cnt"),
        try_divide(rows_loaded * 100.0, rows_extracted).alias("pass_rate_pct"),
    )
    streaks_and_medians = run_in_parallel(
        run_log.sparkSession,
        [lambda: _longest_failure_streaks(run_log), lambda: _median_durations(run_log)],
    )
    metrics = combine_columns_by_key([totals, *streaks_and_medians], _FEED_KEY)
    return metrics.join(state, _FEED_KEY, "left").select(
        *_FEED_KEY,
        "run_cnt",
        "failed_cnt",
        zeroifnull("streak").alias("longest_failure_streak"),
        "pass_rate_pct",
        "median_seconds",
        duration_seconds(col("last_watermark"), lit(as_of)).alias(
            "watermark_lag_seconds"
        ),
    )


def _longest_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Return the maximum number of consecutive failed runs per feed.

    Uses gaps and islands: failures preceded by the same number of non-failed runs belong to the same streak.
    """
    runs = run_log.select(
        *_FEED_KEY, *_RUN_ORDER, (col("status") == FAILED).alias("failed")
    )
    return (
        aggregate_preceding_rows(
            runs,
            _FEED_KEY,
            _RUN_ORDER,
            others_before=running_sum((~col("failed")).cast("int")),
        )
        .filter("failed")
        .groupBy(*_FEED_KEY, "others_before")
        .count()
        .groupBy(*_FEED_KEY)
        .agg(F.max("count").alias("streak"))
    )


def _median_durations(run_log: DataFrame) -> DataFrame:
    """Return the exact median duration of successful runs per feed.

    Computed by rank because Spark's built-in median would collect all of a feed's durations in one buffer.
    """
    durations = run_log.filter(
        (col("status") == SUCCESS) & isnotnull("end_time")
    ).select(
        *_FEED_KEY,
        duration_micros(col("start_time"), col("end_time")).alias("micros"),
        "run_id",
    )
    with_counts = lookup_join(
        durations, durations.groupBy(*_FEED_KEY).count(), _FEED_KEY
    )
    return (
        aggregate_preceding_rows(
            with_counts, _FEED_KEY, ["micros", "run_id"], faster=running_sum(lit(1))
        )
        .filter(F.abs(col("faster") * 2 + 1 - col("count")) <= 1)
        .groupBy(*_FEED_KEY)
        .agg((avg("micros") / MICROS_PER_SECOND).alias("median_seconds"))
    )
