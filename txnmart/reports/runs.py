"""Monitoring reports for recent load runs and feed watermarks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, try_divide, when, zeroifnull

from txnmart.functions.display import format_metric, format_timestamp, format_run_label
from txnmart.functions.numbers import exact_percent, fill_default
from txnmart.functions.text import canonical_run_id
from txnmart.functions.times import MICROS_PER_SECOND, duration_micros, duration_seconds
from txnmart.operators.joins import lookup_join, null_safe_anti_join
from txnmart.operators.ordered import (
    with_global_row_number,
    with_row_number,
    top_n_per_group,
)
from txnmart.plans.run_records import SUCCESS

MONITOR_RUN_LIMIT = 30
HIGHLIGHTED_RUN_LIMIT = 10
SELECTABLE_RUN_LIMIT = 200

_CHART_COLUMNS = ("rows_raw", "rows_quarantine", "rows_mart", "pass_rate_pct")


def succeeded_with_data() -> Column:
    return (col("status") == SUCCESS) & (fill_default(col("rows_raw")) > 0)


def get_recent_runs(run_log: DataFrame, limit: int = MONITOR_RUN_LIMIT) -> DataFrame:
    """Return the latest runs across all feeds, numbered newest first in ``row_no``."""
    return top_n_per_group(
        run_log.drop("created_at"), [desc("start_time"), "run_id"], limit
    )


def with_metrics(runs: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and ``pass_rate_pct``, the percentage of extracted rows that were loaded."""
    rows_raw = fill_default(col("rows_raw"))
    rows_mart = fill_default(col("rows_mart"))
    return runs.withColumns(
        {
            "rows_raw": rows_raw,
            "rows_mart": rows_mart,
            "duration_seconds": duration_seconds(col("start_time"), col("end_time")),
            "pass_rate_pct": try_divide(rows_mart * 100.0, rows_raw),
        }
    )


def build_monitor_report(
    run_log: DataFrame, limit: int = MONITOR_RUN_LIMIT
) -> DataFrame:
    """Return recent runs with their duration and pass rate, as numbers and as formatted text."""
    timestamp_cols = {
        "start_text": "start_time",
        "end_text": "end_time",
        "watermark_start_text": "watermark_start",
        "watermark_end_text": "watermark_end",
    }
    return with_metrics(get_recent_runs(run_log, limit)).select(
        "row_no",
        "run_id",
        "pipeline_name",
        "status",
        "rows_raw",
        "rows_stg",
        "rows_quarantine",
        "rows_mart",
        "error_message",
        "duration_seconds",
        "pass_rate_pct",
        format_metric(_exact_seconds(), 1).alias("duration_text"),
        format_metric(_exact_pass_rate(), 2, "%").alias("pass_rate_text"),
        *(
            format_timestamp(col(column)).alias(name)
            for name, column in timestamp_cols.items()
        ),
    )


def build_headline_summary(
    run_log: DataFrame, limit: int = MONITOR_RUN_LIMIT
) -> DataFrame:
    """Return summary card metrics and text for the largest recent successful run, falling back to the latest run."""
    rows_if_succeeded = when(succeeded_with_data(), col("rows_raw"))
    selected_run = (
        with_metrics(get_recent_runs(run_log, limit))
        .orderBy(rows_if_succeeded.desc_nulls_last(), "row_no")
        .limit(1)
    )
    return selected_run.fillna(0, _CHART_COLUMNS).select(
        "run_id",
        "status",
        *_CHART_COLUMNS,
        "duration_seconds",
        format_metric(zeroifnull(_exact_pass_rate()), 2, "%").alias("pass_rate_text"),
        format_metric(_exact_seconds(), 1, "s", missing="-").alias("duration_text"),
    )


def build_run_trend(run_log: DataFrame, limit: int = MONITOR_RUN_LIMIT) -> DataFrame:
    """Return chart series for recent runs, oldest first, with nulls filled with 0 and the latest ten runs flagged."""
    recent_runs = (
        with_metrics(get_recent_runs(run_log, limit))
        .withColumnRenamed("row_no", "age")
        .fillna(0, _CHART_COLUMNS)
    )
    return with_row_number(recent_runs, [desc("age")]).select(
        "row_no",
        "run_id",
        "start_time",
        *_CHART_COLUMNS,
        (col("age") <= HIGHLIGHTED_RUN_LIMIT).alias("in_last_ten"),
    )


def list_selectable_runs(run_log: DataFrame, show_failed: bool = False) -> DataFrame:
    """Return labelled options for the quality page's run selector.

    With ``show_failed``, include all recent runs. Otherwise, keep only non-empty successful runs, ranked by row count.
    """
    runs = get_recent_runs(run_log, SELECTABLE_RUN_LIMIT)
    if not show_failed:
        runs = with_row_number(
            runs.filter(succeeded_with_data()), [desc("rows_raw"), "row_no"]
        )
    label = format_run_label(
        col("start_time"), col("status"), col("rows_raw"), col("run_id")
    )
    return runs.select(
        lit(show_failed).alias("show_failed"), "row_no", "run_id", label.alias("label")
    )


def list_watermarks(state: DataFrame) -> DataFrame:
    """Return each feed's watermark as a timestamp and as formatted text, numbered in feed name order."""
    return with_global_row_number(state, ["pipeline_name"]).select(
        "row_no",
        *state.columns,
        format_timestamp(col("last_watermark")).alias("watermark_text"),
        format_timestamp(col("updated_at")).alias("updated_text"),
    )


def explain_missing_results(run_log: DataFrame, results: DataFrame) -> DataFrame:
    """Classify each run without rule results as 'no new data' (which includes early failures) or 'results missing'."""
    rows_raw = fill_default(col("rows_raw"))
    explanation = when(rows_raw == 0, "no new data").otherwise("results missing")
    runs_without_results = null_safe_anti_join(run_log, results, ["run_id"])
    return runs_without_results.select(
        "run_id", "status", rows_raw.alias("rows_raw"), explanation.alias("explanation")
    )


def find_runs(requests: DataFrame, run_log: DataFrame, run_id_col: str) -> DataFrame:
    """Look up the user-entered run IDs in ``run_id_col``, adding each run's ``canonical_id`` and ``status``.

    Both columns are null for a malformed ID. Only ``status`` is null for a valid ID that is not in the run log.
    """
    statuses = run_log.select(col("run_id").alias("canonical_id"), "status")
    return lookup_join(
        requests.withColumn("canonical_id", canonical_run_id(col(run_id_col))),
        statuses,
        ["canonical_id"],
    )


def _exact_seconds() -> Column:
    return (
        duration_micros(col("start_time"), col("end_time")).cast("decimal(19,0)")
        / MICROS_PER_SECOND
    )


def _exact_pass_rate() -> Column:
    return exact_percent(col("rows_mart"), col("rows_raw"))
