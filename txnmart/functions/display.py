"""Format timestamps, numbers and run labels for dashboards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    concat_ws,
    date_format,
    format_number,
    lit,
    substring_index,
)

# Timestamps display as '2025-07-04 09:05:00+0000' in tables and as '07-04 09:05:00' on dashboard cards.
FULL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
SHORT_TIME_FORMAT = "MM-dd HH:mm:ss"

LABEL_SEPARATOR = " | "


def format_timestamp(time: Column, pattern: str = FULL_TIME_FORMAT) -> Column:
    """Format a timestamp, to second precision by default. Null becomes ''."""
    return coalesce(date_format(time, pattern), lit(""))


def format_metric(
    value: Column, scale: int, unit: str = "", missing: str = ""
) -> Column:
    """Round a number half to even and append its unit, e.g. '97.19%' or '1.5s'."""
    formatted = bround(value, scale).cast(f"decimal(38,{scale})").cast("string")
    return coalesce(concat(formatted, lit(unit)), lit(missing))


def format_amount(amount: Column) -> Column:
    """Format a monetary amount as '1,234.50'. Null displays as zero."""
    return format_number(coalesce(amount, lit(0)), 2)


def format_run_label(
    start_time: Column, status: Column, rows_raw: Column, run_id: Column
) -> Column:
    """Build a one-line label for a run in a dropdown, ending with the run ID."""
    row_count_text = concat(lit("rows_raw="), coalesce(rows_raw, lit(0)).cast("string"))
    return concat_ws(
        LABEL_SEPARATOR, format_timestamp(start_time), status, row_count_text, run_id
    )


def extract_run_id(label: Column) -> Column:
    return substring_index(label, LABEL_SEPARATOR, -1)
