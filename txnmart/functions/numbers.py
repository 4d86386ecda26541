"""Ratios and rates. Rounded results use decimal division, because floating-point error can misround ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

_COUNT_TYPE = "decimal(19,0)"
_PERCENT_TYPE = "decimal(5,2)"


def fill_default(
    value: Column, default: object = 0, data_type: str = "bigint"
) -> Column:
    """Cast ``value`` to ``data_type``, falling back to ``default`` if it is null or the cast fails."""
    return coalesce(value.try_cast(data_type), lit(default).cast(data_type))


def exact_percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` for two counts as an unrounded decimal, or null if ``whole`` is 0."""
    return try_divide(part.cast(_COUNT_TYPE) * 100, whole.cast(_COUNT_TYPE))


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up to two decimal places."""
    return F.round(exact_percent(part, whole), 2).cast(_PERCENT_TYPE)


def is_failed(status_col: str = "status") -> Column:
    """Return whether a transaction's business status is 'failed'. A null status does not count as a failure."""
    return col(status_col).eqNullSafe("failed")


def fail_rate_pct(status_col: str = "status") -> Column:
    """Aggregate: the percentage of a group's transactions that failed."""
    return rounded_percent(count_if(is_failed(status_col)), count("*"))


def fail_ratio(failures: Column, total: Column) -> Column:
    """Return a rule's failure ratio at its stored precision: rounded to six decimal places, then to three."""
    ratio = try_divide(failures.cast(_COUNT_TYPE), total.cast(_COUNT_TYPE))
    return F.round(F.round(ratio, 6), 3).cast("decimal(6,3)")


def ratio_as_percent(ratio: Column) -> Column:
    return (ratio * 100).cast(_PERCENT_TYPE)
