"""Not-null, unique and foreign-key constraints, which Parquet does not enforce by itself."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from txnmart.operators.bounded import get_shuffle_partition_override
from txnmart.operators.frames import union_all
from txnmart.operators.joins import all_not_null, key_exists_lookup
from txnmart.scratch import materialize


class ConstraintViolation(ValueError):
    """Raised when rows violate constraints. ``violations`` maps each constraint name to its violating row count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            "; ".join(
                f"{count} row(s) break {name}" for name, count in violations.items()
            )
        )
        self.violations = violations


@dataclass(frozen=True)
class NotNull:
    """Violated by each row with a null in any of the columns."""

    name: str
    columns: Sequence[str]

    def tally(self, rows: DataFrame) -> DataFrame:
        return _count_violations(rows, lit(1), ~all_not_null(self.columns))


@dataclass(frozen=True)
class Unique:
    """Violated by every row with a duplicate key. As in SQL, keys that contain a null are never duplicates."""

    name: str
    columns: Sequence[str]

    def tally(self, rows: DataFrame) -> DataFrame:
        key_count = col("count")
        return _count_violations(
            rows.groupBy(*self.columns).count(),
            key_count,
            all_not_null(self.columns) & (key_count > 1),
        )


@dataclass(frozen=True)
class ForeignKey:
    """Violated by each row whose non-null value is missing from the same column of ``parent``."""

    name: str
    column: str
    parent: DataFrame

    def tally(self, rows: DataFrame) -> DataFrame:
        parent_keys = key_exists_lookup(self.parent, self.column, "_found").table
        key_counts = (
            rows.groupBy(self.column).count().join(parent_keys, self.column, "left")
        )
        return _count_violations(
            key_counts, col("count"), isnotnull(self.column) & isnull("_found")
        )


Constraint = NotNull | Unique | ForeignKey


def check_constraints(rows: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return one row per constraint with ``constraint_name``, ``checked_rows``, ``violating_rows`` and ``accepted``."""
    result_dfs = (
        constraint.tally(rows).select(
            lit(constraint.name).alias("constraint_name"), "*"
        )
        for constraint in constraints
    )
    return union_all(result_dfs).withColumn("accepted", col("violating_rows") == 0)


def enforce_constraints(rows: DataFrame, constraints: Sequence[Constraint]) -> int:
    """Return the row count, or raise ``ConstraintViolation`` if any row violates a constraint."""
    if not constraints:
        return rows.count()
    report = check_constraints(rows, constraints).collect()
    violations = {
        result.constraint_name: result.violating_rows
        for result in report
        if not result.accepted
    }
    if violations:
        raise ConstraintViolation(violations)
    return report[0].checked_rows


def enforce_keys(
    rows: DataFrame,
    not_null: NotNull,
    unique_keys: Sequence[Unique],
    expected_rows: int = 0,
) -> int:
    """Enforce not-null and unique constraints in a single scan and shuffle, and return the row count.

    Falls back to ``enforce_constraints`` to count violations only after one is detected. If ``expected_rows`` is too
    large for the session's shuffle partition count, each key gets a separate shuffle with more partitions.
    """
    agg_exprs = F.count("*").alias("rows"), count_if(
        ~all_not_null(not_null.columns)
    ).alias("incomplete")
    if unique_keys and (
        num_partitions := get_shuffle_partition_override(
            rows.sparkSession, expected_rows
        )
    ):
        key_count_dfs = (
            rows.repartition(num_partitions, *key.columns)
            .groupBy(*key.columns)
            .agg(*agg_exprs)
            for key in unique_keys
        )
        duplicates_df = union_all(
            counts_df.filter(col("rows") > 1).select("rows", "incomplete")
            for counts_df in key_count_dfs
        )
        results = rows.agg(*agg_exprs).collect() + duplicates_df.take(1)
    elif unique_keys:
        key_cols = sorted({name for key in unique_keys for name in key.columns})
        is_grand_total = (grouping_id() == 2 ** len(key_cols) - 1).alias("whole")
        counts_df = rows.groupingSets(
            [[], *(key.columns for key in unique_keys)], *key_cols
        ).agg(is_grand_total, *agg_exprs)
        results = (
            counts_df.filter(col("whole") | (col("rows") > 1))
            .select("rows", "incomplete")
            .take(2)
        )
    else:
        results = rows.agg(*agg_exprs).collect()
    if len(results) > 1 or any(result.incomplete for result in results):
        return enforce_constraints(rows, [not_null, *unique_keys])
    return sum(result.rows for result in results)


def write_if_valid(
    rows: DataFrame,
    constraints: Sequence[Constraint],
    write: Callable[[DataFrame], None],
) -> DataFrame:
    """Call ``write`` only if the rows satisfy all constraints. Always return the validation report."""
    report = materialize(check_constraints(rows, constraints))
    if report.filter(~col("accepted")).isEmpty():
        write(rows)
    return report


def _count_violations(
    df: DataFrame, row_count: Column, is_violation: Column
) -> DataFrame:
    return df.agg(
        zeroifnull(F.sum(row_count)).alias("checked_rows"),
        zeroifnull(F.sum(when(is_violation, row_count))).alias("violating_rows"),
    )
