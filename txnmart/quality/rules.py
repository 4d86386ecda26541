"""Ordered data quality rules for any DataFrame.

Each rule defines a pass condition and is evaluated independently; order only determines which failure is reported first.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from txnmart.operators.duplicates import duplicate_keys_lookup
from txnmart.operators.joins import (
    Lookup,
    all_not_null,
    key_exists_lookup_for_rows,
    apply_lookups,
)
from txnmart.operators.versions import get_current_versions

_helper_column_counter = count(1)


@dataclass(frozen=True, eq=False)
class Check:
    """A pass condition, where null counts as a failure. ``needs`` builds any required lookup from the batch.

    If that lookup depends only on the distinct non-null values of one column, ``values_of`` names that column.
    """

    passes: Column
    needs: Callable[[DataFrame], Lookup] | None = None
    values_of: str | None = None

    def only_if(self, condition: Column) -> "Check":
        """Return a copy of this check that always passes rows where ``condition`` is false or null."""
        return replace(self, passes=when(condition, self.passes).otherwise(True))


@dataclass(frozen=True)
class Rule:
    """A named check. The id must be a valid column name, and the name is used as the quarantine failure reason."""

    rule_id: str
    name: str
    check: Check

    @property
    def flag(self) -> str:
        """Name of this rule's flag column, which is true for passing rows."""
        return self.rule_id.lower()


def not_null(*columns: str) -> Check:
    """Check that all ``columns`` are non-null. Empty strings pass."""
    return Check(all_not_null(columns))


def strictly_between(column: str, lower_bound: object, upper_bound: object) -> Check:
    return Check((col(column) > lower_bound) & (col(column) < upper_bound))


def one_of(column: str, allowed_values: Iterable[object]) -> Check:
    return Check(col(column).isin(*allowed_values))


def not_after(column: str, cutoff: datetime) -> Check:
    return Check(col(column) <= cutoff)


def exists_in(column: str, master_df: DataFrame) -> Check:
    """Check that the value exists in the same column of ``master_df``, in any record version."""
    exists_col = _unique_helper_column("known")
    passes = isnotnull(column) & col(exists_col)
    return Check(
        passes,
        lambda batch_df: key_exists_lookup_for_rows(
            batch_df, master_df, column, exists_col
        ),
        values_of=column,
    )


def current_version_has(
    key: str, master_df: DataFrame, attribute: str, expected: object
) -> Check:
    """Check that ``attribute`` equals ``expected`` (a literal or column) in the latest master version for ``key``."""
    actual_col = _unique_helper_column(attribute)
    current_df = get_current_versions(master_df, key).select(
        key, col(attribute).alias(actual_col)
    )
    return Check(col(actual_col) == expected, lambda _: Lookup(current_df, (key,)))


def unique(*columns: str) -> Check:
    """Check that ``columns`` form a unique key in the batch. All rows sharing a key fail, and nulls compare equal."""
    count_col = _unique_helper_column("copies")
    return Check(
        col(count_col) == 1,
        lambda batch_df: duplicate_keys_lookup(batch_df, columns, count_col),
    )


def prepare_rules(
    batch_df: DataFrame, rules: Sequence[Rule], keys_df: DataFrame | None = None
) -> list[Rule]:
    """Return the rules with their lookups prebuilt from ``batch_df``, so this step can overlap with other work.

    ``keys_df`` is a smaller DataFrame with the values of some batch columns. Checks that need only those use it instead.
    """

    def prepare_rule(rule: Rule) -> Rule:
        lookup = rule.check.needs(
            keys_df
            if keys_df is not None and rule.check.values_of in keys_df.columns
            else batch_df
        )
        return replace(rule, check=Check(rule.check.passes, lambda _: lookup))

    return [prepare_rule(rule) if rule.check.needs else rule for rule in rules]


def get_rule_lookups(batch_df: DataFrame, rules: Sequence[Rule]) -> list[Lookup]:
    """Return the lookups required by ``rules``. Prepared rules reuse their prebuilt lookups."""
    return [rule.check.needs(batch_df) for rule in rules if rule.check.needs]


def evaluate_rules(
    batch_df: DataFrame,
    rules: Sequence[Rule],
    also: Sequence[Lookup] = (),
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Add a non-null pass/fail flag per rule, plus the ``rule_id`` and ``fail_reason`` of the first failed rule.

    The lookups in ``also`` are applied too; those that share a join key with a rule need no extra join.
    """
    flag_cols = {rule.flag for rule in rules if rule.flag.isidentifier()} - set(
        batch_df.columns
    )
    if not rules or len(flag_cols) != len(rules):
        raise ValueError(
            "Give at least one rule, each with an id that is a new, plain column name"
        )
    joined_df = apply_lookups(
        batch_df, [*get_rule_lookups(batch_df, rules), *also], sample_df
    )
    extra_cols = [name for lookup in also for name in lookup.adds]
    flag_exprs = [rule.check.passes.eqNullSafe(True).alias(rule.flag) for rule in rules]
    return with_first_failure(
        joined_df.select(*batch_df.columns, *extra_cols, *flag_exprs), rules
    )


def filter_passing_rows(
    batch_df: DataFrame, rules: Sequence[Rule], also: Sequence[Lookup] = ()
) -> DataFrame:
    """Return the clean rows of ``evaluate_rules``.

    Rules without a lookup are pushed down as scan filters; lookups are still built from the full batch.
    """
    prefiltered_df = batch_df.filter(
        reduce(
            and_,
            (rule.check.passes for rule in rules if not rule.check.needs),
            lit(True),
        )
    )
    return get_clean_rows(
        evaluate_rules(prefiltered_df, prepare_rules(batch_df, rules), also)
    )


def with_first_failure(flagged_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule_id`` and ``fail_reason`` for the first failed rule; both are null for clean rows."""
    failure_conditions = [(~col(rule.flag), rule) for rule in rules]
    return flagged_df.withColumns(
        {
            "rule_id": coalesce(
                *(when(failed, rule.rule_id) for failed, rule in failure_conditions)
            ),
            "fail_reason": coalesce(
                *(when(failed, rule.name) for failed, rule in failure_conditions)
            ),
        }
    )


def get_clean_rows(evaluated_df: DataFrame) -> DataFrame:
    return evaluated_df.filter(isnull("rule_id"))


def get_failed_rows(evaluated_df: DataFrame) -> DataFrame:
    return evaluated_df.filter(isnotnull("rule_id"))


def _unique_helper_column(prefix: str) -> str:
    """Generate a helper column name that is unique across checks, even those on the same columns."""
    return f"_{prefix}_{next(_helper_column_counter)}"
