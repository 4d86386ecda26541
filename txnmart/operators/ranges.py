"""Compact range predicates that cover a set of keys, for data skipping with Parquet statistics."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

# Maximum number of ranges in the predicate. More would make the scan's generated code too large to compile.
MAX_KEY_RANGES = 24
# Keys are first grouped by prefix into at most this many ranges, ignoring progressively longer suffixes.
MAX_RUNS = 10_000
_IGNORED_SUFFIX_LENGTHS = (3, 6, 12, 24, 1 << 30)


def covering_ranges(keys: DataFrame, columns: Sequence[str]) -> Column:
    """Build a range predicate that matches all ``keys`` containing no nulls, and few other rows.

    Ranges are split where adjacent keys are least similar. An outlier therefore adds one narrow range, whereas a
    single min/max filter would include everything in between.
    """
    timestamp_columns = {
        name
        for name in columns
        if isinstance(keys.schema[name].dataType, TimestampType)
    }
    ranges = _find_key_ranges(
        keys.dropna(subset=list(columns)).withColumns(
            {name: unix_micros(name) for name in timestamp_columns}
        ),
        columns,
    )
    if not ranges:
        return lit(False)
    split_candidates = sorted(
        range(1, len(ranges)),
        key=lambda after: _key_similarity(ranges[after - 1][1], ranges[after][0]),
    )
    boundaries = [0, *sorted(split_candidates[: MAX_KEY_RANGES - 1]), len(ranges)]

    def build_range_predicate(low: tuple, high: tuple) -> Column:
        # Columns after the first one where the bounds differ can take any value, so leave them unconstrained.
        column_bounds = list(zip(columns, low, high))[
            : len(commonprefix([low, high])) + 1
        ]
        return reduce(
            and_,
            (
                col(name).between(*(to_literal(name, bound) for bound in bounds))
                for name, *bounds in column_bounds
            ),
        )

    def to_literal(name: str, value: object) -> Column:
        return timestamp_micros(lit(value)) if name in timestamp_columns else lit(value)

    groups = (ranges[start:end] for start, end in pairwise(boundaries))
    return reduce(
        or_,
        (
            build_range_predicate(group[0][0], max(high for _, high in group))
            for group in groups
        ),
    )


def _find_key_ranges(
    keys: DataFrame, columns: Sequence[str]
) -> list[tuple[tuple, tuple]]:
    """Group the keys by prefix and return each group's minimum and maximum key, in ascending order."""
    last_column = col(columns[-1]).cast("string")
    groupings = [
        [*columns[:-1], left(last_column, length(last_column) - suffix_length)]
        for suffix_length in _IGNORED_SUFFIX_LENGTHS
    ]
    for grouping in groupings:
        bounds = (
            keys.groupBy(*grouping)
            .agg(F.min(columns[-1]), F.max(columns[-1]))
            .limit(MAX_RUNS + 1)
            .collect()
        )
        if len(bounds) <= MAX_RUNS:
            return sorted(
                ((*leading, low), (*leading, high)) for *leading, _, low, high in bounds
            )
    return [
        tuple(
            map(
                tuple,
                keys.agg(F.min(struct(*columns)), F.max(struct(*columns))).first(),
            )
        )
    ]


def _key_similarity(before: tuple, after: tuple) -> tuple[int, int]:
    """Score two keys by their number of equal leading columns, then by how short their differing suffix is."""
    last_values = str(before[-1]), str(after[-1])
    return len(commonprefix([before, after])), len(commonprefix(last_values)) - max(
        map(len, last_values)
    )
