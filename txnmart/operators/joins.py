"""Joins between a large, skewed table and lookup tables that have one row per key.

A lookup table is broadcast if it is small enough, if necessary after pruning it to the referenced keys. Otherwise both
sides are shuffled and hot keys are salted. Pruning and salting each scan the input, so materialize it first if it is
expensive to compute.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    assert_true,
    avg,
    bit_count,
    bit_or,
    broadcast,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from txnmart.operators.frames import union_all
from txnmart.operators.sieve import sift
from txnmart.operators.skew import (
    ORIGIN_COLUMN,
    fits_broadcast,
    null_safe_join,
    salted_join,
    sample_keys,
    with_origin,
)
from txnmart.scratch import materialize

# Rows with a null join key bypass the shuffle if they make up at least this fraction of the input. The bypass costs a
# second scan, which is not worth it for a few nulls.
NULL_BYPASS_FRACTION = 0.05
# Two lookups are merged if there are, on average, at least this many rows per distinct key pair.
MIN_ROWS_PER_KEY_PAIR = 4
# Pruning a table to the referenced ids costs two shuffles, so it only pays off if less than this fraction remains.
MAX_PRUNE_FRACTION = 1 / 3


@dataclass(frozen=True)
class Lookup:
    """A table with one row per key, whose non-key columns are added to matching rows.

    Unmatched rows get the defaults in ``otherwise``, or null. ``ids`` marks a table, such as a master or a dimension,
    that has no null keys and may contain many unreferenced ones; ``cut`` means those have already been pruned. Set
    ``rare`` if few rows are expected to match, so that the rest can bypass the shuffle.
    """

    table: DataFrame
    keys: tuple[str, ...]
    otherwise: Mapping[str, object] = field(default_factory=dict)
    ids: bool = False
    cut: bool = False
    rare: bool = False

    @property
    def adds(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.keys]


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the file scan."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` with null-safe equality. ``how`` must be inner or a left join type."""
    return _join_tables(rows, {tuple(keys): table}, how)


def apply_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], sample: DataFrame | None = None
) -> DataFrame:
    """Apply several lookups, first combining those with the same keys so that ``rows`` is joined once per join key.

    Passing a ``sample`` from ``build_shared_sample`` skips the scan for hot keys and does not affect the result.
    """
    column_counts = Counter(
        [*rows.columns, *(name for lookup in lookups for name in lookup.adds)]
    )
    if duplicate_columns := [
        name for name, count in column_counts.items() if count > 1
    ]:
        raise ValueError(
            f"Lookups would add {', '.join(duplicate_columns)} a second time"
        )
    tables_by_keys, defaults = defaultdict(list), {}
    for lookup in lookups:
        tables_by_keys[lookup.keys].append(prune_lookup(lookup, rows).table)
        defaults.update(lookup.otherwise)
    tables = {
        keys: group[0] if len(group) == 1 else _combine_lookup_tables(group, keys)
        for keys, group in tables_by_keys.items()
    }
    non_null_keys = tables.keys() - {
        lookup.keys for lookup in lookups if not lookup.ids
    }
    selective_keys = tables.keys() - {
        lookup.keys for lookup in lookups if not lookup.rare
    }
    joined = _join_tables(
        rows, tables, "left", non_null_keys, selective_keys, hashed=True, sample=sample
    )
    return joined.fillna(defaults) if defaults else joined


def build_shared_sample(
    rows: DataFrame, lookups: Sequence[Lookup], extra_keys: Iterable[str]
) -> DataFrame | None:
    """Sample the join keys for hot key detection, or return None if every lookup can be broadcast.

    The sample can be reused for later lookups on ``extra_keys`` over a subset of the rows.
    """
    shuffle_keys = {
        key
        for lookup in lookups
        if not fits_broadcast(lookup.table)
        for key in lookup.keys
    }
    return (
        sample_keys(rows, sorted(shuffle_keys.union(extra_keys)))
        if shuffle_keys
        else None
    )


def prune_lookup(lookup: Lookup, rows: DataFrame) -> Lookup:
    """Prune an id lookup that is too large to broadcast to the ids in ``rows``. Return other lookups unchanged."""
    if not lookup.ids or lookup.cut or fits_broadcast(lookup.table):
        return lookup
    referenced_keys = materialize(distinct_keys(rows, lookup.keys))
    return replace(
        lookup,
        table=materialize(
            lookup.table.join(referenced_keys, list(lookup.keys), "left_semi")
        ),
        cut=True,
    )


def merge_lookup_pair(
    first: Lookup,
    second: Lookup,
    rows: DataFrame,
    key_source: DataFrame,
    distinct: bool = False,
    row_count: int | None = None,
) -> list[Lookup]:
    """Merge two lookups into one on their composite key if that saves a shuffle; otherwise return both.

    Merging helps when neither table can be broadcast and there are far fewer key pairs than rows. The pairs are read
    from ``key_source``, which is ``rows`` or any smaller DataFrame containing all of its pairs. Set ``distinct`` if
    they are already deduplicated. Passing a known ``row_count`` saves a scan of ``rows``.
    """
    if fits_broadcast(first.table) or fits_broadcast(second.table):
        return [first, second]
    keys = (*first.keys, *second.keys)
    pairs = (
        key_source.select(*keys)
        if distinct
        else materialize(distinct_keys(key_source, keys, drop_null=False))
    )
    cardinalities = (
        approx_count_distinct(struct(*lookup.keys)) for lookup in (first, second)
    )
    pair_count, first_key_count, second_key_count = pairs.agg(
        F.count("*"), *cardinalities
    ).first()
    lookups = [
        _prune_lookup_if_selective(first, pairs, first_key_count),
        _prune_lookup_if_selective(second, pairs, second_key_count),
    ]
    if any(fits_broadcast(lookup.table) for lookup in lookups):
        return lookups
    if pair_count * MIN_ROWS_PER_KEY_PAIR > (
        rows.count() if row_count is None else row_count
    ):
        return lookups
    return [Lookup(materialize(apply_lookups(pairs, lookups)), keys)]


def distinct_keys(
    rows: DataFrame, keys: Sequence[str], drop_null: bool = True
) -> DataFrame:
    """Return the distinct keys of ``rows``, by default excluding those that contain a null."""
    return (
        (rows.filter(all_not_null(keys)) if drop_null else rows)
        .select(*keys)
        .distinct()
    )


def key_exists_lookup(parent: DataFrame, key: str, flag: str) -> Lookup:
    """Build a lookup whose ``flag`` column indicates whether a key exists in ``parent``, which may have duplicates."""
    return Lookup(
        distinct_keys(parent, [key]).withColumn(flag, lit(True)),
        (key,),
        {flag: False},
        ids=True,
    )


def key_exists_lookup_for_rows(
    rows: DataFrame, parent: DataFrame, key: str, flag: str
) -> Lookup:
    """Build a ``key_exists_lookup`` for the non-null keys of ``rows``.

    If the parent keys are too large to broadcast, the lookup holds the few missing keys instead.
    """
    exists_lookup = key_exists_lookup(parent, key, flag)
    if fits_broadcast(exists_lookup.table):
        return exists_lookup
    referenced_keys = materialize(distinct_keys(rows, [key]))
    parent_keys = (
        parent.select(key).join(referenced_keys, key, "left_semi")
        if fits_broadcast(referenced_keys)
        else parent.select(key)
    )
    missing_keys = materialize(
        referenced_keys.join(parent_keys.distinct(), key, "left_anti")
    )
    return Lookup(
        missing_keys.withColumn(flag, lit(False)),
        (key,),
        {flag: True},
        ids=True,
        cut=True,
        rare=True,
    )


def with_exists_flag(
    rows: DataFrame, parent: DataFrame, key: str, flag: str = "found"
) -> DataFrame:
    """Flag whether each row's key exists in ``parent``, without duplicating rows. Null keys never match."""
    return apply_lookups(rows, [key_exists_lookup(parent, key, flag)])


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, treating nulls as equal."""
    return lookup_join(
        rows, distinct_keys(other, keys, drop_null=False), keys, "left_anti"
    )


def _prune_lookup_if_selective(
    lookup: Lookup, key_source: DataFrame, key_count: int
) -> Lookup:
    """Apply ``prune_lookup`` if few keys are referenced; otherwise materialize the table so its true size is known."""
    if not lookup.ids or lookup.cut:
        return lookup
    if key_count < MAX_PRUNE_FRACTION * lookup.table.count():
        return prune_lookup(lookup, key_source)
    return replace(lookup, table=materialize(lookup.table), cut=True)


def _join_tables(
    rows: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    how: str,
    non_null_keys: Iterable[tuple[str, ...]] = (),
    selective_keys: Iterable[tuple[str, ...]] = (),
    hashed: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    large_tables = {
        keys: table for keys, table in tables.items() if not fits_broadcast(table)
    }
    if large_tables:
        shuffle_keys = {key for keys in large_tables for key in keys}
        if sample is None or not shuffle_keys.issubset(sample.columns):
            sample = sample_keys(rows, sorted(shuffle_keys))
        unmatched = []
        if all(keys in selective_keys for keys in large_tables):
            (rows, *unmatched), non_null_keys = sift(rows, large_tables), ()
        sparse_keys = [
            keys
            for keys in large_tables
            if keys in non_null_keys
            and _null_key_fraction(sample, keys) >= NULL_BYPASS_FRACTION
        ]
        for keys in sparse_keys:
            keyed_rows, null_key_rows = (
                with_origin(rows.filter(condition))
                for condition in (all_not_null(keys), ~all_not_null(keys))
            )
            rows = union_all(
                [
                    salted_join(
                        keyed_rows, large_tables[keys], keys, sample, how, hashed
                    ),
                    null_key_rows,
                ]
            )
        for keys, table in large_tables.items():
            if keys not in sparse_keys:
                rows = salted_join(with_origin(rows), table, keys, sample, how, hashed)
        rows = union_all([rows.drop(ORIGIN_COLUMN), *unmatched])
    for keys, table in tables.items():
        if keys not in large_tables:
            rows = null_safe_join(rows, broadcast(table), keys, how)
    return rows


def _null_key_fraction(sample: DataFrame, keys: Sequence[str]) -> float:
    return sample.agg(zeroifnull(avg((~all_not_null(keys)).cast("int")))).first()[0]


def _combine_lookup_tables(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join the tables using an aggregation, whose size Spark estimates far better than a join's."""
    unioned = union_all(
        table.withColumn("_table", lit(1 << index))
        for index, table in enumerate(tables)
    )
    columns = (
        F.max(name).alias(name) for name in unioned.drop(*keys, "_table").columns
    )
    is_unique_per_table = F.count("*") == bit_count(bit_or("_table"))
    uniqueness_check = assert_true(
        is_unique_per_table,
        f"A lookup on {', '.join(keys)} has several rows for one key",
    )
    return (
        unioned.groupBy(*keys)
        .agg(*columns, uniqueness_check.alias("_error"))
        .filter(isnull("_error"))
        .drop("_error")
    )
