"""Tests for the generic operators. Non-trivial algorithms are compared with brute-force implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, when, xxhash64

from tests.support import (
    parse_utc,
    make_df_from_columns,
    collect_records,
    settings,
    values,
)
from txnmart.operators import sampling
from txnmart.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    NotNull,
    Unique,
    enforce_constraints,
)
from txnmart.operators.duplicates import with_key_count, find_duplicates_within_window
from txnmart.operators.frames import conform_schema
from txnmart.operators.graph import connected_components, build_edges_by_token
from txnmart.operators.joins import (
    Lookup,
    apply_lookups,
    with_exists_flag,
    null_safe_anti_join,
)
from txnmart.operators.merge import assign_surrogate_keys, update_where, upsert
from txnmart.operators.ordered import (
    aggregate_preceding_rows,
    running_max,
    index_by_hash,
    with_global_row_number,
    running_sum,
    with_previous_row,
)
from txnmart.operators.versions import SHORT_HISTORY, as_of_join, get_latest_per_key
from txnmart.schemas import LONG, TEXT, columns

START = parse_utc("2026-01-01")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data spans all shuffle partitions, as large data would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_conform_schema_matches_by_name_and_fills_defaults(spark):
    schema = columns((), a=LONG, b=TEXT, c=LONG)
    df = make_df_from_columns(spark, extra=[1, 2], a=["5", "five"])
    assert values(conform_schema(df, schema, {"c": 0}, lenient=True)) == [
        (5, None, 0),
        (None, None, 0),
    ]
    with pytest.raises(PySparkException):
        conform_schema(df, schema).collect()


def test_exists_flag_ignores_duplicate_parent_keys_and_never_matches_null(spark):
    df = make_df_from_columns(spark, key=["a", "a", "", None])
    parent_df = make_df_from_columns(spark, key=["a", "a", None])
    assert values(with_exists_flag(df, parent_df, "key")) == [
        ("", False),
        ("a", True),
        ("a", True),
        (None, False),
    ]
    assert values(null_safe_anti_join(df, parent_df, ["key"]), "key") == [""]


def test_lookups_on_same_join_key_stay_independent_when_combined(spark):
    size_lookup = Lookup(
        make_df_from_columns(spark, key=[1, 2], size=[10, None]),
        ("key",),
        otherwise={"size": 0},
    )
    name_lookup = Lookup(
        make_df_from_columns(spark, key=[2, 3], name=["b", "c"]), ("key",)
    )
    joined_df = apply_lookups(
        make_df_from_columns(spark, key=[1, 2, 3, None]), [size_lookup, name_lookup]
    )
    assert values(joined_df) == [
        (1, 10, None),
        (2, 0, "b"),
        (3, 0, "c"),
        (None, 0, None),
    ]
    with pytest.raises(ValueError, match="size"):
        apply_lookups(joined_df, [size_lookup])


def test_key_count_treats_nulls_as_equal_and_distinct_from_empty_strings(spark):
    df = make_df_from_columns(spark, a=[None, None, "", "x"], b=["x", "x", "x", None])
    assert values(with_key_count(df, ["a", "b"])) == [
        ("", "x", 1),
        ("x", None, 1),
        (None, "x", 2),
        (None, "x", 2),
    ]


def test_duplicates_within_window_match_brute_force(spark):
    rng = random.Random(1)
    window = timedelta(seconds=2)
    times = [
        parse_utc("1969-12-31 23:58") + timedelta(seconds=rng.randrange(600) / 2)
        for _ in range(500)
    ] + [None] * 2
    keys = rng.choices(["hot", "hot", "hot", "cold", None], k=len(times))
    events = [event for event in zip(keys, times) if None not in event]

    expected = []
    for key, time in events:
        earlier_times = [
            other_time
            for other_key, other_time in events
            if other_key == key and time - window <= other_time < time
        ]
        if earlier_times:
            expected.append((key, time, len(earlier_times), max(earlier_times)))
    assert values(
        find_duplicates_within_window(
            make_df_from_columns(spark, key=keys, time=times), ["key"], "time", window
        )
    ) == sorted(expected)


def test_running_aggregates_and_previous_row_carry_across_partitions(
    spark, many_partitions
):
    rng = random.Random(2)
    keys = rng.choices(["a", "hot", "z", None], weights=[1, 6, 1, 4], k=400)
    amounts = [rng.choice([None, None, rng.randint(-50, 50)]) for _ in keys]
    df = make_df_from_columns(spark, step=list(range(400)), key=keys, amount=amounts)
    preceding_amounts = [
        [amounts[index] for index in range(step) if keys[index] == key]
        for step, key in enumerate(keys)
    ]
    non_null_amounts = [
        [amount for amount in preceding if amount is not None]
        for preceding in preceding_amounts
    ]

    aggregated_df = aggregate_preceding_rows(
        df,
        ["key"],
        ["step"],
        total=running_sum(col("amount")),
        top=running_max(col("amount")),
    )
    expected = [
        (step, sum(preceding), max(preceding, default=None))
        for step, preceding in enumerate(non_null_amounts)
    ]
    assert values(aggregated_df, "step", "total", "top") == expected

    lagged_df = with_previous_row(df, ["key"], ["step"], ["amount"])
    expected = [
        (step, preceding[-1] if preceding else None)
        for step, preceding in enumerate(preceding_amounts)
    ]
    assert values(lagged_df, "step", "previous.amount") == expected


def test_rows_are_numbered_without_gaps(spark, many_partitions):
    names = [f"name {number}" for number in range(3000)]
    df = make_df_from_columns(spark, name=names)
    assert values(with_global_row_number(df, ["name"]), "row_no", "name") == list(
        enumerate(sorted(names), start=1)
    )

    indexed_rows = values(index_by_hash(df, "name", "index"), "index", "name")
    assert [index for index, _ in indexed_rows] == list(range(3000))
    assert indexed_rows == values(
        index_by_hash(df.repartition(3), "name", "index"), "index", "name"
    )


def test_latest_per_key_returns_entire_row_and_breaks_ties_by_smallest_row(spark):
    old_time = START
    new_time = START + timedelta(microseconds=1)
    versions_df = make_df_from_columns(
        spark,
        key=[1, 1, 2, 2, 2],
        name=["kept?", None, None, "b", "B"],
        ingestion_time=[old_time, new_time, new_time, new_time, new_time],
    )
    assert values(get_latest_per_key(versions_df, ["key"])) == [
        (1, None, new_time),
        (2, "B", new_time),
    ]


def test_as_of_join_handles_short_and_long_histories(spark, many_partitions):
    rng = random.Random(3)
    history_lengths = {
        "one": 1,
        "short": SHORT_HISTORY,
        "long": SHORT_HISTORY + 1,
        "longer": 300,
        None: 5,
    }
    history = [
        (key, START + timedelta(seconds=second), rng.choice([None, second]))
        for key, length in history_lengths.items()
        for second in rng.sample(range(400), length)
    ]
    events = [
        (key, START + timedelta(seconds=rng.randrange(-9, 420)))
        for key in [*history_lengths, "unknown"] * 80
    ]
    events += [("long", None), ("short", None), *events[:20]]

    def get_expected_version(key, time):
        candidates = [
            (version_time, state)
            for version_key, version_time, state in history
            if key and time and version_key == key and version_time <= time
        ]
        return max(candidates, default=(None, None))

    versions_df = make_df_from_columns(
        spark, **dict(zip(["key", "ingestion_time", "state"], map(list, zip(*history))))
    )
    events_df = make_df_from_columns(
        spark, **dict(zip(["key", "time"], map(list, zip(*events))))
    )
    joined_rows = values(
        as_of_join(events_df, versions_df, "key", "time", ["state"]),
        "key",
        "time",
        "version.*",
    )
    assert Counter(joined_rows) == Counter(
        (*event, *get_expected_version(*event)) for event in events
    )


def test_upsert_overwrites_with_nulls_keeps_preserved_columns_and_is_idempotent(spark):
    target_df = make_df_from_columns(
        spark, key=[1, 2], value=["a", "b"], born=[10, None], own=["x", "y"]
    )
    source_df = make_df_from_columns(
        spark, key=[2, 3], value=[None, "c"], born=[99, 99]
    )
    upserted_df = upsert(target_df, source_df, ["key"], preserve=["born"])
    assert values(upserted_df) == [
        (1, "a", 10, "x"),
        (2, None, None, "y"),
        (3, "c", 99, None),
    ]
    assert values(upsert(upserted_df, source_df, ["key"], preserve=["born"])) == values(
        upserted_df
    )


def test_update_where_evaluates_conditions_on_original_rows(spark):
    state = col("state")
    df = make_df_from_columns(spark, key=[1, 2, 3], state=["on", "off", None])
    swapped_df = update_where(
        df, (state == "on", {"state": "off"}), (state == "off", {"state": "on"})
    )
    assert values(swapped_df) == [(1, "off"), (2, "on"), (3, None)]


def test_new_surrogate_keys_are_unique_above_offset_and_independent_of_partitioning(
    spark,
):
    df = spark.range(20_000).withColumn("sk", when(col("id") % 3 == 0, col("id")))
    sk_by_id = dict(values(assign_surrogate_keys(df, "sk", "id", above=2**62)))
    assert all(
        sk == key if key % 3 == 0 else sk > 2**62 for key, sk in sk_by_id.items()
    )
    assert len(set(sk_by_id.values())) == 20_000
    assert max(sk_by_id.values()) < 2**62 + 20_000
    assert sk_by_id == dict(
        values(assign_surrogate_keys(df.repartition(3), "sk", "id", above=2**62))
    )


def test_constraints_count_every_violating_row(spark):
    df = make_df_from_columns(spark, key=["a", "a", "b", None, None, None])
    parent_df = make_df_from_columns(spark, key=["a", "a", None])
    constraints = [
        NotNull("filled", ["key"]),
        Unique("once", ["key"]),
        ForeignKey("known", "key", parent_df),
    ]
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(df, constraints)
    assert exc_info.value.violations == {"filled": 3, "once": 2, "known": 1}
    assert enforce_constraints(make_df_from_columns(spark, key=["a"]), constraints) == 1


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1500, leaf) for leaf in range(1000, 1200)]
    other_edges = [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
        (5000, None),
    ]
    nodes, neighbours = zip(*chain_edges, *star_edges, *other_edges)
    components_df = connected_components(
        make_df_from_columns(spark, node=list(nodes), other=list(neighbours))
    )

    expected_components = [
        range(301),
        [*range(1000, 1200), 1500],
        [2000, 2001, 2002],
        [3000, 3001],
    ]
    assert values(components_df) == [
        (node, component[0], len(component))
        for component in expected_components
        for node in component
    ]


def test_shared_token_produces_star_graph_instead_of_all_pairs(spark):
    node_tokens_df = spark.range(500).select(
        col("id").alias("node"), least("id", lit(1)).alias("token")
    )
    assert values(build_edges_by_token(node_tokens_df, ["token"])) == [
        (node, 1) for node in range(1, 500)
    ]


def test_row_ids_distinguish_duplicate_rows_and_null_positions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 10)
    row_counts = {
        ("hot", "x"): 95,
        ("block", "x"): 10,
        ("blocks", "x"): 20,
        ("x", None): 1,
        (None, "x"): 1,
    }
    a_values, b_values = zip(*Counter(row_counts).elements())
    rows_with_ids = collect_records(
        sampling.with_row_ids(
            make_df_from_columns(spark, a=list(a_values), b=list(b_values))
        )
    )
    assert Counter((row["a"], row["b"]) for row in rows_with_ids) == row_counts
    assert len({row[sampling.ROW_ID] for row in rows_with_ids}) == len(a_values)


@pytest.mark.parametrize(
    ("rate", "count"), [(0, 0), (0.0001, 0), (0.29, 870), (0.57, 1710), (1, 3000)]
)
def test_exact_sample_selects_lowest_hashes_over_multiple_passes(
    spark, monkeypatch, rate, count
):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "MAX_SORTED_CANDIDATES", 20)
    df = spark.range(3000).select(xxhash64("id").alias("draw"))
    sampled_df = df.filter(sampling.exact_sample_condition(df, col("draw"), rate))
    assert values(sampled_df, "draw") == values(df, "draw")[:count]


def test_sample_from_pool_is_uniform_and_returns_null_for_empty_pool(spark):
    df = spark.range(6000)
    pool_df = make_df_from_columns(spark, prize=["a", "b", "c"])
    sample_counts = Counter(
        values(sampling.sample_from_pool(df, pool_df, "prize", xxhash64("id")), "prize")
    )
    assert sample_counts == pytest.approx(dict.fromkeys("abc", 2000), rel=0.1)
    assert (
        values(
            sampling.sample_from_pool(df, pool_df.limit(0), "prize", xxhash64("id")),
            "prize",
        )
        == [None] * 6000
    )
