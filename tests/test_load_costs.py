"""Tests for the shuffle, sort and write costs of load steps on large tables. All test data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    greatest,
    length,
    lit,
    nullif,
    sha2,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df_from_columns,
    settings,
    values,
)
from txnmart.defaults import AS_OF, RUN_ID
from txnmart.operators import duplicates, positions, sieve, skew
from txnmart.operators.frames import conform_schema
from txnmart.operators.joins import Lookup, distinct_keys, apply_lookups
from txnmart.operators.ranges import covering_ranges
from txnmart.plans import release
from txnmart.plans.dimensions import ACCOUNT, DIMENSIONS, get_batch_ids, merge_dimension
from txnmart.plans.fact import with_business_ids, with_surrogate_keys
from txnmart.quality.rules import (
    Rule,
    evaluate_rules,
    exists_in,
    get_failed_rows,
    unique,
)
from txnmart.schemas import FACT, LONG, RAW_TRANSACTIONS, TEXT, TableSpec, columns
from txnmart.scratch import materialize
from txnmart.sources.table import Table
from txnmart.sources.tables import DataFrameTableProvider

KEYED_TABLE_SPEC = TableSpec(
    "mart",
    "keyed",
    columns({"id"}, id=LONG, note=TEXT),
    unique=(("id",),),
    sorted_by=("id",),
)


@pytest.fixture
def nothing_fits_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def find_shuffle_joins(df) -> list[str]:
    return re.findall("ShuffledHashJoin|SortMergeJoin", get_final_plan(df))


@pytest.mark.parametrize(
    ("max_blocks", "shuffles"), [(positions.MAX_BROADCAST_BLOCKS, 0), (1, 1)]
)
def test_merge_finds_replaced_rows_by_position(
    spark, tmp_path, nothing_fits_broadcast, monkeypatch, max_blocks, shuffles
):
    monkeypatch.setattr(positions, "MAX_BROADCAST_BLOCKS", max_blocks)
    monkeypatch.setattr("txnmart.files.ROWS_PER_GROUP", 1000)
    table = Table(spark, str(tmp_path / "100% odd+näme"), KEYED_TABLE_SPEC)
    replaced = []
    table.merge(spark.range(20_000).withColumn("note", lit("old")))
    updates_df = spark.range(3000, 21_000, 9).withColumn("note", lit("new"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        table.merge(
            updates_df,
            keep_replaced=lambda df: replaced.append(
                (len(find_shuffle_joins(df)), values(df))
            ),
        )
    assert replaced == [(shuffles, [(key, "old") for key in range(3000, 20_000, 9)])]
    expected = dict.fromkeys(range(20_000), "old") | dict.fromkeys(
        range(3000, 21_000, 9), "new"
    )
    assert values(table.read()) == sorted(expected.items())


@pytest.fixture
def dimensions(spark) -> DataFrameTableProvider:
    """Return dimension tables that map surrogate keys 0 to 9 to business IDs '0' to '9'."""
    keys_df = spark.range(10, numPartitions=1).select("id", col("id").cast("string"))
    return DataFrameTableProvider(
        spark, {dim.table: keys_df.toDF(dim.surrogate, dim.key) for dim in DIMENSIONS}
    )


def make_surrogate_key_data(spark, customers: int):
    """Build rows with matched, unmatched and null keys. With ``customers=12``, each account has one customer."""
    key_columns = (
        nullif(col("id") % cardinality, lit(null_key))
        for null_key, cardinality in enumerate([12, customers, 5, 4])
    )
    return (
        spark.range(600, numPartitions=2)
        .select(*key_columns)
        .toDF(*(dim.surrogate for dim in DIMENSIONS))
    )


@pytest.mark.parametrize(("customers", "shuffles"), [(12, 1), (49, 2)])
def test_account_and_customer_lookups_share_shuffle_when_pair_cardinality_is_low(
    spark, nothing_fits_broadcast, dimensions, customers, shuffles
):
    fact_df = make_surrogate_key_data(spark, customers)
    joined_df = with_business_ids(fact_df, dimensions)
    assert (
        len(
            re.findall(
                r"(ShuffledHash|SortMerge)Join.*(account|customer)_sk",
                get_final_plan(joined_df),
            )
        )
        == shuffles
    )
    expected_ids = {
        dim.key: when(col(dim.surrogate) < 10, col(dim.surrogate).cast("string"))
        for dim in DIMENSIONS
    }
    assert_same_rows(
        joined_df.select(*fact_df.columns, *expected_ids).toArrow(),
        fact_df.withColumns(expected_ids).toArrow(),
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).select("id", (-col("id")).alias("other"))
    candidates_df, unmatched_df = sieve.sift(
        df, {("id",): df.filter("id < 100"), ("other",): df.filter("id >= 19900")}
    )
    candidate_ids = values(candidates_df, "id")
    assert {*range(100), *range(19_900, 20_000)} <= set(candidate_ids) and len(
        candidate_ids
    ) < 220
    assert sorted(candidate_ids + values(unmatched_df, "id")) == list(range(20_000))


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [("1", "1L"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_bloom_filter_keeps_equal_keys_that_hash_differently(spark, ours, theirs):
    df, lookup_df = (spark.sql(f"SELECT {key} AS key") for key in (ours, theirs))
    assert [split_df.count() for split_df in sieve.sift(df, {("key",): lookup_df})] == [
        1,
        0,
    ]


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_rare_lookup_is_exact_even_with_saturated_bloom_filter(
    spark, nothing_fits_broadcast, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    keys = [*range(1000), 7, None, None]
    lookup_keys = [*range(0, 200, 7), None]
    lookup_df = make_df_from_columns(spark, key=lookup_keys).withColumn(
        "found", lit(True)
    )
    joined_df = apply_lookups(
        make_df_from_columns(spark, key=keys),
        [Lookup(lookup_df, ("key",), {"found": False}, rare=True)],
    )
    assert "Union" in get_final_plan(joined_df)
    assert values(joined_df) == values(
        make_df_from_columns(
            spark, key=keys, found=[key in lookup_keys for key in keys]
        )
    )


def test_release_quarantine_does_not_shuffle_unrelated_facts(
    spark, warehouse, monkeypatch
):
    fact_df = spark.range(1000).select(
        col("id").cast("string").alias("txn_id"), lit("CC").alias("source_system")
    )
    warehouse.table(FACT).merge(fact_df)
    split_sizes = []

    def spy_sift(df, tables):
        splits = sieve.sift(df, tables)
        split_sizes.extend(split_df.count() for split_df in splits)
        return splits

    monkeypatch.setattr(release, "sift", spy_sift)
    release.release_quarantine(warehouse)
    assert split_sizes == [0, 1000]


@pytest.mark.parametrize(
    ("room", "join"), [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_uses_sort_merge_join_only_when_table_exceeds_hash_join_limit(
    spark, nothing_fits_broadcast, monkeypatch, room, join
):
    monkeypatch.setattr(skew, "HASHED_BYTES_PER_PARTITION", room)
    lookup_df = materialize(
        make_df_from_columns(spark, id=[1, 5], found=["one", "five"])
    )
    joined_df = apply_lookups(spark.range(3), [Lookup(lookup_df, ("id",))])
    assert find_shuffle_joins(joined_df) == [join]
    assert values(joined_df) == [(0, None), (1, "one"), (2, None)]


def test_valid_rows_are_not_shuffled(spark, nothing_fits_broadcast):
    df = spark.range(2000, numPartitions=1).select(
        "id", greatest("id", lit(1)).alias("key")
    )
    rules = [
        Rule("X1", "Known", exists_in("id", spark.range(1999))),
        Rule("X2", "Once", unique("key")),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        evaluated_df = materialize(
            evaluate_rules(df, rules).withColumn("task", spark_partition_id())
        )
    assert values(get_failed_rows(evaluated_df), "id", "rule_id") == [
        (0, "X2"),
        (1, "X2"),
        (1999, "X1"),
    ]
    partition_ids = values(evaluated_df.filter("rule_id IS NULL"), "task")
    assert len(partition_ids) == 1997 and len(set(partition_ids)) == 1


def test_batch_ids_resolve_account_and_customer_keys_in_one_join(
    spark, nothing_fits_broadcast, dimensions
):
    keys_df = make_surrogate_key_data(spark, customers=12)
    batch_df = keys_df.select(
        *(col(dim.surrogate).cast("string").alias(dim.key) for dim in DIMENSIONS)
    )
    joined_df = with_surrogate_keys(batch_df, dimensions, get_batch_ids(batch_df))
    assert (
        len(
            re.findall(
                r"(ShuffledHash|SortMerge)Join.*(account|customer)_id",
                get_final_plan(joined_df),
            )
        )
        == 1
    )
    expected_keys = {
        dim.surrogate: when(length(dim.key) == 1, col(dim.key).cast("long"))
        for dim in DIMENSIONS
    }
    assert_same_rows(
        joined_df.select(*batch_df.columns, *expected_keys).toArrow(),
        batch_df.withColumns(expected_keys).toArrow(),
    )


@pytest.fixture(scope="module")
def large_delivery(spark):
    """Return a batch of transactions backed by 30 MB of files."""
    txn_id = concat(*(sha2(F.hex("id"), bits) for bits in (384, 512))).alias("txn_id")
    metadata_columns = lit(AS_OF).alias("ingestion_time"), lit(RUN_ID).alias("run_id")
    return materialize(
        spark.range(140_000, numPartitions=8).select(txn_id, *metadata_columns)
    )


@pytest.fixture
def one_core(spark):
    """Make Spark split partitions by size alone, as it does when the data far exceeds what the cores process at once."""
    conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with settings(spark, conf):
        yield


def assert_sorted_in_partitions(warehouse, batch_df) -> None:
    rows_per_file = values(
        warehouse.read(RAW_TRANSACTIONS).groupBy("_metadata.file_path").count(), "count"
    )
    assert (
        sum(rows_per_file) == batch_df.count()
        and max(rows_per_file) <= sum(rows_per_file) / 2
    )


def test_large_batch_is_sorted_in_bounded_partitions(
    warehouse, large_delivery, one_core
):
    warehouse.land({RAW_TRANSACTIONS: large_delivery})
    assert_sorted_in_partitions(warehouse, large_delivery)


def test_raw_layer_reload_is_sorted_in_bounded_partitions(
    warehouse, large_delivery, one_core
):
    warehouse.land({RAW_TRANSACTIONS: large_delivery.limit(3)})
    warehouse.land({RAW_TRANSACTIONS: large_delivery}, reset=True)
    assert_sorted_in_partitions(warehouse, large_delivery)


def test_stored_table_is_smaller_than_scratch_copy(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEYED_TABLE_SPEC)
    table.overwrite(
        spark.range(50_000).withColumn("note", format_string("T%012d", "id"))
    )
    dfs = table.read(), materialize(table.read())
    stored_bytes, scratch_bytes = (
        sum(values(spark.read.load(df.inputFiles(), "binaryFile"), "length"))
        for df in dfs
    )
    assert stored_bytes < 0.7 * scratch_bytes


def test_key_ranges_are_computed_only_for_small_batches(spark, tmp_path, monkeypatch):
    key_counts = []

    def spy_covering_ranges(keys_df, key):
        key_counts.append(keys_df.count())
        return covering_ranges(keys_df, key)

    monkeypatch.setattr("txnmart.sources.table.covering_ranges", spy_covering_ranges)
    table = Table(spark, str(tmp_path), KEYED_TABLE_SPEC)
    for start, end in [(0, 20_000), (10_000, 40_000), (5, 8)]:
        table.merge(spark.range(start, end))
    assert key_counts == [3]
    assert values(table.read(), "id") == list(range(40_000))


def test_table_imported_by_setup_is_sorted_in_bounded_partitions(
    spark, warehouse, large_delivery, one_core
):
    warehouse.setup(
        DataFrameTableProvider(spark, {RAW_TRANSACTIONS: large_delivery}),
        [RAW_TRANSACTIONS],
    )
    assert_sorted_in_partitions(warehouse, large_delivery)


@pytest.mark.parametrize(("bits", "compared"), [(duplicates.DIGEST_BITS, 5), (2, 1004)])
def test_duplicate_detection_compares_only_keys_with_same_digest(
    spark, nothing_fits_broadcast, monkeypatch, bits, compared
):
    monkeypatch.setattr(duplicates, "DIGEST_BITS", bits)
    df = make_df_from_columns(spark, key=[*range(1000), 7, 7, None, None])
    assert duplicates.find_candidate_duplicate_keys(df, ["key"]).count() == compared
    assert values(duplicates.duplicate_keys_lookup(df, ["key"], "copies").table) == [
        (7, 3),
        (None, 2),
    ]


def test_distinct_values_are_counted_in_bounded_partitions(large_delivery, one_core):
    partition_ids_df = (
        large_delivery.groupBy("txn_id")
        .count()
        .select(spark_partition_id().alias("task"))
    )
    partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == large_delivery.count() and max(
        partition_sizes
    ) < 0.6 * sum(partition_sizes)


def test_batch_metrics_are_not_stored_per_id(spark):
    batch_df = make_surrogate_key_data(spark, customers=12).toDF(
        *(dim.key for dim in DIMENSIONS)
    )
    ids_df = get_batch_ids(batch_df, rows=count("*"))
    assert set(values(ids_df, "whole", "rows")) == {(False, None), (True, 600)}


def test_merge_dimension_uses_one_shuffle_for_large_source(spark):
    def make_accounts(numbers, status):
        ids_df = make_df_from_columns(
            spark, account_sk=numbers, account_id=[f"A{number}" for number in numbers]
        )
        return materialize(
            conform_schema(ids_df, ACCOUNT.table.schema, {"status": status})
        )

    target_df = make_accounts([*range(1, 60), 5, 50], "open")
    source_df = make_accounts([*range(40, 200)], None).drop("account_sk")
    broadcast_result = merge_dimension(
        target_df, ACCOUNT, source_df, target_df, AS_OF
    ).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = merge_dimension(target_df, ACCOUNT, source_df, target_df, AS_OF)
        assert get_final_plan(merged_df).count("Exchange") == 1
        assert_same_rows(merged_df.toArrow(), broadcast_result)


@pytest.mark.parametrize(
    ("highest", "cuts"), [(11, []), (2, [("account_id",), ("customer_id",)])]
)
def test_account_and_customer_dimensions_are_pruned_only_when_batch_uses_few_keys(
    spark, nothing_fits_broadcast, dimensions, monkeypatch, highest, cuts
):
    shuffled_keys = []

    def spy_distinct_keys(df, keys, **kwargs):
        shuffled_keys.append(keys)
        return distinct_keys(df, keys, **kwargs)

    monkeypatch.setattr("txnmart.operators.joins.distinct_keys", spy_distinct_keys)
    keys_df = make_surrogate_key_data(spark, customers=12).filter(
        col("account_sk") <= highest
    )
    keys_df = keys_df.union(keys_df.select(*(lit(None) for _ in keys_df.columns)))
    batch_df = keys_df.select(
        *(col(dim.surrogate).cast("string").alias(dim.key) for dim in DIMENSIONS)
    )
    joined_df = with_surrogate_keys(
        batch_df, dimensions, get_batch_ids(batch_df)
    ).select(*keys_df.columns)
    assert shuffled_keys == [*cuts, ("channel_id",), ("merchant_id",)]
    expected_keys = {name: when(col(name) < 10, col(name)) for name in keys_df.columns}
    assert_same_rows(joined_df.toArrow(), keys_df.withColumns(expected_keys).toArrow())
