"""Query plan properties that determine whether the jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    input_file_name,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from tests.support import (
    assert_same_rows,
    parse_utc,
    get_final_plan,
    make_df_from_columns,
    query_exports,
    settings,
    values,
)
from txnmart import ExportFolder
from txnmart.defaults import AS_OF
from txnmart.operators import skew
from txnmart.operators.duplicates import with_key_count
from txnmart.operators.joins import Lookup, lookup_join, apply_lookups, with_exists_flag
from txnmart.operators.ordered import with_previous_row
from txnmart.operators.sampling import with_row_ids
from txnmart.plans.extract import extract_incremental
from txnmart.plans.fact import surrogate_key_lookups
from txnmart.quality import jobs as quality_jobs
from txnmart.quality.bank_rules import get_clean_transactions
from txnmart.quality.rules import Rule, evaluate_rules, exists_in
from txnmart.quality.sql import DQ_RULE_FLAGS_SQL
from txnmart.reports import jobs as report_jobs
from txnmart.schemas import RAW_TRANSACTIONS
from txnmart.scratch import materialize

# Make small tables behave like large ones, and disable AQE skew joins so the operators must handle skew themselves.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), sha1(F.hex("id")).alias("payload")
    )


def get_largest_task_share(df) -> float:
    task_shares = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts(normalize=True)
    )
    return task_shares.max()


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_exists_flag(df, df, "key"),
        lambda df: with_key_count(df, ["key"]),
    ],
    ids=["existence", "duplicates"],
)
def test_joins_split_hot_key(as_if_large, skewed, operator):
    assert get_largest_task_share(operator(skewed)) < 0.2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_keys", [1 / 40, skew.HOT_KEYS_PER_PARTITION])
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, skewed, monkeypatch, how, hot_keys
):
    monkeypatch.setattr(skew, "HOT_KEYS_PER_PARTITION", hot_keys)
    lookup_df = make_df_from_columns(
        spark, key=[None, 1, 2, 4], found=["hot", "cold", "unused", None]
    )
    unsalted_df = skew.null_safe_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how).toArrow(), unsalted_df.toArrow()
    )


def test_aqe_splits_skew_in_unsalted_join_with_aggregate(spark, as_if_large, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            skew.null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_with_previous_row_splits_hot_key(as_if_large, skewed):
    assert (
        get_largest_task_share(with_previous_row(skewed, ["key"], ["payload"], ["key"]))
        < 0.2
    )


def test_with_row_ids_spreads_exact_duplicates_across_tasks(spark, as_if_large):
    df = spark.range(600_000).select(greatest("id", lit(200_000)).alias("value"))
    rows_per_file = with_row_ids(df).groupBy(input_file_name()).count().collect()
    assert sum(row_count for _, row_count in rows_per_file) == 600_000
    assert max(row_count for _, row_count in rows_per_file) < 0.2 * 600_000


def test_rules_broadcast_small_lookups_without_shuffling_feed(spark, sample_exports):
    plan = get_final_plan(quality_jobs.dq_rule_flags(spark, sample_exports))
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 4
    assert "Window" not in plan and "Python" not in plan


def test_rule_and_surrogate_key_lookup_share_one_join_per_id(
    spark, sample_exports, as_if_large
):
    tables = ExportFolder(spark, sample_exports)
    plan = get_final_plan(
        get_clean_transactions(tables, AS_OF, also=surrogate_key_lookups(tables))
    )
    assert len(re.findall("ShuffledHashJoin|SortMergeJoin", plan)) == 5
    assert "IsNull(merchant_id)" in plan


def test_small_batch_is_not_shuffled_against_large_master_table(spark):
    master_df = materialize(
        spark.range(100_000).select(
            sha1(F.hex("id")).alias("key"), col("id").alias("surrogate")
        )
    )
    batch_df = materialize(
        master_df.where("surrogate < 3")
        .select("key")
        .union(make_df_from_columns(spark, key=["unknown", None]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        rule = Rule("X1", "Known", exists_in("key", master_df))
        evaluated_df = evaluate_rules(
            batch_df, [rule], also=[Lookup(master_df, ("key",), ids=True)]
        )
        assert re.findall(r"\w+Join", get_final_plan(evaluated_df)) == [
            "BroadcastHashJoin"
        ]
    assert values(evaluated_df, "surrogate", "x1") == [
        (0, True),
        (1, True),
        (2, True),
        (None, False),
        (None, False),
    ]


def test_null_join_keys_bypass_shuffle(spark, as_if_large, skewed):
    lookup_df = make_df_from_columns(
        spark, key=[-1, 1, 2], found=["hot", "cold", "unused"]
    )
    joined_df = apply_lookups(
        materialize(skewed), [Lookup(lookup_df, ("key",), {"found": "none"}, ids=True)]
    )
    shuffle_plan, _, bypass_plan = get_final_plan(joined_df).rpartition("Exchange")
    assert (
        "IsNotNull(key)" in shuffle_plan
        and "IsNull(key)" not in shuffle_plan
        and "IsNull(key)" in bypass_plan
    )
    assert_same_rows(
        joined_df.toArrow(),
        skewed.join(lookup_df, "key", "left").fillna({"found": "none"}).toArrow(),
    )


def test_clean_feed_pushes_down_amount_and_time_filters(spark, sample_exports):
    plan = get_final_plan(report_jobs.clean_kpi_by_source(spark, sample_exports))
    assert all(
        predicate in plan
        for predicate in (
            "GreaterThan(amount,",
            "LessThan(amount,",
            "LessThanOrEqual(txn_time,",
        )
    )


def test_salted_rules_match_reference_sql_and_prune_columns(
    spark, sample_exports, as_if_large
):
    flags_df = quality_jobs.dq_rule_flags(spark, sample_exports)
    assert "customer_id" not in get_final_plan(flags_df)
    assert_same_rows(
        flags_df.toArrow(), query_exports(sample_exports, DQ_RULE_FLAGS_SQL)
    )


def test_watermark_filter_and_projection_are_pushed_down(spark, sample_exports):
    raw_df = ExportFolder(spark, sample_exports).read(RAW_TRANSACTIONS)
    assert "GreaterThan(txn_time," in get_final_plan(
        extract_incremental(raw_df, parse_utc("2026-03-31"))
    )
    plan = get_final_plan(report_jobs.kpi_by_source(spark, sample_exports))
    assert "ReadSchema: struct<source_system:string,status:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_exports):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(report_jobs.quarantine_sample(spark, sample_exports)),
    )
    assert "TakeOrderedAndProject" in get_final_plan(
        report_jobs.run_monitor_report(spark, sample_exports)
    )
