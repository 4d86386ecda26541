"""Tests for how many times load steps scan the same rows. All test data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import greatest, lit, spark_partition_id, udf

from tests.support import make_df, make_df_from_columns, settings, txn, values
from txnmart.defaults import AS_OF
from txnmart.operators import joins, positions
from txnmart.quality.rules import Rule, evaluate_rules, exists_in, prepare_rules, unique
from txnmart.schemas import FACT, RAW_TRANSACTIONS
from txnmart.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_ROWS = [
    txn(1),
    txn(2, customer_id=None, merchant_id="M1"),
    txn(3, account_id="A9"),
    txn(4, account_id=None, customer_id=None),
    txn(5, source_system="CC", merchant_id="M9"),
    txn(6),
    txn(6),
    txn(7, txn_id=None, amount=Decimal(0)),
]


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.filter(udf(count_read, "boolean").asNondeterministic()()), read_counter


def test_checks_use_full_batch_when_distinct_ids_are_insufficient(spark):
    batch_df = make_df_from_columns(spark, key=[1, 1, 2, None], other=[1, 1, 5, 1])
    master_df = make_df_from_columns(spark, other=[1])
    rules = [
        Rule("X1", "Once", unique("key")),
        Rule("X2", "Known", exists_in("other", master_df)),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        rules = prepare_rules(batch_df, rules, batch_df.select("key").distinct())
    assert values(evaluate_rules(batch_df, rules), "key", "rule_id") == [
        (1, "X1"),
        (1, "X1"),
        (2, "X2"),
        (None, None),
    ]


@pytest.mark.parametrize("later_keys", [["key"], []])
def test_hot_key_is_spread_across_partitions_whether_or_not_in_shared_sample(
    spark, later_keys
):
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(150_000))
    )
    downstream_lookup = joins.Lookup(
        make_df_from_columns(spark, key=[150_000], found=[True]), ("key",)
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        sample = joins.build_shared_sample(
            df, [joins.Lookup(spark.range(1), ("id",))], later_keys
        )
        joined_df = materialize(
            joins.apply_lookups(df, [downstream_lookup], sample).withColumn(
                "task", spark_partition_id()
            )
        )
    partition_sizes = values(joined_df.filter("found").groupBy("task").count(), "count")
    assert sum(partition_sizes) == 150_001 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


@pytest.mark.parametrize(("reloaded", "passes"), [(10, 1), (9, 2)])
def test_merge_rescans_files_for_rewrite_only_if_they_have_retained_rows(
    spark, warehouse, monkeypatch, reloaded, passes
):
    def make_facts(count, status):
        rows = [txn(number, status=status, created_at=AS_OF) for number in range(count)]
        return make_df(spark, FACT, rows)

    def spy_split_by_position(scan_df, row_positions):
        instrumented_df, read_counter = with_read_counter(scan_df)
        read_counters.append(read_counter)
        return (
            positions.split_by_position(scan_df, row_positions)[0],
            positions.split_by_position(instrumented_df, row_positions)[1],
        )

    table = warehouse.table(FACT)
    read_counters = []
    replaced_ids = []
    table.adopt(
        materialize(
            make_facts(10, None).union(make_facts(1, None)).coalesce(1)
        ).inputFiles()
    )
    monkeypatch.setattr(
        "txnmart.sources.table.split_by_position", spy_split_by_position
    )
    table.merge(
        make_facts(reloaded, "new"),
        keep_replaced=lambda df: replaced_ids.extend(values(df, "txn_id")),
    )
    assert replaced_ids == ["T0", *(f"T{number}" for number in range(reloaded))]
    assert values(table.read(), "status") == ["new"] * reloaded + [None] * (
        10 - reloaded
    )
    assert [read_counter.value for read_counter in read_counters] == [11 * passes]
