"""Tests for limits on the number of rows per task during table writes. All data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_micros, unix_micros

from tests import awkward_bank
from tests.support import assert_same_rows, make_df, settings, values
from txnmart.defaults import AS_OF, RUN_ID
from txnmart.operators.constraints import ConstraintViolation
from txnmart.schemas import DIM_ACCOUNT, FACT, RAW_TRANSACTIONS
from txnmart.sources.tables import DataFrameTableProvider


def test_full_reload_sorts_single_large_partition_in_chunks(spark, warehouse):
    audit_cols = lit(AS_OF).alias("ingestion_time"), lit(RUN_ID).alias("run_id")
    descending_df = spark.range(1_200_000, 0, -1, numPartitions=1)
    batch_df = descending_df.select(
        timestamp_micros("id").alias("txn_time"), *audit_cols
    )
    warehouse.land({RAW_TRANSACTIONS: batch_df}, reset=True)
    timestamps = (
        warehouse.read(RAW_TRANSACTIONS)
        .select(unix_micros("txn_time"))
        .toArrow()[0]
        .to_numpy()
    )
    num_sorted_chunks = 1 + (timestamps[1:] < timestamps[:-1]).sum()
    assert 2 <= num_sorted_chunks <= 4
    assert sorted(timestamps.tolist()) == list(range(1, 1_200_001))


def test_chunked_sort_preserves_all_rows_and_values(spark, warehouse, monkeypatch):
    monkeypatch.setattr("txnmart.operators.bounded.MAX_SORTED_ROWS", 1)
    monkeypatch.setattr("txnmart.operators.bounded.PIECE_BYTES", 2000)
    batch_df = make_df(
        spark, RAW_TRANSACTIONS, awkward_bank.tables()[RAW_TRANSACTIONS]
    ).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        warehouse.land({RAW_TRANSACTIONS: batch_df})
    assert_same_rows(warehouse.read(RAW_TRANSACTIONS).toArrow(), batch_df.toArrow())


def test_setup_sorts_large_fact_table_in_more_tasks_than_shuffle_partitions(
    spark, warehouse
):
    fact_df = spark.range(600_000).select(
        F.hex("id").alias("txn_id"), lit("CC").alias("source_system")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        warehouse.setup(DataFrameTableProvider(spark, {FACT: fact_df}), [FACT])
    file_stats_df = (
        warehouse.read(FACT)
        .groupBy("_metadata.file_path")
        .agg(F.min("txn_id"), F.max("txn_id"), count("*"))
    )
    min_ids, max_ids, row_counts = zip(*values(file_stats_df.drop("file_path")))
    assert sum(row_counts) == 600_000 and max(row_counts) <= 500_000
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


@pytest.mark.parametrize(
    ("last", "violations"),
    [
        ((3, "A1"), {"mart.dim_account unique (account_id)": 2}),
        ((1, "A3"), {"mart.dim_account unique (account_sk)": 2}),
        (
            (3, None),
            {"mart.dim_account not null (account_sk, account_id, updated_at)": 1},
        ),
    ],
)
def test_key_constraints_are_enforced_across_tasks(
    spark, warehouse, monkeypatch, last, violations
):
    monkeypatch.setattr("txnmart.operators.bounded.ROWS_PER_TASK", 1)
    accounts_df = spark.createDataFrame(
        [(1, "A1"), (2, "A2"), last], "account_sk long, account_id string"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}), pytest.raises(
        ConstraintViolation
    ) as exc_info:
        warehouse.table(DIM_ACCOUNT).overwrite(accounts_df)
    assert exc_info.value.violations == violations and not warehouse.has(DIM_ACCOUNT)
