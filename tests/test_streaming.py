"""Streaming results must not depend on micro-batch boundaries or on a batch being replayed after a restart."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import awkward_bank
from tests.support import make_arrow_table, assert_same_rows, query_exports, values
from txnmart import ExportFolder, sandbox
from txnmart.defaults import AS_OF
from txnmart.plans.dimensions import CUSTOMER
from txnmart.reports.daily_totals import compute_daily_metrics
from txnmart.schemas import (
    DIM_CUSTOMER,
    FACT,
    RAW_CUSTOMERS,
    RAW_MASTER_TABLES,
    RAW_TRANSACTIONS,
    RUN_LOG,
)
from txnmart.sources.tables import read_stream
from txnmart.streaming import sql, transactions
from txnmart.streaming.masters import follow_master, build_versions_table_spec


@pytest.fixture
def bank(spark, awkward_exports):
    return sandbox(
        ExportFolder(spark, awkward_exports), (*RAW_MASTER_TABLES, DIM_CUSTOMER)
    )


@pytest.fixture
def feed_in_pieces(spark, tmp_path):
    """Stream a table in three shuffled micro-batches, deleting the second batch's commit file to force a replay."""

    def run_stream(spec, start_query, after_each=lambda: None):
        rows = awkward_bank.tables()[spec]
        random.Random(4).shuffle(rows)
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "checkpoint"
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                make_arrow_table(spec, rows[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
            query = start_query(
                read_stream(spark, spec, str(input_dir)), checkpoint=str(checkpoint_dir)
            )
            query.awaitTermination()
            after_each()
            if batch_id == 1:
                for filename in ("1", ".1.crc"):
                    (checkpoint_dir / "commits" / filename).unlink()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]

    return run_stream


def test_every_row_is_routed_exactly_once(spark, bank, awkward_exports, feed_in_pieces):
    feed_in_pieces(
        RAW_TRANSACTIONS,
        partial(transactions.route_by_quality, warehouse=bank, as_of=AS_OF),
    )
    rejected_df = bank.read(transactions.STREAM_QUARANTINE)
    assert_same_rows(
        rejected_df.toArrow(), query_exports(awkward_exports, sql.STREAM_QUARANTINE_SQL)
    )
    routed_df = bank.read(transactions.ACCEPTED_TRANSACTIONS).union(
        rejected_df.drop("rule_id")
    )
    assert_same_rows(
        routed_df.toArrow(), query_exports(awkward_exports, "FROM raw_transactions")
    )


def test_daily_totals_count_every_row_once(bank, awkward_exports, feed_in_pieces):
    feed_in_pieces(
        RAW_TRANSACTIONS,
        partial(transactions.track_daily_totals, warehouse=bank, as_of=AS_OF),
    )
    metrics_df = compute_daily_metrics(
        bank.read(transactions.SOURCE_TOTALS), transactions.SOURCE_GROUP_KEYS
    ).drop("touched")
    assert_same_rows(
        metrics_df.toArrow(), query_exports(awkward_exports, sql.STREAM_DAILY_KPI_SQL)
    )


def test_duplicate_payments_are_detected_across_batches(
    bank, awkward_exports, feed_in_pieces
):
    feed_in_pieces(
        RAW_TRANSACTIONS, partial(transactions.alert_on_double_posts, warehouse=bank)
    )
    alerts_df = bank.read(transactions.DUPLICATE_PAYMENT_ALERTS)
    assert_same_rows(
        alerts_df.toArrow(),
        query_exports(awkward_exports, sql.STREAM_DUPLICATE_SUSPECTS_SQL),
    )


def test_out_of_order_updates_keep_latest_version_and_stable_surrogate_keys(
    bank, awkward_exports, feed_in_pieces
):
    assigned_keys = set()
    feed_in_pieces(
        RAW_CUSTOMERS,
        partial(follow_master, dimension=CUSTOMER, warehouse=bank),
        after_each=lambda: assigned_keys.update(
            values(bank.read(DIM_CUSTOMER), "customer_id", "customer_sk")
        ),
    )
    customers_df = bank.read(DIM_CUSTOMER).join(
        bank.read(build_versions_table_spec(CUSTOMER)), "customer_id", "left"
    )
    expected = query_exports(awkward_exports, sql.STREAMED_CUSTOMER_ATTRIBUTES_SQL)
    assert_same_rows(customers_df.drop("customer_sk", "updated_at").toArrow(), expected)
    assert len(assigned_keys) == expected.num_rows
