"""Tests for multiple runs against one warehouse: late-arriving data, corrections, replays and failures."""

from dataclasses import replace

import pytest

from tests.support import parse_utc, make_df, collect_records, run_id, txn, values
from txnmart.defaults import AS_OF
from txnmart.operators.joins import Lookup
from txnmart.plans import run_records
from txnmart.plans.dimensions import CUSTOMER, load_dimension
from txnmart.plans.extract import extract_incremental, extract_for_replay
from txnmart.reports.quality import build_quality_page
from txnmart.schemas import (
    ALL_TABLES,
    DIM_CUSTOMER,
    ETL_STATE,
    FACT,
    RAW_CUSTOMERS,
    RAW_TRANSACTIONS,
    RUN_LOG,
)

LATER_INGESTION_TIME = parse_utc("2026-01-16")


@pytest.fixture
def arrive(spark, warehouse):
    return lambda *rows, spec=RAW_TRANSACTIONS: warehouse.table(spec).append(
        make_df(spark, spec, rows).coalesce(1)
    )


def simulate_outage(*args):
    raise OSError("made-up outage")


def test_extraction_bounds(spark):
    watermark = txn(2)["txn_time"]
    raw_df = make_df(
        spark, RAW_TRANSACTIONS, [txn(1), txn(2), txn(3), txn(4, txn_time=None)]
    )
    assert values(extract_incremental(raw_df, watermark), "txn_id") == ["T3"]
    assert values(extract_incremental(raw_df, None), "txn_id") == [
        "T1",
        "T2",
        "T3",
        "T4",
    ]
    assert values(
        extract_for_replay(raw_df, txn(1)["txn_time"], watermark), "txn_id"
    ) == ["T2"]
    assert values(extract_for_replay(raw_df, None, watermark), "txn_id") == [
        "T1",
        "T2",
        "T4",
    ]
    assert values(extract_for_replay(raw_df, None, None), "txn_id") == ["T4"]


def test_placeholder_watermark_in_year_one_is_applied_exactly(spark, warehouse):
    state_df = run_records.advance_watermark(
        warehouse.read(ETL_STATE), "feed", parse_utc("0001-01-01"), AS_OF
    )
    watermark = run_records.get_watermark(state_df, "feed")
    raw_df = make_df(
        spark,
        RAW_TRANSACTIONS,
        [txn(day, txn_time=parse_utc(f"0001-01-0{day}")) for day in (1, 2)],
    )
    assert values(extract_incremental(raw_df, watermark), "txn_id") == ["T2"]


def test_load_dimension_skips_surrogate_keys_used_by_facts_and_is_idempotent(
    spark, warehouse
):
    orphaned_fact = {
        "txn_id": "T0",
        "source_system": "ATM",
        "customer_sk": 5000,
        "created_at": AS_OF,
    }
    warehouse.table(FACT).overwrite(make_df(spark, FACT, [orphaned_fact]))
    batch_df = make_df(spark, RAW_TRANSACTIONS, [txn(1)])
    load_dimension(warehouse, CUSTOMER, batch_df, AS_OF)
    (customer,) = collect_records(warehouse.read(DIM_CUSTOMER))
    load_dimension(warehouse, CUSTOMER, batch_df, AS_OF)

    assert customer["customer_sk"] > 5000 and customer["name_std"] == "Ada Test"
    assert collect_records(warehouse.read(DIM_CUSTOMER)) == [customer]
