"""Tests for warehouse corrections: run rollback, quarantine release, and SCD Type 2 dimension history."""

import pytest

from tests.support import (
    parse_utc,
    with_ingestion_metadata,
    make_df,
    make_df_from_columns,
    values,
)
from txnmart.operators.constraints import ConstraintViolation
from txnmart.plans.dimensions import CUSTOMER
from txnmart.plans.history import validate_periods, history_table_spec, merge_history
from txnmart.plans.release import release_quarantine
from txnmart.schemas import (
    DIM_ACCOUNT,
    ETL_STATE,
    FACT,
    RAW_ACCOUNTS,
    RAW_CUSTOMERS,
    RAW_TRANSACTIONS,
    RUN_LOG,
)
from txnmart.sources.table import Table


def test_merge_history_preserves_surrogate_keys_and_is_idempotent(spark, warehouse):
    def merge_versions(*versions):
        rows = [
            with_ingestion_metadata(
                customer_id="C1",
                risk_level=risk,
                ingestion_time=parse_utc(f"2026-01-0{day}"),
            )
            for day, risk in versions
        ]
        merge_history(warehouse, CUSTOMER, make_df(spark, RAW_CUSTOMERS, rows))
        return values(
            warehouse.read(history_table_spec(CUSTOMER)),
            "valid_from",
            "version_sk",
            "risk_level",
            "is_current",
        )

    first = merge_versions((1, None), (2, None), (3, "low"))
    second = merge_versions((4, "low"), (5, None))
    assert [period[:3] for period in second[:2]] == [period[:3] for period in first]
    assert [period[2:] for period in second] == [
        (None, False),
        ("low", False),
        (None, True),
    ]
    assert merge_versions((1, None), (2, None), (3, "low")) == second


def test_late_arriving_versions_missing_from_history_are_counted_and_logged(
    spark, warehouse, caplog
):
    def merge_versions(*versions):
        rows = [
            with_ingestion_metadata(
                customer_id="C1",
                risk_level=risk,
                ingestion_time=parse_utc(f"2026-01-0{day}"),
            )
            for day, risk in versions
        ]
        return merge_history(warehouse, CUSTOMER, make_df(spark, RAW_CUSTOMERS, rows))

    assert merge_versions((2, None), (5, "low")) == 0 and "too late" not in caplog.text
    assert (
        merge_versions(
            (1, None), (2, None), (3, None), (4, "high"), (5, "low"), (6, "high")
        )
        == 2
    )
    assert "2 version(s) came too late" in caplog.text


def test_validate_periods_rejects_overlaps_and_missing_current_period(spark):
    periods_df = make_df_from_columns(
        spark,
        key=[1, 1, 2],
        valid_from=[1, 2, 1],
        valid_to=[3, None, 2],
        is_current=[False, True, False],
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        validate_periods(periods_df, "key")
    assert exc_info.value.violations == {"one current period": 1, "no overlap": 1}
