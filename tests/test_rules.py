"""Tests for the standard data quality rules, using a batch in which each row covers one boundary case."""

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    parse_utc,
    make_df,
    make_df_from_columns,
    query_exports,
    run_id,
    txn,
    values,
)
from txnmart import ExportFolder
from txnmart.defaults import AS_OF
from txnmart.quality.bank_rules import build_standard_rules
from txnmart.quality.jobs import dq_sample_estimate
from txnmart.quality.results import detect_daily_spikes, count_rule_failures
from txnmart.quality.rules import Check, Rule, evaluate_rules, exists_in, one_of
from txnmart.quality.sql import DQ_RULE_FLAGS_SQL
from txnmart.schemas import RAW_TRANSACTIONS

# Each case is (field overrides applied to a valid row, numbers of the rules expected to fail).
CASES = [
    ({}, []),
    ({"currency": " ntd "}, []),
    ({"currency": ""}, [3]),
    ({"currency": None}, [3]),
    ({"amount": Decimal(0)}, [2]),
    ({"amount": Decimal(5_000_000)}, [2]),
    ({"amount": Decimal("4999999.99")}, []),
    ({"amount": None}, [1, 2]),
    ({"txn_time": AS_OF}, []),
    ({"txn_time": parse_utc("2026-04-01 00:00:00.000001")}, [4]),
    ({"txn_time": None}, [1, 4]),
    ({"account_id": "AX"}, [5]),
    ({"account_id": None}, [1, 5]),
    ({"channel_id": "CHX"}, [6]),
    ({"source_system": "CC"}, [7]),
    ({"txn_type": "purchase", "merchant_id": "MX"}, [7]),
    ({"merchant_id": "MX"}, []),
    ({"customer_id": None, "txn_type": None}, []),
    ({"txn_id": "D"}, [8]),
    ({"txn_id": "D", "amount": Decimal(-1)}, [2, 8]),
    ({"txn_id": "D", "source_system": "IB"}, []),
    ({"txn_time": parse_utc("2026-01-20")}, []),
    ({"txn_time": parse_utc("2026-01-20"), "status": "failed"}, []),
    ({"source_system": "CC", "txn_type": "purchase", "merchant_id": "M1"}, []),
    ({"txn_id": None}, [1, 8]),
    ({"txn_id": None}, [1, 8]),
]
ROWS = [
    txn(number, **overrides) for number, (overrides, _) in enumerate(CASES, start=1)
]


@pytest.fixture(scope="module")
def rules(spark, master_exports):
    return build_standard_rules(ExportFolder(spark, master_exports), AS_OF)


def test_custom_rules_fail_on_null_and_rule_order_determines_fail_reason(spark):
    df = make_df(spark, RAW_TRANSACTIONS, [txn(1), txn(2, status=None, amount=None)])
    settled_rule = Rule("X1", "Settled", one_of("status", ["success"]))
    whole_amount_rule = Rule("X2", "Whole amount", Check(col("amount") % 1 == 0))
    assert values(
        evaluate_rules(df, [settled_rule, whole_amount_rule]), "fail_reason"
    ) == ["Settled", None]
    assert values(
        evaluate_rules(df, [whole_amount_rule, settled_rule]), "fail_reason"
    ) == ["Whole amount", None]


def test_rules_on_same_column_use_their_own_master_tables(spark):
    rules = [
        Rule(
            "X1",
            "Known",
            exists_in(
                "account_id", make_df_from_columns(spark, account_id=["A1", "A2"])
            ),
        ),
        Rule(
            "X2",
            "Verified",
            exists_in(
                "account_id", make_df_from_columns(spark, account_id=["A2", "A3"])
            ),
        ),
    ]
    evaluated_df = evaluate_rules(
        make_df_from_columns(spark, account_id=["A1", "A2", "A3"]), rules
    )
    assert values(evaluated_df, "account_id", "rule_id") == [
        ("A1", "X2"),
        ("A2", None),
        ("A3", "X1"),
    ]


@pytest.mark.parametrize("ids", [[], ["X1", "x1"], ["X.1"], ["AMOUNT"]])
def test_rule_ids_must_be_valid_unique_column_names(spark, ids):
    with pytest.raises(ValueError):
        evaluate_rules(
            make_df_from_columns(spark, amount=[1]),
            [Rule(rule_id, "Any", one_of("amount", [1])) for rule_id in ids],
        )


@pytest.mark.parametrize(
    "exports", ["sample_exports", "awkward_exports", "empty_exports"]
)
def test_sample_estimates_failure_counts_of_full_dataset(spark, request, exports):
    folder = request.getfixturevalue(exports)
    rule_flags = query_exports(folder, DQ_RULE_FLAGS_SQL).to_pydict()
    estimates = values(dq_sample_estimate(spark, folder))
    assert [rule_id for rule_id, *_ in estimates] == [
        f"R00{number}" for number in range(1, 8)
    ]
    for rule_id, total_rows, sampled_rows, estimated_failures in estimates:
        actual_failures = rule_flags[rule_id.lower()].count(False)
        assert total_rows == len(rule_flags["rule_id"])
        assert abs(20 * sampled_rows - total_rows) <= 5 * math.sqrt(19 * total_rows)
        assert abs(estimated_failures - actual_failures) <= 5 * math.sqrt(
            19 * actual_failures
        )


@pytest.mark.parametrize(
    ("days_later", "bad_before", "bad_now", "is_spike"),
    [
        (7, 10, 31, True),
        (7, 10, 30, False),
        (8, 10, 31, False),
        (1, 0, 5, True),
        (1, 0, 4, False),
    ],
)
def test_spike_is_flagged_above_three_times_trailing_week_baseline(
    spark, days_later, bad_before, bad_now, is_spike
):
    def make_daily_batch(day, failure_count):
        return spark.range(100).select(
            lit("ATM").alias("source_system"),
            lit(parse_utc(f"2026-01-0{day}")).alias("ingestion_time"),
            when(col("id") < failure_count, "R002").alias("rule_id"),
        )

    daily_df = detect_daily_spikes(
        make_daily_batch(1, bad_before).union(make_daily_batch(1 + days_later, bad_now))
    )
    assert [flag for _, flag in values(daily_df, "ingestion_day", "is_spike")] == [
        False,
        is_spike,
    ]
