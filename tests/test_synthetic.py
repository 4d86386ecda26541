"""Tests for fault injection and synthetic data generation. All corrupted values are synthetic and intentional."""

import math
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, lit

from tests.support import (
    assert_same_rows,
    parse_utc,
    query_exports,
    collect_records,
    run_id,
    values,
)
from txnmart import ExportFolder
from txnmart.defaults import AS_OF
from txnmart.quality import sql as quality_sql
from txnmart.quality.bank_rules import (
    validate_feed,
    get_clean_transactions,
    build_standard_rules,
)
from txnmart.quality.results import count_rule_failures
from txnmart.schemas import RAW_ACCOUNTS, RAW_CUSTOMERS, RAW_TABLES, RAW_TRANSACTIONS
from txnmart.sources.tables import DataFrameTableProvider
from txnmart.synthetic import faults, jobs
from txnmart.synthetic.generators import TRANSACTION_PROFILES, Generator, Sizes

START = parse_utc("2025-03-01")


def approx_count(expected: float):
    """Match a count within five standard deviations of the expected value."""
    return pytest.approx(expected, abs=5 * math.sqrt(expected))


@pytest.fixture(scope="module")
def raw(spark, awkward_exports):
    return ExportFolder(spark, awkward_exports).read(RAW_TRANSACTIONS)


@pytest.mark.parametrize("fault", faults.FAULT_RATES)
def test_fault_is_injected_at_exact_rate_regardless_of_row_order(raw, fault):
    inject = faults.build_transaction_fault_injectors(AS_OF, {fault: 0.29})[fault]
    flagged_df = inject(raw)
    rows = collect_records(flagged_df)

    assert values(flagged_df, *raw.columns) == values(raw)
    assert sum(row["injected"] for row in rows) == len(rows) * 29 // 100
    assert values(
        faults.apply_fault(flagged_df.where("NOT injected")), *raw.columns
    ) == values(flagged_df.where("NOT injected"), *raw.columns)
    assert values(
        inject(raw.repartition(5).sortWithinPartitions(desc("amount")))
    ) == values(flagged_df)


def test_seed_changes_sample_and_invalid_rate_is_rejected(raw):
    assert values(faults.spoil_amount(raw, rate=0.1, seed=1)) != values(
        faults.spoil_amount(raw, rate=0.1, seed=2)
    )
    with pytest.raises(ValueError):
        faults.spoil_amount(raw, rate=1.5)


def test_exact_duplicates_are_sampled_individually(spark):
    duplicates_df = spark.range(1000).select(lit("USD").alias("currency"))
    currency_counts = Counter(
        values(faults.spoil_currency(duplicates_df, rate=0.6), "currency_out")
    )
    assert currency_counts == {"USD": 400} | dict.fromkeys(
        ["NTD", "twd", "TWD ", "ABC", "", None], approx_count(100)
    )


def test_duplicate_ids_are_sampled_from_all_rows_with_replacement(spark):
    df = spark.range(10_000).toDF("txn_id")
    id_pairs = values(
        faults.duplicate_ids(df, rate=0.5).where("injected"), "txn_id", "txn_id_out"
    )
    target_ids, source_ids = map(set, zip(*id_pairs))
    assert len(source_ids) == approx_count(10_000 * (1 - math.exp(-0.5)))
    assert sum(source_id in target_ids for _, source_id in id_pairs) == approx_count(
        2500
    )
    assert sum(source_id < 1000 for _, source_id in id_pairs) == approx_count(500)


def test_corrupted_amounts_and_timestamps_are_in_expected_ranges(raw):
    amounts = values(faults.spoil_amount(raw, rate=1), "amount_out")
    ranges = [(0, 0), (-1000, -1), (5_000_000, 50_000_000)]
    counts = [sum(low <= amount <= high for amount in amounts) for low, high in ranges]
    assert counts == [approx_count(len(amounts) / 3)] * 3 and sum(counts) == len(
        amounts
    )

    timestamps = values(faults.date_in_future(raw, AS_OF, rate=1), "txn_time_out")
    assert set(timestamps) == {AS_OF + timedelta(days=days) for days in range(1, 30)}


def test_one_foreign_key_per_row_becomes_null_or_unknown(raw):
    rows = collect_records(faults.break_foreign_keys(raw, rate=1))
    outcome_counts = Counter()
    for row in rows:
        broken_col = row["broken_column"]
        value = row[f"{broken_col}_out"]
        assert value is None or re.fullmatch(
            faults.UNKNOWN_ID_PREFIXES[broken_col] + "[A-Z0-9]{6}", value
        )
        assert all(
            row[name] == row[f"{name}_out"]
            for name in faults.UNKNOWN_ID_PREFIXES
            if name != broken_col
        )
        outcome_counts[broken_col, value is None] += 1
    assert list(outcome_counts.values()) == [approx_count(len(rows) / 8)] * 8


def test_name_noise(spark, sample_exports):
    rows = collect_records(jobs.inject_name_noise(spark, sample_exports))
    transforms = {
        "pad": " {}  ".format,
        "upper": str.upper,
        "lower": str.lower,
        "none": str,
    }
    rates = {"pad": 0.04, "upper": 0.02, "lower": 0.02, "none": 0.92}
    assert Counter(row["noise"] for row in rows) == {
        noise: approx_count(rate * len(rows)) for noise, rate in rates.items()
    }
    for row in rows:
        assert row["name_out"] == (
            None if row["name"] is None else transforms[row["noise"]](row["name"])
        )


@pytest.mark.parametrize(
    ("job", "chosen", "per_mille"),
    [
        (jobs.inject_duplicate_ids, "injected", 15),
        (jobs.inject_broken_fks, "broken_column IS NOT NULL", 10),
        (jobs.inject_bad_currency, "injected", 8),
        (jobs.inject_bad_amount, "injected", 6),
        (jobs.inject_future_time, "injected", 4),
    ],
)
def test_fault_jobs_preserve_all_rows_and_inject_at_default_rate(
    spark, sample_exports, empty_exports, job, chosen, per_mille
):
    flagged_df = job(spark, sample_exports)
    original_cols = [
        name for name in flagged_df.columns if name in RAW_TRANSACTIONS.columns
    ]
    feed = query_exports(sample_exports, "FROM raw_transactions").select(original_cols)
    assert_same_rows(flagged_df.select(original_cols).toArrow(), feed)
    assert flagged_df.where(chosen).count() == feed.num_rows * per_mille // 1000
    assert job(spark, empty_exports).isEmpty()


def test_detection_rates_match_probabilities_implied_by_rules(spark, sample_exports):
    clean_pdf = query_exports(sample_exports, f"FROM {quality_sql.clean()}").to_pandas()
    p_requires_merchant = (
        (clean_pdf.source_system == "CC") | (clean_pdf.txn_type == "purchase")
    ).mean()
    p_same_source = (clean_pdf.source_system.value_counts(normalize=True) ** 2).sum()
    detection_probs = {
        "amount": 1,
        "time": 1,
        "currency": 0.5,
        "reference": (2 + p_requires_merchant) / 4,
        "duplicate": p_same_source,
    }

    results = values(jobs.fault_detection_rates(spark, sample_exports))
    assert [fault for fault, _, _ in results] == sorted(detection_probs)
    for fault, injected, detected in results:
        assert injected == int(len(clean_pdf) * Decimal(str(faults.FAULT_RATES[fault])))
        stddev = math.sqrt(
            injected * detection_probs[fault] * (1 - detection_probs[fault])
        )
        assert abs(detected - injected * detection_probs[fault]) <= 5 * stddev


@pytest.fixture(scope="module")
def generator(spark) -> Generator:
    return Generator(spark, delivery_id=run_id(1), arrival=AS_OF)


def test_raw_layer_without_faults_is_valid_and_matches_transaction_profiles(
    spark, generator
):
    raw_layer = generator.raw_layer(
        START,
        months=2,
        sizes=Sizes(20_000, 400, 500, 50),
        fault_rates={},
        first_number=7,
    )
    assert [raw_layer[spec].count() for spec in RAW_TABLES] == [20_000, 400, 500, 50, 5]
    assert all(
        df.schema.toNullable() == spec.schema.toNullable()
        for spec, df in raw_layer.items()
    )
    assert (
        get_clean_transactions(DataFrameTableProvider(spark, raw_layer), AS_OF).count()
        == 20_000
    )

    feed_pdf = raw_layer[RAW_TRANSACTIONS].toArrow().to_pandas()
    assert (
        feed_pdf.txn_id.min() == "T000000000007"
        and feed_pdf.account_id.nunique() == 500
    )
    assert (
        START <= feed_pdf.txn_time.min()
        and feed_pdf.txn_time.max() <= START + timedelta(days=61)
    )
    assert (feed_pdf.merchant_id.notna() == (feed_pdf.source_system == "CC")).all()
    for source, txn_type, share, low, high in TRANSACTION_PROFILES:
        amounts = feed_pdf.amount[
            (feed_pdf.source_system == source) & (feed_pdf.txn_type == txn_type)
        ]
        assert (
            len(amounts) == approx_count(20_000 * share)
            and low <= amounts.min()
            and amounts.max() <= high
        )

    customers = collect_records(raw_layer[RAW_CUSTOMERS])
    assert set(values(raw_layer[RAW_ACCOUNTS], "customer_id")) <= {
        row["customer_id"] for row in customers
    }
    for row in customers:
        assert re.fullmatch(r"09\d\d-\d{3}-\d{3}", row["phone"])
        assert re.fullmatch(
            row["name"].lower().replace(" ", "") + r"\.[a-z0-9]{6}@example\.test",
            row["email"],
        )
    assert values(generator.customers(400)) == values(raw_layer[RAW_CUSTOMERS])


def test_default_faults_quarantine_about_28_rows_per_1000(spark, generator):
    tables = DataFrameTableProvider(spark, generator.raw_layer(START))
    rules = build_standard_rules(tables, AS_OF)
    counts = {
        row["rule_id"]: row
        for row in collect_records(
            count_rule_failures(validate_feed(tables, rules), rules)
        )
    }
    assert (
        counts["R002"]["total_cnt"],
        counts["R002"]["fail_cnt"],
        counts["R004"]["fail_cnt"],
    ) == (100_000, 600, 400)
    assert sum(row["first_cnt"] for row in counts.values()) == pytest.approx(
        2800, abs=150
    )


def test_generates_transactions_from_existing_master_data(
    spark, awkward_exports, raw, generator
):
    exports = ExportFolder(spark, awkward_exports)
    feed_df = generator.transactions(
        raw.count(), exports, AS_OF - timedelta(days=90), AS_OF
    )
    known_ids = set(values(exports.read(RAW_ACCOUNTS), "account_id"))
    account_ids = values(feed_df, "account_id")
    assert feed_df.dtypes == raw.dtypes and len(account_ids) == raw.count()
    unmatched_ids = [
        account_id for account_id in account_ids if account_id not in known_ids
    ]
    assert 0 < len(unmatched_ids) <= len(account_ids) // 100
    assert all(
        account_id is None or account_id.startswith("AC_BAD_")
        for account_id in unmatched_ids
    )
