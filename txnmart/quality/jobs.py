"""Data quality and diagnostic jobs for the tables at ``location``. None of the jobs modify those tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnmart.defaults import AS_OF, SEED
from txnmart.operators.constraints import ForeignKey, NotNull, Unique, write_if_valid
from txnmart.operators.duplicates import find_duplicates_within_window
from txnmart.operators.frames import union_all
from txnmart.operators.versions import as_of_join, build_change_log
from txnmart.quality import deliveries, drift, profile, repeats, results
from txnmart.quality.bank_rules import (
    RuleSet,
    validate_deliveries,
    validate_feed,
    ownership_rules,
    row_rules,
    build_standard_rules,
    with_standard_currency,
)
from txnmart.schemas import (
    DIM_ACCOUNT,
    FACT,
    PAYMENT_KEY,
    RAW_ACCOUNTS,
    RAW_CUSTOMERS,
    RAW_MASTER_TABLES,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RUN_LOG,
    TXN_KEY,
)
from txnmart.session import run_in_parallel
from txnmart.sources.warehouse import open_tables, sandbox


def dq_rule_flags(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every raw transaction with a pass/fail flag per standard rule and its first failed rule."""
    tables = open_tables(spark, location)
    rules = build_standard_rules(tables, as_of)
    flag_cols = (rule.flag for rule in rules)
    return validate_feed(tables, rules).select(
        *TXN_KEY, "txn_time", "amount", "account_id", *flag_cols, "rule_id"
    )


def dq_custom_rules(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    rule_set: RuleSet = ownership_rules,
) -> DataFrame:
    """Count failures per source system for an ordered rule set (default: the customer, ownership and status rules)."""
    tables = open_tables(spark, location)
    rules = rule_set(tables, as_of)
    return results.count_rule_failures(
        validate_feed(tables, rules), rules, by=["source_system"]
    ).drop("rule_name")


def dq_rule_overlap(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row count and total amount for each combination of failed rules."""
    tables = open_tables(spark, location)
    rules = build_standard_rules(tables, as_of)
    return results.compute_rule_overlap(validate_feed(tables, rules), rules)


def dq_daily_spikes(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each source's daily failure rate and flag spikes relative to the preceding seven days."""
    return results.detect_daily_spikes(
        validate_deliveries(open_tables(spark, location), as_of)
    )


def dq_sample_estimate(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    one_in: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Cheaply estimate each row-level rule's failure count from a random sample of the raw feed."""
    tables = open_tables(spark, location)
    transactions_df = with_standard_currency(tables.read(RAW_TRANSACTIONS))
    return results.estimate_failures(
        transactions_df, row_rules(tables, as_of), one_in, seed
    )


def constraint_check(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows that violate key constraints in the raw feed, the account master and the fact table.

    Each table is copied to a sandbox only if it has no violations.
    """
    tables = open_tables(spark, location)
    constraints_by_table = {
        RAW_TRANSACTIONS: [
            NotNull("txn_key_not_null", TXN_KEY),
            Unique("txn_key_unique", TXN_KEY),
        ],
        RAW_ACCOUNTS: [
            NotNull("account_id_not_null", ["account_id"]),
            Unique("account_id_unique", ["account_id"]),
            ForeignKey(
                "account_owner_exists", "customer_id", tables.read(RAW_CUSTOMERS)
            ),
        ],
        FACT: [
            Unique("fact_key_unique", TXN_KEY),
            ForeignKey("fact_account_exists", "account_sk", tables.read(DIM_ACCOUNT)),
            ForeignKey("fact_run_exists", "run_id", tables.read(RUN_LOG)),
        ],
    }
    target = sandbox(tables)
    write_tasks = (
        partial(
            write_if_valid, tables.read(spec), constraints, target.table(spec).overwrite
        )
        for spec, constraints in constraints_by_table.items()
    )
    return union_all(run_in_parallel(spark, write_tasks))


def raw_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column in the raw layer: null, blank and distinct counts, maximum length and skew."""
    tables = open_tables(spark, location)
    return union_all(
        profile.profile_columns(tables.read(spec)).select(
            lit(spec.flat_name).alias("table_name"), "*"
        )
        for spec in RAW_TABLES
    )


def currency_spellings(spark: SparkSession, location: str) -> DataFrame:
    """List each source's raw currency values and their standardized codes; the quarantine drops the raw value."""
    return profile.profile_currency_spellings(
        open_tables(spark, location).read(RAW_TRANSACTIONS)
    )


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """The ids that transactions use and no master holds, with a likely correction."""
    tables = open_tables(spark, location)
    raw_df = tables.read(RAW_TRANSACTIONS)
    return union_all(
        profile.find_orphan_keys(raw_df, tables.read(spec), spec.columns[0])
        for spec in RAW_MASTER_TABLES
    )


def duplicate_key_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return every duplicate transaction key, classified as identical copies or conflicting records."""
    return repeats.summarize_duplicate_keys(
        open_tables(spark, location).read(RAW_TRANSACTIONS)
    )


def duplicate_suspect_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return every suspected duplicate posting and the excess amount that may have been booked."""
    return repeats.summarize_suspected_duplicates(
        open_tables(spark, location).read(RAW_TRANSACTIONS)
    )


def near_duplicate_payments(
    spark: SparkSession, location: str, seconds: int = 60
) -> DataFrame:
    """Find likely retries that the exact duplicate flag misses: same account and amount within ``seconds``."""
    payments_df = (
        open_tables(spark, location)
        .read(RAW_TRANSACTIONS)
        .select(*TXN_KEY, *PAYMENT_KEY)
    )
    return find_duplicates_within_window(
        payments_df, ["account_id", "amount"], "txn_time", timedelta(seconds=seconds)
    )


def quarantine_recheck(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return rows that were quarantined only because of a late-arriving master record and can now be released."""
    tables = open_tables(spark, location)
    releasable_df = deliveries.find_releasable_rows(
        tables, build_standard_rules(tables, as_of, batch_keys=["run_id"])
    )
    return releasable_df.select(
        *TXN_KEY, "run_id", "amount", "ingestion_time", "rule_id", "releasable_at"
    )


def layer_reconciliation(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile raw row counts and amounts with the quarantined, superseded and live totals per delivery and source."""
    tables = open_tables(spark, location)
    return deliveries.reconcile_deliveries(
        tables.read(RAW_TRANSACTIONS), row_rules(tables, as_of)
    )


def watermark_skipped_rows(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows per delivery that an event-time watermark would skip, with and without future-dated rows."""
    return deliveries.count_skipped_by_watermark(
        open_tables(spark, location).read(RAW_TRANSACTIONS)
    )


def account_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the history of account owner, type and status changes, which the dimension does not retain."""
    accounts_df = open_tables(spark, location).read(RAW_ACCOUNTS)
    return build_change_log(
        accounts_df, "account_id", drift.ACCOUNT_ATTRIBUTES, keep=["run_id"]
    )


def dim_account_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return accounts that differ between the dimension and the master, and whether the next load would fix them."""
    return drift.detect_account_drift(
        *map(
            open_tables(spark, location).read,
            (DIM_ACCOUNT, RAW_ACCOUNTS, RAW_TRANSACTIONS),
        )
    )


def account_status_at_txn_time(spark: SparkSession, location: str) -> DataFrame:
    """Return every raw transaction with the account status and owner known as of the transaction time."""
    tables = open_tables(spark, location)
    payments_df = tables.read(RAW_TRANSACTIONS).select(*TXN_KEY, *PAYMENT_KEY)
    return as_of_join(
        payments_df,
        tables.read(RAW_ACCOUNTS),
        "account_id",
        "txn_time",
        ["status", "customer_id"],
    ).select(
        *payments_df.columns,
        col("version.ingestion_time").alias("version_time"),
        col("version.status").alias("account_status"),
        col("version.customer_id").alias("owner_id"),
    )
