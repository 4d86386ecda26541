"""Predefined fault injection jobs for the tables at ``location``. None of them modifies a table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from txnmart.defaults import AS_OF, SEED
from txnmart.operators.sampling import ROW_ID
from txnmart.quality.bank_rules import get_clean_transactions, build_standard_rules
from txnmart.schemas import RAW_CUSTOMERS, RAW_TRANSACTIONS, TXN_KEY
from txnmart.scratch import materialize
from txnmart.sources.warehouse import open_tables
from txnmart.synthetic import faults


def inject_name_noise(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return customer names alongside a copy with whitespace and case noise, to test name standardization."""
    names_df = (
        open_tables(spark, location)
        .read(RAW_CUSTOMERS)
        .select("customer_id", "ingestion_time", "name")
    )
    return faults.add_name_noise(names_df, seed=seed).drop("injected")


def inject_duplicate_ids(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return transaction ids alongside a copy with duplicates injected at a fixed rate, to test the duplicate rule."""
    return faults.duplicate_ids(
        _read_raw_transactions(spark, location, "txn_time", "amount"), seed=seed
    )


def inject_broken_fks(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return foreign keys alongside a copy with one key broken in a fixed fraction of rows, to test the FK rules."""
    foreign_keys_df = _read_raw_transactions(
        spark, location, *faults.UNKNOWN_ID_PREFIXES
    )
    return faults.break_foreign_keys(foreign_keys_df, seed=seed).drop("injected")


def inject_bad_currency(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return currencies alongside a copy with a fixed fraction corrupted, to test standardization and the allowlist."""
    return faults.spoil_currency(
        _read_raw_transactions(spark, location, "txn_time", "currency"), seed=seed
    )


def inject_bad_amount(
    spark: SparkSession, location: str, seed: int = SEED
) -> DataFrame:
    """Return amounts alongside a copy with a fixed fraction out of range, to test the amount rule."""
    return faults.spoil_amount(
        _read_raw_transactions(spark, location, "txn_time", "amount"), seed=seed
    )


def inject_future_time(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Return timestamps alongside a copy with a fixed fraction future-dated, to test the time rule and watermark."""
    return faults.date_in_future(
        _read_raw_transactions(spark, location, "txn_time", "amount"), as_of, seed=seed
    )


def fault_detection_rates(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """For each kind of fault put into the clean raw transactions, how many of the spoiled rows the rules catch."""
    tables = open_tables(spark, location)
    # Clean rows have unique keys, so the key hash serves as a row id without numbering duplicates.
    clean_df = materialize(
        get_clean_transactions(tables, as_of).select(
            *RAW_TRANSACTIONS.columns, xxhash64(*TXN_KEY).alias(ROW_ID)
        )
    )
    return faults.compute_detection_rates(
        clean_df,
        build_standard_rules(tables, as_of),
        faults.build_transaction_fault_injectors(as_of, seed=seed),
    )


def _read_raw_transactions(
    spark: SparkSession, location: str, *columns: str
) -> DataFrame:
    return (
        open_tables(spark, location).read(RAW_TRANSACTIONS).select(*TXN_KEY, *columns)
    )
