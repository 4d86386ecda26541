"""Built-in jobs for approximate aggregation, record linkage and modeling on the tables at ``location``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnmart.analytics import (
    anomalies,
    failure_risk,
    limits,
    linkage,
    segments,
    sketches,
)
from txnmart.defaults import AS_OF, SEED
from txnmart.functions.numbers import is_failed
from txnmart.quality.bank_rules import get_clean_transactions
from txnmart.schemas import (
    DIM_ACCOUNT,
    FACT,
    PAYMENT_KEY,
    RAW_CUSTOMERS,
    RAW_TRANSACTIONS,
    TXN_KEY,
)
from txnmart.scratch import create_scratch_dir
from txnmart.sources.warehouse import open_tables

TRAIN_BEFORE = datetime(2025, 10, 1, tzinfo=UTC)


def approx_active_parties(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily and monthly active accounts and customers per source system."""
    return sketches.estimate_active_parties(open_tables(spark, location).read(FACT))


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts per transaction type and currency."""
    return sketches.estimate_amount_quantiles(
        open_tables(spark, location).read(FACT), ["txn_type", "currency_std"]
    )


def approx_heavy_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter accounts per source: all with at least 1% of its raw rows, and none with under 0.5%."""
    return sketches.find_heavy_hitter_accounts(
        open_tables(spark, location).read(RAW_TRANSACTIONS)
    )


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customer IDs that likely belong to the same entity, based on a shared ID hash, phone or email."""
    return linkage.find_identity_clusters(
        open_tables(spark, location).read(RAW_CUSTOMERS)
    )


def duplicate_chains(spark: SparkSession, location: str) -> DataFrame:
    """Link each payment to its corrections and duplicate postings, even when their transaction IDs differ."""
    return linkage.find_payment_chains(
        open_tables(spark, location).read(RAW_TRANSACTIONS)
    )


def amount_limits_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Derive amount limits per transaction type from the mart, to refine the quality rules' single fixed range."""
    return limits.compute_amount_limits(
        open_tables(spark, location).read(FACT), ["txn_type"]
    )


def failure_risk_model(
    spark: SparkSession,
    location: str,
    train_before: datetime = TRAIN_BEFORE,
    model_path: str | None = None,
) -> DataFrame:
    """Learn from earlier facts which transactions fail, store the model, and score the later facts with it.

    The model is saved to ``model_path``, which must be new; by default it goes to scratch space.
    """
    fact_df = open_tables(spark, location).read(FACT)
    model_path = model_path or f"{create_scratch_dir(spark, 'failure-risk').path}/model"
    failure_risk.train_model(fact_df.filter(col("txn_time") < train_before)).save(
        model_path
    )
    model = failure_risk.load_model(spark, model_path)
    scored_df = failure_risk.score(
        model, fact_df.filter(col("txn_time") >= train_before)
    )
    return scored_df.select(*TXN_KEY, is_failed().alias("failed"), "fail_probability")


def account_segments(
    spark: SparkSession, location: str, count: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster accounts into segments by activity, typical amount and card usage."""
    return segments.segment_accounts(
        open_tables(spark, location).read(FACT), count, seed=seed
    )


def transaction_anomaly_scores(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each clean raw transaction by how far it deviates from its account's history in the mart."""
    tables = open_tables(spark, location)
    baseline = anomalies.fit_baseline(tables.read(FACT), tables.read(DIM_ACCOUNT))
    scored_df = anomalies.score(get_clean_transactions(tables, as_of, also=baseline))
    return scored_df.select(
        *TXN_KEY,
        *PAYMENT_KEY,
        "currency_std",
        "txn_type",
        "history_cnt",
        *anomalies.SCORE_COLUMNS,
    )
