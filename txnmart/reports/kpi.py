"""Business KPIs computed from the fact table.

``fail_rate_pct`` is the percentage of transactions with status 'failed'; it is not a data quality metric.
``total_amount`` includes failed transactions, and mixes currencies without conversion unless a report groups by currency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    month,
    trunc,
    year,
    zeroifnull,
)

from txnmart.functions.display import (
    SHORT_TIME_FORMAT,
    format_amount,
    format_metric,
    format_timestamp,
)
from txnmart.functions.numbers import fail_rate_pct, is_failed, rounded_percent
from txnmart.functions.times import day_bucket
from txnmart.operators.joins import all_not_null
from txnmart.operators.ordered import with_row_number, top_n_per_group
from txnmart.operators.skew import null_safe_join
from txnmart.schemas import MONEY_TOTAL


def overall(fact: DataFrame) -> DataFrame:
    """One row with the count, amount, failure rate and time span of all transactions, and their text for cards."""
    metrics = fact.agg(
        *_metric_aggregates(),
        F.min("txn_time").alias("min_txn_time"),
        F.max("txn_time").alias("max_txn_time")
    )
    return metrics.withColumns(
        {
            "amount_text": format_amount(col("total_amount")),
            "fail_rate_text": format_metric(zeroifnull("fail_rate_pct"), 2, "%"),
            "min_time_text": format_timestamp(col("min_txn_time"), SHORT_TIME_FORMAT),
            "max_time_text": format_timestamp(col("max_txn_time"), SHORT_TIME_FORMAT),
        }
    )


def summarize_by_source(fact: DataFrame) -> DataFrame:
    """Return the transaction count and failure rate per source system, ranked by descending count."""
    return with_row_number(
        _counts_by(fact, "source_system"),
        [desc("cnt"), asc_nulls_last("source_system")],
    )


def get_top_txn_types(fact: DataFrame, limit: int = 12) -> DataFrame:
    """Return the most frequent transaction types and their failure rates. Null counts as a separate type."""
    return top_n_per_group(
        _counts_by(fact, "txn_type"), [desc("cnt"), asc_nulls_last("txn_type")], limit
    )


def compute_daily_trend(fact: DataFrame) -> DataFrame:
    """Count, amount and failure rate of each day that has transactions, oldest first."""
    dated_txns = fact.filter(isnotnull("txn_time"))
    return (
        dated_txns.groupBy(day_bucket(col("txn_time")).alias("day"))
        .agg(*_metric_aggregates())
        .orderBy("day")
    )


def summarize_by_risk_and_channel(
    fact: DataFrame, customers: DataFrame, accounts: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return KPIs and distinct customer counts per risk level, account type, channel type and currency."""
    # Pre-aggregate to limit join skew: a hot account is reduced to a few rows before the dimension joins.
    aggregated = fact.groupBy(
        "customer_sk", "account_sk", "channel_sk", "currency_std"
    ).agg(*_additive_aggregates())
    aggregated = null_safe_join(
        aggregated, channels.select("channel_sk", "channel_type"), ["channel_sk"]
    )
    aggregated = null_safe_join(
        aggregated, accounts.select("account_sk", "account_type"), ["account_sk"]
    )
    aggregated = null_safe_join(
        aggregated, customers.select("customer_sk", "risk_level"), ["customer_sk"]
    )
    return aggregated.groupBy(
        "risk_level", "account_type", "channel_type", "currency_std"
    ).agg(
        F.sum("txn_cnt").alias("txn_cnt"),
        count_distinct("customer_sk").alias("customer_cnt"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        rounded_percent(F.sum("failed_cnt"), F.sum("txn_cnt")).alias("fail_rate_pct"),
    )


def get_top_merchants(
    fact: DataFrame, merchants: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top merchants by total amount for each merchant category and currency."""
    sales = (
        fact.filter(isnotnull("amount"))
        .groupBy("merchant_sk", "currency_std")
        .agg(*_metric_aggregates())
    )
    group_cols = ["mcc", "currency_std"]
    top_merchants = top_n_per_group(
        sales.join(merchants, "merchant_sk"),
        [desc("total_amount"), "merchant_id"],
        limit,
        group_cols,
    )
    return top_merchants.select(
        *group_cols,
        "row_no",
        "merchant_id",
        "merchant_name",
        "txn_cnt",
        "total_amount",
        "fail_rate_pct"
    )


def compute_monthly_activity(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly totals per account and currency, with the prior calendar month's amount and a running total."""
    partition_cols = ["account_sk", "currency_std"]
    monthly_totals = (
        fact.filter(all_not_null(["txn_time", "amount"]))
        .groupBy(*partition_cols, trunc("txn_time", "month").alias("month_start"))
        .agg(*_additive_aggregates())
        .join(accounts, "account_sk")
    )
    month_window = Window.partitionBy(*partition_cols).orderBy(
        year("month_start") * 12 + month("month_start")
    )
    amount_sum = F.sum("total_amount")
    return monthly_totals.select(
        "account_id",
        "currency_std",
        "month_start",
        "txn_cnt",
        "failed_cnt",
        "total_amount",
        amount_sum.over(month_window.rangeBetween(-1, -1))
        .cast(MONEY_TOTAL)
        .alias("previous_amount"),
        amount_sum.over(month_window).cast(MONEY_TOTAL).alias("running_amount"),
    )


def _counts_by(fact: DataFrame, column: str) -> DataFrame:
    return fact.groupBy(column).agg(
        count("*").alias("cnt"), fail_rate_pct().alias("fail_rate_pct")
    )


def _metric_aggregates() -> list[Column]:
    fail_rate = fail_rate_pct()
    return [
        count("*").alias("txn_cnt"),
        F.sum("amount").alias("total_amount"),
        fail_rate.alias("fail_rate_pct"),
    ]


def _additive_aggregates() -> list[Column]:
    failed_count = count_if(is_failed())
    return [
        count("*").alias("txn_cnt"),
        failed_count.alias("failed_cnt"),
        F.sum("amount").alias("total_amount"),
    ]
