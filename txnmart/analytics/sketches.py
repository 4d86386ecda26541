"""Approximate aggregations using sketches, which need a single pass and shuffle a fixed amount of data per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    to_date,
    trunc,
    when,
)

from txnmart.operators.skew import null_safe_join
from txnmart.schemas import MONEY

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The quantile sketch uses doubles, which preserve exact cents for amounts below this magnitude.
MAX_EXACT_DOUBLE_AMOUNT = 10**13

# With this many counters, the error of a count is less than 0.1% of its group's row count.
MAX_TRACKED_ITEMS = 4000


def estimate_active_parties(fact_df: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct accounts and customers per source system. Months merge the daily sketches."""
    key_by_alias = {"account_est": "account_sk", "customer_est": "customer_sk"}
    daily_df = (
        fact_df.filter(isnotnull("txn_time"))
        .groupBy(to_date("txn_time").alias("day"), "source_system")
        .agg(
            count("*").alias("txn_cnt"),
            *(
                hll_sketch_agg(key, DISTINCT_PRECISION).alias(name)
                for name, key in key_by_alias.items()
            ),
        )
    )
    periods = create_map(lit("day"), "day", lit("month"), trunc("day", "month"))
    return (
        daily_df.select(explode(periods).alias("grain", "period_start"), "*")
        .groupBy("grain", "period_start", "source_system")
        .agg(
            F.sum("txn_cnt").alias("txn_cnt"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_by_alias
            ),
        )
    )


def estimate_amount_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return ``txn_cnt`` and one column per quantile for each group. Every estimate is an amount from that group."""
    amounts_df = df.filter(isnotnull("amount"))
    amount_double = col("amount").cast("double")
    estimates_df = (
        amounts_df.groupBy(*by)
        .agg(
            count("*").alias("txn_cnt"),
            percentile_approx(
                amount_double, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(*by, "txn_cnt", posexplode("estimates").alias("position", "estimate"))
    )
    # Amounts this large are rare, so data skipping on file statistics makes this second scan almost free.
    large_amounts_df = (
        amounts_df.filter(
            ~col("amount").between(-MAX_EXACT_DOUBLE_AMOUNT, MAX_EXACT_DOUBLE_AMOUNT)
        )
        .groupBy(*by, amount_double.alias("estimate"))
        .agg(F.max("amount").alias("exact"))
    )
    amount = coalesce("exact", col("estimate").try_cast(MONEY))
    return (
        null_safe_join(estimates_df, large_amounts_df, [*by, "estimate"])
        .groupBy(*by, "txn_cnt")
        .agg(
            *(
                F.max(when(col("position") == index, amount)).alias(name)
                for index, name in enumerate(quantiles)
            )
        )
    )


def find_heavy_hitter_accounts(
    txn_df: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the accounts estimated to have at least ``min_share`` of their source system's rows."""
    # Upper bound on the number of accounts that can reach min_share.
    k = int(1 / min_share) + 1
    top_accounts = call_function(
        "approx_top_k", "account_id", lit(k), lit(max(k, MAX_TRACKED_ITEMS))
    )
    return (
        txn_df.filter(isnotnull("account_id"))
        .groupBy("source_system")
        .agg(count("*").alias("source_cnt"), top_accounts.alias("leaders"))
        .select(
            "source_system",
            "source_cnt",
            inline("leaders").alias("account_id", "row_est"),
        )
        .filter(col("row_est") >= col("source_cnt") * min_share)
        .select("source_system", "account_id", "source_cnt", "row_est")
    )
