"""Compute plausible amount limits by iterative outlier removal (sigma clipping) on a log scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, sqrt, when

from txnmart.operators.joins import lookup_join
from txnmart.scratch import materialize

# Prevents floating-point error from dropping a value that lies exactly on a limit.
TOLERANCE = 1e-12


def compute_amount_limits(
    fact_df: DataFrame, by: Sequence[str], sigma: float = 3.0, max_iter: int = 10
) -> DataFrame:
    """Return ``txn_cnt``, ``kept_cnt``, ``lower_limit`` and ``upper_limit`` for the positive amounts in each group.

    Each iteration permanently drops amounts more than ``sigma`` standard deviations from the mean of those remaining.
    The remaining amounts always form a contiguous range, so an iteration needs only one aggregation over the distinct
    amounts and never rewrites them.
    """
    amounts_df = materialize(
        fact_df.filter(col("amount") > 0)
        .groupBy(*by, "amount")
        .agg(count("*").alias("rows"))
        .select(*by, "rows", log("amount").alias("x"))
    )
    x = col("x")
    weight = col("rows")
    mean = col("mean")
    margin = col("deviation") * sigma
    # Center the sums on the previous mean to keep the variance numerically stable.
    mean_shift = F.sum(weight * (x - mean)) / F.sum(weight)
    variance = (
        F.sum(weight * (x - mean) * (x - mean)) / F.sum(weight)
        - mean_shift * mean_shift
    )
    agg_exprs = [
        F.max("txn_cnt").alias("txn_cnt"),
        F.sum(weight).alias("kept_cnt"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
        (F.max(mean) + mean_shift).alias("mean"),
        sqrt(when((F.min(x) < F.max(x)) & (variance > 0), variance).otherwise(0)).alias(
            "deviation"
        ),
    ]

    def summarize(inliers_df: DataFrame) -> DataFrame:
        return materialize(inliers_df.groupBy(*by).agg(*agg_exprs))

    def is_outlier(value: Column) -> Column:
        return F.abs(value - mean) > margin + TOLERANCE

    initial_df = materialize(
        amounts_df.groupBy(*by).agg(
            F.sum(weight).alias("txn_cnt"), avg(x).alias("mean")
        )
    )
    stats_df = summarize(lookup_join(amounts_df, initial_df, by, "inner"))
    low, high = col("low"), col("high")
    for _ in range(max_iter):
        if stats_df.filter(is_outlier(low) | is_outlier(high)).isEmpty():
            break
        stats_df = summarize(
            lookup_join(amounts_df, stats_df, by, "inner").filter(
                x.between(low, high) & ~is_outlier(x)
            )
        )
    return stats_df.select(
        *by,
        "txn_cnt",
        "kept_cnt",
        exp(mean - margin).alias("lower_limit"),
        exp(mean + margin).alias("upper_limit")
    )
