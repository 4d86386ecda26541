"""Behavioral account segmentation using k-means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, exp, isnotnull, log, rint

from txnmart.defaults import SEED
from txnmart.operators.kmeans import assign_clusters
from txnmart.quality.bank_rules import CARD_SOURCE


def compute_account_features(fact_df: DataFrame) -> DataFrame:
    """Return each account's transaction count, geometric mean amount and card share, using positive amounts only."""
    return (
        fact_df.filter(isnotnull("account_sk") & (col("amount") > 0))
        .groupBy("account_sk")
        .agg(
            count("*").alias("txn_cnt"),
            exp(avg(log("amount"))).alias("typical_amount"),
            (count_if(col("source_system") == CARD_SOURCE) / count("*")).alias(
                "card_share"
            ),
        )
    )


def segment_accounts(
    fact_df: DataFrame, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``segment`` to ``compute_account_features``. Count and amount are clustered on a log scale."""
    # Round off floating-point noise, which feature scaling would amplify in an otherwise constant feature.
    features = [log("txn_cnt"), rint(log("typical_amount") * 1e10), col("card_share")]
    return assign_clusters(
        compute_account_features(fact_df), features, num_segments, seed, "segment"
    )
