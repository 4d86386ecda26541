"""Record linkage: group records that are transitively connected by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
)

from txnmart.operators.graph import connected_components, build_edges_by_token
from txnmart.operators.joins import all_not_null, distinct_keys
from txnmart.schemas import PAYMENT_KEY, TXN_KEY

IDENTIFYING_COLUMNS = ("id_hash", "phone", "email")


def find_identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Return each customer ID with its cluster ID (the smallest customer ID in the cluster) and cluster size.

    Customers are linked when any of their versions share an ID hash, phone or email, ignoring case and leading or
    trailing spaces.
    """
    tokens = (
        struct(lit(name).alias("column"), lower(trim(name)).alias("value"))
        for name in IDENTIFYING_COLUMNS
    )
    tokens_df = (
        customers_df.filter(isnotnull("customer_id"))
        .select(col("customer_id").alias("node"), inline(array(*tokens)))
        .filter(col("value") != "")
    )
    clusters_df = connected_components(
        build_edges_by_token(tokens_df, ["column", "value"])
    )
    return (
        distinct_keys(customers_df, ["customer_id"])
        .join(
            clusters_df.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def find_payment_chains(raw_df: DataFrame) -> DataFrame:
    """Return each transaction that is linked to another, with its chain's smallest key and size.

    Two transactions are linked when any of their rows match on account, time and amount. A corrected transaction has
    multiple rows, so a chain can span more than one link.
    """
    keys_df = raw_df.filter(all_not_null([*TXN_KEY, *PAYMENT_KEY])).select(
        struct(*TXN_KEY).alias("node"), *PAYMENT_KEY
    )
    return connected_components(build_edges_by_token(keys_df, PAYMENT_KEY)).select(
        "node.*",
        col("component.txn_id").alias("chain_txn_id"),
        col("component.source_system").alias("chain_source"),
        col("size").alias("chain_size"),
    )
