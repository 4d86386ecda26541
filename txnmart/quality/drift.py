"""Drift detection between a dimension and its master table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when

from txnmart.operators.joins import all_not_null, distinct_keys
from txnmart.operators.versions import get_current_versions

ACCOUNT_ATTRIBUTES = ("customer_id", "account_type", "status")


def detect_account_drift(
    dimension: DataFrame, master_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    """Return accounts that are 'missing', 'orphaned' or 'stale' in the dimension relative to the latest master version.

    A load only refreshes the accounts in its batch, so ``next_load_repairs`` requires the id to be in ``pending_df``.
    """
    attributes = struct(*ACCOUNT_ATTRIBUTES)
    stored_df = dimension.select("account_id", attributes.alias("stored"))
    current_df = get_current_versions(master_df, "account_id").select(
        "account_id", attributes.alias("current")
    )
    drift_type = (
        when(isnull("stored"), "missing")
        .when(isnull("current"), "orphaned")
        .otherwise("stale")
    )
    mismatched_df = stored_df.join(current_df, "account_id", "full").filter(
        ~equal_null("stored", "current")
    )
    pending_keys_df = distinct_keys(pending_df, ["account_id"]).withColumn(
        "pending", lit(True)
    )
    return mismatched_df.join(pending_keys_df, "account_id", "left").select(
        "account_id",
        drift_type.alias("finding"),
        col("stored.status").alias("stored_status"),
        col("current.status").alias("master_status"),
        all_not_null(["pending", "current"]).alias("next_load_repairs"),
    )
