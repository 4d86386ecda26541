"""Explanations of repeated transactions. Distinct counts are costly, so they are taken over the repeats only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from txnmart.operators.duplicates import find_duplicate_rows
from txnmart.quality.profile import occurrence_aggregates
from txnmart.schemas import MONEY_TOTAL, PAYMENT_KEY, TXN_KEY


def summarize_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicate transaction key, classified as 'copy' if all payloads match, else 'conflict'."""
    payload = struct(
        *(
            name
            for name in raw_df.columns
            if name not in (*TXN_KEY, "ingestion_time", "run_id")
        )
    )
    copy_count, first_seen, last_seen = occurrence_aggregates("copy_cnt")
    variant_count = count_distinct(payload)
    return (
        find_duplicate_rows(raw_df, TXN_KEY)
        .groupBy(*TXN_KEY)
        .agg(
            copy_count,
            count_distinct("run_id").alias("delivery_cnt"),
            variant_count.alias("variant_cnt"),
            when(variant_count == 1, "copy").otherwise("conflict").alias("kind"),
            first_seen,
            last_seen,
        )
    )


def summarize_suspected_duplicates(raw_df: DataFrame) -> DataFrame:
    """One row per suspected double post, with the money booked beyond the first of its distinct transactions."""
    distinct_txn_count = count_distinct(struct(*TXN_KEY))
    return (
        find_duplicate_rows(raw_df, PAYMENT_KEY)
        .groupBy(*PAYMENT_KEY)
        .agg(
            count("*").alias("row_cnt"),
            distinct_txn_count.alias("key_cnt"),
            (col("amount") * (distinct_txn_count - 1))
            .cast(MONEY_TOTAL)
            .alias("excess_amount"),
            F.min("txn_id").alias("first_txn_id"),
        )
    )
