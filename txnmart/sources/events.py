"""Adapter for application event feeds, which have numeric IDs, floating-point values and a narrow schema."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnmart.functions.text import format_padded_id
from txnmart.operators.frames import conform_schema
from txnmart.schemas import ID_FORMATS, STAGING


def convert_events_to_staging(
    events_df: DataFrame, run_id: str, as_of: datetime
) -> DataFrame:
    """Convert each event to a staging row. Invalid amounts become null so that the data quality rules flag them."""
    id_mapping = {
        "txn_id": "event_id",
        "account_id": "user_id",
        "customer_id": "user_id",
    }
    transactions_df = events_df.select(
        *(
            format_padded_id(col(source), *ID_FORMATS[target]).alias(target)
            for target, source in id_mapping.items()
        ),
        lit(run_id).alias("run_id"),
        col("ts").alias("txn_time"),
        col("value").alias("amount"),
        col("event_type").alias("txn_type"),
    )
    return conform_schema(
        transactions_df, STAGING.schema, STAGING.defaults_at(as_of), lenient=True
    )
