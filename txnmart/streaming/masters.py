"""Streaming upserts of versioned master data into dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnmart.functions.times import audit_time
from txnmart.operators.versions import get_current_versions
from txnmart.plans.dimensions import Dimension, upsert_dimension
from txnmart.schemas import TEXT, TIME, TableSpec, columns
from txnmart.scratch import materialize
from txnmart.sources.warehouse import Warehouse
from txnmart.streaming.batches import start_foreach_batch_query


def build_versions_table_spec(dimension: Dimension) -> TableSpec:
    """Return the spec of the table that records the ingestion time of each streamed key's current version."""
    schema = columns({dimension.key}, **{dimension.key: TEXT}, version_time=TIME)
    return TableSpec(
        "meta", f"{dimension.table.table}_versions", schema, unique=((dimension.key,),)
    )


def follow_master(
    versions: DataFrame,
    dimension: Dimension,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each key into a dimension, even if versions arrive out of order.

    The latest version of each key is kept in the state store rather than the mart, because tie-breaking needs columns
    such as phone and email that the mart must not contain.
    """
    versions_table = warehouse.table(build_versions_table_spec(dimension))

    def upsert_batch(updates_df: DataFrame, _: str) -> None:
        latest_df = materialize(updates_df)
        upsert_dimension(warehouse, dimension, latest_df, audit_time(as_of))
        versions_table.merge(
            latest_df.select(dimension.key, col("ingestion_time").alias("version_time"))
        )

    return start_foreach_batch_query(
        get_current_versions(versions, dimension.key),
        upsert_batch,
        checkpoint,
        interval,
    )
