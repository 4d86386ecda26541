"""Warehouse status metrics, computed from the tables rather than the run log's counters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from txnmart.operators.frames import combine_columns_by_key, union_all
from txnmart.schemas import DQ_RESULTS, ETL_STATE, FACT, QUARANTINE, RUN_LOG, STAGING
from txnmart.sources.tables import TableProvider

_TABLES_BY_COUNT_COLUMN = {
    "log_rows": RUN_LOG,
    "stg_rows": STAGING,
    "quarantine_rows": QUARANTINE,
    "dq_rows": DQ_RESULTS,
    "run_fact_rows": FACT,
}


def count_rows_by_run(tables: TableProvider) -> DataFrame:
    """Count the rows per run id in the run log, staging, quarantine, rule results and fact tables."""
    tagged_df = union_all(
        tables.read(spec).select("run_id", lit(name).alias("table"))
        for name, spec in _TABLES_BY_COUNT_COLUMN.items()
    )
    return tagged_df.groupBy("run_id").agg(
        *(
            count_if(col("table") == name).alias(name)
            for name in _TABLES_BY_COUNT_COLUMN
        )
    )


def get_warehouse_status(tables: TableProvider, feed: str) -> DataFrame:
    """Return a single row with the fact table's row count and the feed's watermark."""
    fact_count_df = tables.read(FACT).agg(count("*").alias("fact_rows"))
    return combine_columns_by_key(
        [
            fact_count_df,
            tables.read(ETL_STATE)
            .filter(col("pipeline_name") == feed)
            .select("last_watermark"),
        ]
    )
