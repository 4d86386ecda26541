"""Predefined jobs for end-to-end loads and individual load steps.

Each job runs in a sandbox seeded from the tables at ``location`` and returns its output. To load a persistent
warehouse, use ``Loader`` directly.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from txnmart.defaults import INGESTION_CUTOFFS, AS_OF, FEED, RUN_ID
from txnmart.operators.frames import combine_columns_by_key
from txnmart.plans import dimensions
from txnmart.plans.dimensions import DIMENSIONS, Dimension, load_dimension
from txnmart.plans.extract import split_by_arrival
from txnmart.plans.fact import (
    MEASURES,
    build_fact_rows,
    preview_changes,
    surrogate_key_lookups,
    with_business_ids,
)
from txnmart.plans.history import history_table_spec, merge_history
from txnmart.plans.load import FULL, INCREMENTAL, Loader
from txnmart.plans.replay import replay_safety
from txnmart.plans.run_records import recover_log
from txnmart.plans.staging import staging_rows
from txnmart.plans.status import get_warehouse_status
from txnmart.quality.bank_rules import (
    validate_feed,
    get_clean_transactions,
    build_standard_rules,
)
from txnmart.quality.results import build_quarantine_rows, build_rule_results
from txnmart.schemas import (
    DQ_RESULTS,
    FACT,
    PER_RUN_TABLES,
    QUARANTINE,
    RAW_CUSTOMERS,
    RAW_TABLES,
    RAW_TRANSACTIONS,
    RUN_COUNTERS,
    RUN_LOG,
    STAGING,
    PERSISTENT_TABLES,
    TXN_KEY,
)
from txnmart.sources.warehouse import create_scratch_table, open_tables, sandbox

_FACT_OUTPUT_COLUMNS = (
    *TXN_KEY,
    *MEASURES,
    *(dimension.key for dimension in DIMENSIONS),
)


def etl_first_load(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the star schema from the raw layer alone, and return the fact table with business ids."""
    warehouse = sandbox(open_tables(spark, location), RAW_TABLES)
    Loader(warehouse, as_of=as_of).run(FULL)
    return with_business_ids(warehouse.read(FACT), warehouse).select(
        *_FACT_OUTPUT_COLUMNS
    )


def etl_full_run(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, feed: str = FEED
) -> DataFrame:
    """Load all raw transactions into the existing mart, and return the log entry, fact size and watermark."""
    warehouse = sandbox(open_tables(spark, location), PERSISTENT_TABLES)
    run = Loader(warehouse, feed, as_of=as_of).run(FULL)
    log_entry_df = warehouse.table(RUN_LOG).read_run(run.run_id)
    run_summary_df = log_entry_df.select(
        "run_id", "status", *RUN_COUNTERS, "watermark_start", "watermark_end"
    )
    return combine_columns_by_key(
        [run_summary_df, get_warehouse_status(warehouse, feed)]
    )


def etl_incremental_run(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, feed: str = FEED
) -> DataFrame:
    """Load the transactions past the watermark, and return the whole fact with this run's rows marked as ``loaded``."""
    warehouse = sandbox(open_tables(spark, location), PERSISTENT_TABLES)
    run = Loader(warehouse, feed, as_of=as_of).run(INCREMENTAL)
    loaded_flag = col("run_id").eqNullSafe(run.run_id).alias("loaded")
    return with_business_ids(warehouse.read(FACT), warehouse).select(
        *_FACT_OUTPUT_COLUMNS, loaded_flag
    )


def staging_load(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, run_id: str = RUN_ID
) -> DataFrame:
    """Standardize the raw transactions into the staging table, marking suspected double posts."""
    tables = open_tables(spark, location)
    staging_table = create_scratch_table(spark, STAGING)
    staging_table.replace_run(
        run_id, staging_rows(tables.read(RAW_TRANSACTIONS), run_id, as_of)
    )
    return staging_table.read()


def dq_rule_results(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, run_id: str = RUN_ID
) -> DataFrame:
    """Store how many raw transactions fail each rule."""
    tables = open_tables(spark, location)
    rules = build_standard_rules(tables, as_of)
    results_table = create_scratch_table(spark, DQ_RESULTS)
    results_table.replace_run(
        run_id, build_rule_results(validate_feed(tables, rules), rules, run_id, as_of)
    )
    return results_table.read()


def quarantine_load(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, run_id: str = RUN_ID
) -> DataFrame:
    """Write each invalid raw transaction to the quarantine table, along with its first failed rule."""
    tables = open_tables(spark, location)
    quarantine_table = create_scratch_table(spark, QUARANTINE)
    quarantine_table.replace_run(
        run_id,
        build_quarantine_rows(
            validate_feed(tables, build_standard_rules(tables, as_of)), run_id, as_of
        ),
    )
    return quarantine_table.read()


def dim_customer_upsert(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest version of each customer in the raw feed into the dimension, with a normalized name."""
    return _dimension_upsert(spark, location, dimensions.CUSTOMER, as_of)


def dim_account_upsert(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest version of each account in the raw feed into the dimension."""
    return _dimension_upsert(spark, location, dimensions.ACCOUNT, as_of)


def dim_merchant_upsert(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest version of each merchant in the raw feed into the dimension."""
    return _dimension_upsert(spark, location, dimensions.MERCHANT, as_of)


def dim_channel_upsert(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest version of each channel in the raw feed into the dimension."""
    return _dimension_upsert(spark, location, dimensions.CHANNEL, as_of)


def dim_customer_history(
    spark: SparkSession, location: str, cuts: Sequence[datetime] = INGESTION_CUTOFFS
) -> DataFrame:
    """Merge the raw customers into an SCD2 history table, one ingestion batch at a time."""
    tables = open_tables(spark, location)
    warehouse = sandbox(tables)
    for batch_df in split_by_arrival(tables.read(RAW_CUSTOMERS), cuts):
        merge_history(warehouse, dimensions.CUSTOMER, batch_df)
    return warehouse.read(history_table_spec(dimensions.CUSTOMER))


def fact_upsert(
    spark: SparkSession, location: str, as_of: datetime = AS_OF, run_id: str = RUN_ID
) -> DataFrame:
    """Merge the clean raw transactions into the fact, with surrogate keys from the dimensions as they are."""
    tables = open_tables(spark, location)
    fact_table = sandbox(tables, [FACT]).table(FACT)
    fact_table.merge(
        build_fact_rows(
            get_clean_transactions(tables, as_of, also=surrogate_key_lookups(tables)),
            run_id,
            as_of,
        ),
        run_id,
    )
    return fact_table.read()


def fact_change_preview(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Dry-run the fact merge, and return what each clean raw transaction would insert or update."""
    tables = open_tables(spark, location)
    return preview_changes(tables.read(FACT), get_clean_transactions(tables, as_of))


def purge_run(
    spark: SparkSession, location: str, run_id: str | None = None
) -> DataFrame:
    """Delete a run's output and return the remaining fact rows. Defaults to the run with the most fact rows."""
    tables = open_tables(spark, location)
    warehouse = sandbox(tables, [FACT, *filter(tables.has, PER_RUN_TABLES)])
    if run_id is None:
        row_counts_df = (
            warehouse.read(FACT).filter(isnotnull("run_id")).groupBy("run_id").count()
        )
        largest_run = row_counts_df.orderBy(desc("count"), "run_id").first()
        run_id = largest_run.run_id if largest_run else None
    if run_id is not None:
        warehouse.purge_run(run_id)
    return warehouse.read(FACT)


def replay_safety_report(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each successful run's range is still in the raw layer, and how many facts a replay would lose."""
    tables = open_tables(spark, location)
    return replay_safety(
        tables.read(RUN_LOG), tables.read(RAW_TRANSACTIONS), tables.read(FACT)
    )


def run_log_recovery(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Mark runs interrupted by an outage as failed, reopen previously failed runs, and return the full log."""
    log_table = sandbox(open_tables(spark, location), [RUN_LOG]).table(RUN_LOG)
    log_table.update(lambda log_df: recover_log(log_df, as_of))
    return log_table.read()


def _dimension_upsert(
    spark: SparkSession, location: str, dimension: Dimension, as_of: datetime
) -> DataFrame:
    tables = open_tables(spark, location)
    warehouse = sandbox(tables, [dimension.table, dimension.master])
    load_dimension(warehouse, dimension, tables.read(RAW_TRANSACTIONS), as_of)
    return warehouse.read(dimension.table)
