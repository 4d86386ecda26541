"""Predefined streaming jobs. Each streams all available exports in ``folder`` into a sandbox and then stops."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from txnmart.defaults import INGESTION_CUTOFFS, AS_OF
from txnmart.files import write_parquet
from txnmart.functions.text import position_in
from txnmart.plans.dimensions import CUSTOMER
from txnmart.plans.drills import PlannedStop
from txnmart.plans.extract import split_by_arrival
from txnmart.plans.fact import MEASURES
from txnmart.plans.load import Loader
from txnmart.plans.run_records import Run
from txnmart.plans.status import count_rows_by_run
from txnmart.quality.bank_rules import REFERENCED_MASTERS
from txnmart.reports.daily_totals import compute_daily_metrics
from txnmart.schemas import (
    DIM_CUSTOMER,
    FACT,
    MART_TABLES,
    RAW_CUSTOMERS,
    RAW_MASTER_TABLES,
    RAW_TRANSACTIONS,
    RUN_LOG,
    TXN_KEY,
)
from txnmart.sources.tables import ExportFolder, read_stream
from txnmart.sources.warehouse import Warehouse, sandbox
from txnmart.streaming import transactions
from txnmart.streaming.batches import make_batch_uuid
from txnmart.streaming.masters import follow_master, build_versions_table_spec


class _LandingZone:
    """A landing directory consumed by a streaming load, where each delivery becomes one micro-batch."""

    def __init__(self, loader: Loader):
        self.loader = loader
        self.path = f"{loader.warehouse.root}/inbox"
        self.arrivals = 0
        self.query_id = ""

    def receive(self, arrival: DataFrame) -> None:
        """Write the rows as new files. An empty delivery writes an empty file, so it still triggers a micro-batch."""
        write_parquet(arrival, self.path)
        self.arrivals += 1

    def catch_up(self, on_loaded: Callable[[Run], None] = lambda run: None) -> None:
        """Start the load from its checkpoint and block until all available files are processed."""
        warehouse = self.loader.warehouse
        raw = read_stream(warehouse.spark, RAW_TRANSACTIONS, self.path)
        query = transactions.start_streaming_load(
            raw, self.loader, _get_checkpoint_path(warehouse), on_loaded=on_loaded
        )
        self.query_id = query.id
        query.awaitTermination()

    def batch_no(self) -> Column:
        """Return a column that maps each row's ``run_id`` to its 1-based batch number."""
        run_ids = [
            make_batch_uuid(self.query_id, batch_id)
            for batch_id in range(self.arrivals)
        ]
        return position_in(col("run_id"), run_ids).alias("batch_no")


def stream_etl(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    cuts: Sequence[datetime] = INGESTION_CUTOFFS,
) -> DataFrame:
    """Stream each delivery into the existing mart as a logged run and return the fact rows with their batch numbers."""
    exports = ExportFolder(spark, folder)
    warehouse = sandbox(exports, (*RAW_MASTER_TABLES, *MART_TABLES))
    inbox = _LandingZone(Loader(warehouse, as_of=as_of))
    for batch_df in split_by_arrival(exports.read(RAW_TRANSACTIONS), cuts):
        inbox.receive(batch_df)
        inbox.catch_up()
    return warehouse.read(FACT).select(*TXN_KEY, *MEASURES, inbox.batch_no())


def stream_etl_restart(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    cuts: Sequence[datetime] = INGESTION_CUTOFFS,
    stop_in: int = 2,
) -> DataFrame:
    """Simulate a crash between a batch's writes and its checkpoint commit, then restart the streaming load.

    Returns the final status and warehouse row counts for each non-empty batch.
    """
    exports = ExportFolder(spark, folder)
    warehouse = sandbox(exports, RAW_MASTER_TABLES)
    inbox = _LandingZone(Loader(warehouse, as_of=as_of))
    for batch_no, batch_df in enumerate(
        split_by_arrival(exports.read(RAW_TRANSACTIONS), cuts), start=1
    ):
        inbox.receive(batch_df)
        if batch_no == stop_in:
            _simulate_crash_after_writes(inbox)
        inbox.catch_up()

    runs_df = (
        warehouse.read(RUN_LOG)
        .filter(col("rows_raw") > 0)
        .join(count_rows_by_run(warehouse), "run_id")
    )
    fact_count = col("run_fact_rows").alias("fact_rows")
    return runs_df.select(
        inbox.batch_no(),
        "log_rows",
        "status",
        "stg_rows",
        "quarantine_rows",
        "dq_rows",
        fact_count,
    )


def stream_quarantine(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Route arriving transactions to an accepted table or a quarantine, and return the quarantine."""
    exports = ExportFolder(spark, folder)
    warehouse = sandbox(exports, REFERENCED_MASTERS)
    raw = exports.stream(RAW_TRANSACTIONS)
    transactions.route_by_quality(
        raw, warehouse, _get_checkpoint_path(warehouse), as_of=as_of
    ).awaitTermination()
    return warehouse.read(transactions.STREAM_QUARANTINE)


def stream_daily_kpi(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Keep daily figures per source current from the arriving transactions, late ones included, and return them."""
    exports = ExportFolder(spark, folder)
    warehouse = sandbox(exports, REFERENCED_MASTERS)
    raw = exports.stream(RAW_TRANSACTIONS)
    transactions.track_daily_totals(
        raw, warehouse, _get_checkpoint_path(warehouse), as_of=as_of
    ).awaitTermination()
    return compute_daily_metrics(
        warehouse.read(transactions.SOURCE_TOTALS), transactions.SOURCE_GROUP_KEYS
    ).drop("touched")


def stream_duplicate_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Detect duplicate payments within and across micro-batches and return one alert per duplicated payment."""
    exports = ExportFolder(spark, folder)
    warehouse = sandbox(exports)
    raw = exports.stream(RAW_TRANSACTIONS)
    transactions.alert_on_double_posts(
        raw, warehouse, _get_checkpoint_path(warehouse)
    ).awaitTermination()
    return warehouse.read(transactions.DUPLICATE_PAYMENT_ALERTS)


def stream_dim_customer_upsert(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert incoming master records into the customer dimension and return it with each row's version time."""
    exports = ExportFolder(spark, folder)
    warehouse = sandbox(exports, [DIM_CUSTOMER])
    versions = exports.stream(RAW_CUSTOMERS)
    follow_master(
        versions, CUSTOMER, warehouse, _get_checkpoint_path(warehouse), as_of=as_of
    ).awaitTermination()
    customers_df = warehouse.read(DIM_CUSTOMER).drop("updated_at")
    version_times_df = warehouse.read(build_versions_table_spec(CUSTOMER))
    return customers_df.join(version_times_df, CUSTOMER.key, "left").select(
        *customers_df.columns, "version_time"
    )


def _get_checkpoint_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/checkpoint"


def _simulate_crash_after_writes(inbox: _LandingZone) -> None:
    stopped_runs: list[Run] = []

    def inject_failure(run: Run) -> None:
        stopped_runs.append(run)
        raise PlannedStop(
            f"Run {run.run_id} was stopped before its progress was recorded"
        )

    try:
        inbox.catch_up(on_loaded=inject_failure)
    except StreamingQueryException:
        if not stopped_runs:
            raise
