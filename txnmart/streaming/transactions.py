"""Queries over a stream of raw transactions.

Progress is by source offsets, not by event time, so no row is skipped for being late. The rules are applied per
micro-batch, where they see the masters as they are then and skewed joins are split as in a batch job.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from txnmart.functions.times import audit_time
from txnmart.operators.joins import all_not_null
from txnmart.plans.load import Loader
from txnmart.plans.run_records import Run
from txnmart.quality.bank_rules import RuleSet, row_rules, with_standard_currency
from txnmart.quality.profile import occurrence_aggregates
from txnmart.quality.rules import get_clean_rows, evaluate_rules, get_failed_rows
from txnmart.reports.daily_totals import (
    apply_delta,
    compute_daily_totals,
    totals_table_spec,
)
from txnmart.schemas import (
    LONG,
    MONEY,
    PAYMENT_KEY,
    RAW_TRANSACTIONS,
    TEXT,
    TIME,
    TableSpec,
    columns,
)
from txnmart.scratch import materialize
from txnmart.session import run_in_parallel
from txnmart.sources.warehouse import Warehouse
from txnmart.streaming.batches import start_foreach_batch_query

SOURCE_GROUP_KEYS = ("source_system",)

ACCEPTED_TRANSACTIONS = TableSpec(
    "stg", "accepted_transactions", RAW_TRANSACTIONS.schema
)
STREAM_QUARANTINE = TableSpec(
    "meta",
    "stream_quarantine",
    StructType([StructField("rule_id", TEXT, False), *RAW_TRANSACTIONS.schema]),
)
SOURCE_TOTALS = totals_table_spec(SOURCE_GROUP_KEYS)
DUPLICATE_PAYMENT_ALERTS = TableSpec(
    "meta",
    "double_post_alerts",
    columns(
        PAYMENT_KEY,
        account_id=TEXT,
        txn_time=TIME,
        amount=MONEY,
        row_cnt=LONG,
        first_seen=TIME,
        last_seen=TIME,
    ),
    unique=(PAYMENT_KEY,),
    sorted_by=("txn_time",),
)


def start_streaming_load(
    raw: DataFrame,
    loader: Loader,
    checkpoint: str,
    interval: str | None = None,
    on_loaded: Callable[[Run], None] = lambda run: None,
) -> StreamingQuery:
    """Load each micro-batch as one logged run, then call ``on_loaded``. A replayed batch replaces its own output."""

    def load_batch(batch_df: DataFrame, run_id: str) -> None:
        # Materialize because the load makes several passes over a few columns, and micro-batches get no column pruning.
        on_loaded(loader.load_batch(materialize(batch_df), run_id))

    return start_foreach_batch_query(raw, load_batch, checkpoint, interval)


def route_by_quality(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    as_of: datetime | None = None,
    rules: RuleSet = row_rules,
) -> StreamingQuery:
    """Append each row as is to ``ACCEPTED_TRANSACTIONS``, or to ``STREAM_QUARANTINE`` with its first failed rule."""
    accepted_table = warehouse.table(ACCEPTED_TRANSACTIONS)
    quarantine_table = warehouse.table(STREAM_QUARANTINE)

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        evaluated_df = evaluate_rules(
            with_standard_currency(batch_df), rules(warehouse, audit_time(as_of))
        )
        result_df = materialize(evaluated_df.select(*STREAM_QUARANTINE.columns))
        routes = {
            accepted_table: get_clean_rows(result_df).drop("rule_id"),
            quarantine_table: get_failed_rows(result_df),
        }
        run_in_parallel(
            warehouse.spark,
            [partial(table.append, df, token=batch_id) for table, df in routes.items()],
        )

    return start_foreach_batch_query(raw, route_batch, checkpoint, interval)


def track_daily_totals(
    raw: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    as_of: datetime | None = None,
    rules: RuleSet = row_rules,
) -> StreamingQuery:
    """Aggregate each batch's valid rows into ``SOURCE_TOTALS`` by event date, however late they arrive."""

    def update_totals(batch_df: DataFrame, batch_id: str) -> None:
        valid_df = get_clean_rows(
            evaluate_rules(
                with_standard_currency(batch_df), rules(warehouse, audit_time(as_of))
            )
        )
        delta_df = compute_daily_totals(valid_df, SOURCE_GROUP_KEYS)
        warehouse.table(SOURCE_TOTALS).update(
            lambda df: apply_delta(df, delta_df, SOURCE_GROUP_KEYS), token=batch_id
        )

    return start_foreach_batch_query(raw, update_totals, checkpoint, interval)


def alert_on_double_posts(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each (account, time, amount) duplicated within or across batches into ``DUPLICATE_PAYMENT_ALERTS``.

    Each batch updates only the counts for its own keys, and alerts hold running totals, so the upsert is idempotent.
    Duplicates are detected however far apart they arrive, so the state store keeps a counter per payment indefinitely.
    """
    payments_df = raw.filter(all_not_null(PAYMENT_KEY))
    duplicates_df = (
        payments_df.groupBy(*PAYMENT_KEY)
        .agg(*occurrence_aggregates())
        .filter(col("row_cnt") > 1)
    )
    alerts_table = warehouse.table(DUPLICATE_PAYMENT_ALERTS)
    return start_foreach_batch_query(
        duplicates_df,
        lambda df, _: alerts_table.merge(materialize(df)),
        checkpoint,
        interval,
    )
