"""Reconciliation, watermark and late-arriving master data diagnostics for sequentially loaded deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from txnmart.operators.frames import combine_columns_by_key
from txnmart.operators.joins import Lookup, lookup_join
from txnmart.operators.ordered import aggregate_preceding_rows, running_max
from txnmart.quality.bank_rules import (
    validate_feed,
    requires_merchant,
    with_standard_currency,
)
from txnmart.quality.rules import Rule, get_clean_rows, evaluate_rules
from txnmart.schemas import (
    MONEY,
    MONEY_TOTAL,
    RAW_ACCOUNTS,
    RAW_CHANNELS,
    RAW_MERCHANTS,
    RAW_TRANSACTIONS,
    TXN_KEY,
)
from txnmart.scratch import materialize
from txnmart.sources.tables import TableProvider

_LOAD_ORDER = ["arrived", "run_id"]


def reconcile_deliveries(raw_df: DataFrame, row_rules: Sequence[Rule]) -> DataFrame:
    """Break down raw row counts and amounts per delivery and source into quarantined, superseded and live.

    A row is accepted if it passes ``row_rules`` and its key is unique within its delivery. It is superseded if a later
    delivery has an accepted row with the same key.
    """
    group_cols = ["run_id", "source_system"]
    # Grouping by key and delivery also detects duplicate keys, which avoids joining them back to the rows.
    key_stats_df = materialize(
        evaluate_rules(with_standard_currency(raw_df), row_rules)
        .groupBy(*TXN_KEY, "run_id")
        .agg(
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            count("rule_id").alias("failures"),
        )
    )
    is_accepted = (col("rows") == 1) & (col("failures") == 0)
    received_totals_df = key_stats_df.groupBy(*group_cols).agg(
        *_stage_totals("raw", lit(True)),
        *_stage_totals("quarantined", ~is_accepted),
        *_stage_totals("accepted", is_accepted),
    )
    live_totals_df = (
        lookup_join(
            key_stats_df.filter(is_accepted),
            materialize(_aggregate_deliveries(raw_df)),
            ["run_id"],
        )
        .groupBy(*TXN_KEY)
        .agg(
            F.max(
                struct(*_LOAD_ORDER, "rows", col("amount").cast(MONEY).alias("amount"))
            ).alias("last")
        )
        .select("source_system", "last.*")
        .groupBy(*group_cols)
        .agg(*_stage_totals("live", lit(True)))
    )

    def build_stage_columns(measure: str, data_type: object) -> list[Column]:
        totals = {
            stage: zeroifnull(f"{stage}_{measure}")
            for stage in ("raw", "quarantined", "accepted", "live")
        }
        totals["superseded"] = totals["accepted"] - totals["live"]
        output_stages = ("raw", "quarantined", "superseded", "live")
        return [
            totals[stage].cast(data_type).alias(f"{stage}_{measure}")
            for stage in output_stages
        ]

    return combine_columns_by_key(
        [received_totals_df, live_totals_df], group_cols
    ).select(
        *group_cols,
        *build_stage_columns("cnt", "long"),
        *build_stage_columns("amount", MONEY_TOTAL),
    )


def count_skipped_by_watermark(raw_df: DataFrame) -> DataFrame:
    """Return the event-time watermark in effect for each delivery and the number of rows it skips.

    The ``safe`` columns use a watermark that ignores rows dated after their ingestion time; the difference is the
    data loss caused by future-dated rows.
    """
    event_time = col("txn_time")
    deliveries_df = _aggregate_deliveries(
        raw_df,
        F.max(event_time).alias("newest"),
        F.max(when(event_time <= col("ingestion_time"), event_time)).alias(
            "newest_safe"
        ),
    )
    watermarks_df = aggregate_preceding_rows(
        deliveries_df,
        [],
        _LOAD_ORDER,
        watermark=running_max(col("newest")),
        safe_watermark=running_max(col("newest_safe")),
    )

    def count_skipped(watermark_col: str) -> Column:
        return count_if(
            isnotnull(watermark_col)
            & (event_time.isNull() | (event_time <= col(watermark_col)))
        )

    return (
        lookup_join(raw_df, materialize(watermarks_df), ["run_id"])
        .groupBy("run_id")
        .agg(
            count("*").alias("row_cnt"),
            F.max("watermark").alias("watermark"),
            count_skipped("watermark").alias("skipped_cnt"),
            F.max("safe_watermark").alias("safe_watermark"),
            count_skipped("safe_watermark").alias("safe_skipped_cnt"),
        )
    )


def find_releasable_rows(tables: TableProvider, rules: Sequence[Rule]) -> DataFrame:
    """Return the raw rows that now pass ``rules`` but were ingested before a required master record.

    Adds ``rule_id``, the first rule that failed at ingestion, and ``releasable_at``, the ingestion time of the last
    required master record to arrive.
    """
    masters_by_key = {
        "account_id": RAW_ACCOUNTS,
        "channel_id": RAW_CHANNELS,
        "merchant_id": RAW_MERCHANTS,
    }
    first_seen_lookups = [
        _first_seen_lookup(tables.read(spec), key)
        for key, spec in masters_by_key.items()
    ]
    first_seen_by_rule = {
        "R005": col("account_id_since"),
        "R006": col("channel_id_since"),
        "R007": when(requires_merchant(), col("merchant_id_since")),
    }
    failed_rule_ids = (
        when(first_seen > col("ingestion_time"), rule_id)
        for rule_id, first_seen in first_seen_by_rule.items()
    )
    return (
        get_clean_rows(validate_feed(tables, rules, also=first_seen_lookups))
        .withColumns(
            {
                "rule_id": coalesce(*failed_rule_ids),
                "releasable_at": greatest(*first_seen_by_rule.values()),
            }
        )
        .filter(isnotnull("rule_id"))
        .select(*RAW_TRANSACTIONS.columns, "rule_id", "releasable_at")
    )


def _aggregate_deliveries(raw_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    return raw_df.groupBy("run_id").agg(
        F.min("ingestion_time").alias("arrived"), *agg_exprs
    )


def _stage_totals(stage: str, condition: Column) -> list[Column]:
    return [
        F.sum(when(condition, col("rows"))).alias(f"{stage}_cnt"),
        F.sum(when(condition, col("amount")))
        .cast(MONEY_TOTAL)
        .alias(f"{stage}_amount"),
    ]


def _first_seen_lookup(master_df: DataFrame, key: str) -> Lookup:
    first_seen_df = (
        master_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min("ingestion_time").alias(f"{key}_since"))
    )
    return Lookup(first_seen_df, (key,))
