"""Report jobs that read the tables at ``location``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from txnmart.defaults import INGESTION_CUTOFFS, AS_OF
from txnmart.functions.numbers import fail_ratio
from txnmart.functions.text import position_in
from txnmart.plans.extract import split_by_arrival
from txnmart.plans.load import Loader
from txnmart.quality.bank_rules import (
    REFERENCED_MASTERS,
    validate_deliveries,
    get_clean_transactions,
    build_standard_rules,
)
from txnmart.quality.results import count_rule_failures
from txnmart.quality.rules import get_failed_rows
from txnmart.reports import history, kpi, quality, runs
from txnmart.reports.daily_totals import (
    apply_delta,
    compute_daily_metrics,
    compute_daily_totals,
    compute_merge_delta,
    totals_table_spec,
)
from txnmart.schemas import (
    DIM_ACCOUNT,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_MERCHANT,
    ETL_STATE,
    FACT,
    RAW_TRANSACTIONS,
    RUN_LOG,
    TXN_KEY,
)
from txnmart.scratch import materialize
from txnmart.sources.warehouse import open_tables, sandbox


def kpi_overall(spark: SparkSession, location: str) -> DataFrame:
    """Return overall KPIs for the fact table, as numbers and as formatted text for summary cards."""
    return kpi.overall(open_tables(spark, location).read(FACT))


def kpi_by_source(spark: SparkSession, location: str) -> DataFrame:
    """Return the transaction count and failure rate per source system in the mart."""
    return kpi.summarize_by_source(open_tables(spark, location).read(FACT))


def kpi_daily_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the transaction count, total amount and failure rate per day in the mart."""
    return kpi.compute_daily_trend(open_tables(spark, location).read(FACT))


def kpi_top_types(spark: SparkSession, location: str, limit: int = 12) -> DataFrame:
    """Return the most frequent transaction types in the mart and their failure rates."""
    return kpi.get_top_txn_types(open_tables(spark, location).read(FACT), limit)


def clean_kpi_by_source(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Straight from the raw feed: how many clean transactions each source sent, and the share that failed."""
    return kpi.summarize_by_source(
        get_clean_transactions(open_tables(spark, location), as_of)
    )


def kpi_by_risk_and_channel(spark: SparkSession, location: str) -> DataFrame:
    """Return KPIs by customer risk level, account type, channel type and currency."""
    tables = open_tables(spark, location)
    return kpi.summarize_by_risk_and_channel(
        *map(tables.read, (FACT, DIM_CUSTOMER, DIM_ACCOUNT, DIM_CHANNEL))
    )


def top_merchants_by_category(
    spark: SparkSession, location: str, limit: int = 10
) -> DataFrame:
    """Return the top merchants by total amount for each category and currency."""
    tables = open_tables(spark, location)
    return kpi.get_top_merchants(tables.read(FACT), tables.read(DIM_MERCHANT), limit)


def account_monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly totals per account and currency, with the previous month's amount and a running total."""
    tables = open_tables(spark, location)
    return kpi.compute_monthly_activity(tables.read(FACT), tables.read(DIM_ACCOUNT))


def kpi_daily_refresh(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the fact table's daily totals, then update them incrementally with the delta from upserting the raw feed."""
    tables = open_tables(spark, location)
    fact = tables.read(FACT)
    totals_table = sandbox(tables).table(totals_table_spec())
    totals_table.overwrite(compute_daily_totals(fact))
    incoming = materialize(
        get_clean_transactions(tables, as_of).select(
            *TXN_KEY, "txn_time", "amount", "status"
        )
    )
    totals_table.update(
        lambda totals: apply_delta(totals, compute_merge_delta(fact, incoming))
    )
    return compute_daily_metrics(totals_table.read())


def run_monitor_report(
    spark: SparkSession, location: str, limit: int = runs.MONITOR_RUN_LIMIT
) -> DataFrame:
    """Return the latest load runs with their duration and pass rate."""
    return runs.build_monitor_report(open_tables(spark, location).read(RUN_LOG), limit)


def headline_cards(
    spark: SparkSession, location: str, limit: int = runs.MONITOR_RUN_LIMIT
) -> DataFrame:
    """Return the largest recent successful run, with formatted text for the monitor's summary cards."""
    return runs.build_headline_summary(
        open_tables(spark, location).read(RUN_LOG), limit
    )


def headline_run(
    spark: SparkSession, location: str, limit: int = runs.MONITOR_RUN_LIMIT
) -> DataFrame:
    """Return the largest recent successful run, without the formatted text columns."""
    return headline_cards(spark, location, limit).drop(
        "pass_rate_text", "duration_text"
    )


def run_trend(
    spark: SparkSession, location: str, limit: int = runs.MONITOR_RUN_LIMIT
) -> DataFrame:
    """Return row counts and pass rates of recent runs for charting, oldest first."""
    return runs.build_run_trend(open_tables(spark, location).read(RUN_LOG), limit)


def watermark_state_report(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored watermark of each feed."""
    return runs.list_watermarks(open_tables(spark, location).read(ETL_STATE))


def selectable_runs(spark: SparkSession, location: str) -> DataFrame:
    """Return the quality page's run selector options, both with and without failed and empty runs."""
    run_log = open_tables(spark, location).read(RUN_LOG)
    return runs.list_selectable_runs(run_log, show_failed=True).unionByName(
        runs.list_selectable_runs(run_log, show_failed=False)
    )


def run_log_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find successful runs with row count mismatches, watermark gaps or overlaps, or future watermarks."""
    return history.audit_run_log(open_tables(spark, location).read(RUN_LOG))


def run_health_summary(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return reliability, duration and freshness metrics per feed."""
    tables = open_tables(spark, location)
    return history.summarize_feed_health(
        tables.read(RUN_LOG), tables.read(ETL_STATE), as_of
    )


def dq_report(spark: SparkSession, location: str, as_of: datetime = AS_OF) -> DataFrame:
    """Rank the data quality rules by failure count for each delivery in the raw feed."""
    tables = open_tables(spark, location)
    counts = count_rule_failures(
        validate_deliveries(tables, as_of),
        build_standard_rules(tables, as_of),
        by=["run_id"],
    )
    return quality.rank_rules_by_failures(
        counts.withColumn("fail_ratio", fail_ratio(col("fail_cnt"), col("total_cnt")))
    )


def quarantine_reasons(
    spark: SparkSession, location: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows that would be quarantined, per delivery and reason."""
    return quality.rank_quarantine_reasons(
        get_failed_rows(validate_deliveries(open_tables(spark, location), as_of))
    )


def quarantine_sample(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    size: int = quality.SAMPLE_SIZE,
) -> DataFrame:
    """Return the first ``size`` rows that would be quarantined from each delivery, for inspection."""
    failed_rows = get_failed_rows(
        validate_deliveries(open_tables(spark, location), as_of)
    )
    return quality.sample_quarantined_rows(
        failed_rows.withColumn("currency", col("currency_std")), size
    )


def quality_page_report(
    spark: SparkSession,
    location: str,
    as_of: datetime = AS_OF,
    cuts: Sequence[datetime] = INGESTION_CUTOFFS,
    sample_path: str | None = None,
) -> DataFrame:
    """Validate each ingestion batch of the raw feed as a logged run, and return the largest run's rule results.

    That run's sample of quarantined rows is written to ``sample_path``, which defaults to a path in the sandbox.
    """
    tables = open_tables(spark, location)
    warehouse = sandbox(tables, REFERENCED_MASTERS)
    loader = Loader(warehouse, feed="quality_check", as_of=as_of)
    run_ids = [
        loader.check_batch(batch).run_id
        for batch in split_by_arrival(tables.read(RAW_TRANSACTIONS), cuts)
    ]

    page = quality.build_quality_page(warehouse)
    page.sample.write.parquet(sample_path or f"{warehouse.root}/quarantine_sample")
    return page.rules.join(
        page.reasons.select("rule_id", "cnt"), "rule_id", "left"
    ).select(
        position_in(col("run_id"), run_ids).alias("run_no"),
        "rule_id",
        "total_cnt",
        "fail_cnt",
        zeroifnull("cnt").alias("quarantine_cnt"),
        "fail_pct",
    )
