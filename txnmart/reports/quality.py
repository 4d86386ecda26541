"""Per-run data quality reports built from rule results and quarantined rows. Inputs may cover one or more runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from txnmart.functions.numbers import ratio_as_percent
from txnmart.functions.text import parse_run_id
from txnmart.operators.ordered import with_row_number, top_n_per_group
from txnmart.reports.runs import explain_missing_results, list_selectable_runs
from txnmart.schemas import DQ_RESULTS, QUARANTINE, RUN_LOG
from txnmart.sources.warehouse import Warehouse

SAMPLE_SIZE = 50
SAMPLE_COLUMNS = [
    name
    for name in QUARANTINE.columns
    if name not in ("run_id", "ingestion_time", "created_at")
]


def rank_rules_by_failures(results: DataFrame) -> DataFrame:
    """Rank each run's rules by descending failure count.

    ``fail_pct`` is derived from the stored ratio, so it is only precise to one decimal place.
    """
    fail_pct = ratio_as_percent(col("fail_ratio")).alias("fail_pct")
    rule_metrics = results.select(
        "run_id", "rule_id", "rule_name", "total_cnt", "fail_cnt", fail_pct
    )
    return with_row_number(
        rule_metrics, [desc("fail_cnt"), "rule_id"], within=["run_id"]
    )


def rank_quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Rank each run's quarantine reasons by descending row count. A row counts only toward its first failed rule."""
    counts = quarantine.groupBy("run_id", "rule_id", "fail_reason").agg(
        count("*").alias("cnt")
    )
    return with_row_number(counts, [desc("cnt"), "rule_id"], within=["run_id"])


def sample_quarantined_rows(
    quarantine: DataFrame, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first ``size`` quarantined rows per run, ordered by rule and content for a deterministic sample."""
    sample = top_n_per_group(
        quarantine,
        [asc_nulls_last(name) for name in SAMPLE_COLUMNS],
        size,
        within=["run_id"],
    )
    return sample.select("run_id", "row_no", *SAMPLE_COLUMNS)


@dataclass(frozen=True)
class QualityPage:
    """Data for one run's quality page. ``notice`` explains why the run has no rule results, and is otherwise empty."""

    rules: DataFrame
    reasons: DataFrame
    sample: DataFrame
    notice: DataFrame


def build_quality_page(
    warehouse: Warehouse, run_id: str | None = None, sample_size: int = SAMPLE_SIZE
) -> QualityPage:
    """Build a run's quality page from that run's files only. Defaults to the largest recent successful run, if any."""
    if run_id:
        run_id = parse_run_id(run_id)
    else:
        default_run = (
            list_selectable_runs(warehouse.read(RUN_LOG))
            .filter(col("row_no") == 1)
            .first()
        )
        run_id = default_run.run_id if default_run else None
    run_log, results, quarantine = (
        warehouse.table(spec).read_run(run_id)
        for spec in (RUN_LOG, DQ_RESULTS, QUARANTINE)
    )
    return QualityPage(
        rank_rules_by_failures(results),
        rank_quarantine_reasons(quarantine),
        sample_quarantined_rows(quarantine, sample_size),
        explain_missing_results(run_log, results),
    )
