"""Reprocess quarantined rows after late master data arrives, loading those that now pass and are not superseded."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from txnmart.functions.text import new_run_id
from txnmart.operators.frames import union_all
from txnmart.operators.joins import lookup_join, apply_lookups, null_safe_anti_join
from txnmart.operators.sieve import sift
from txnmart.plans.dimensions import DIMENSIONS, load_dimension
from txnmart.plans.fact import load_facts, surrogate_key_lookups
from txnmart.plans.load import logged_run
from txnmart.plans.run_records import SUCCESS, Run
from txnmart.quality.bank_rules import RuleSet, build_standard_rules
from txnmart.quality.rules import Rule, get_clean_rows, evaluate_rules, get_failed_rows
from txnmart.schemas import FACT, QUARANTINE, RUN_LOG, TEXT, TXN_KEY, TableSpec, columns
from txnmart.scratch import materialize
from txnmart.session import run_in_parallel
from txnmart.sources.tables import TableProvider
from txnmart.sources.warehouse import Warehouse

RELEASE_FEED = "quarantine_release"
HELD = "held"
SUPERSEDED = "superseded"
RELEASED = "released"

# The outcome of each revalidated row. ``run_id`` is the release run, and ``rule_id`` is the row's original first failure.
RELEASE_OUTCOMES = TableSpec(
    "meta",
    "release_outcomes",
    QUARANTINE.widened(columns((), quarantined_by=TEXT, outcome=TEXT)).schema,
)


def rules_per_run(tables: TableProvider, as_of: datetime) -> list[Rule]:
    """Build the standard rules, treating each run as a batch.

    Duplicates can still be detected because every row with a duplicate key was quarantined.
    """
    return build_standard_rules(tables, as_of, batch_keys=["run_id"])


def release_quarantine(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    rule_set: RuleSet = rules_per_run,
) -> Run:
    """Revalidate unresolved rows quarantined by successful loads, as a logged run that advances no watermark.

    A row is 'held' if it still fails, and 'superseded' if a later run has a clean row with the same key. Otherwise it
    is 'released' into the fact table. The quarantine table is unchanged, and outcomes are written to
    ``RELEASE_OUTCOMES``. The run counts released rows as loaded and all others as quarantined.
    """

    def execute_release(run: Run) -> Run:
        effective_time = as_of or run.start_time
        outcomes_df = materialize(
            _compute_release_outcomes(warehouse, rule_set(warehouse, effective_time))
        )
        released_df = outcomes_df.filter(col("outcome") == RELEASED)
        loaded_count = 0
        if not released_df.isEmpty():
            run_in_parallel(
                warehouse.spark,
                [
                    partial(load_dimension, warehouse, dim, released_df, effective_time)
                    for dim in DIMENSIONS
                ],
            )
            loaded_count = load_facts(
                warehouse,
                apply_lookups(released_df, surrogate_key_lookups(warehouse)),
                run.run_id,
                effective_time,
            )
        # Write outcomes last, so an interrupted run leaves its rows unresolved and the next release reloads them.
        audit_columns = {
            "quarantined_by": col("run_id"),
            "run_id": lit(run.run_id),
            "created_at": lit(effective_time),
        }
        output_df = outcomes_df.withColumns(audit_columns).select(
            *RELEASE_OUTCOMES.columns
        )
        evaluated_count = warehouse.table(RELEASE_OUTCOMES).replace_run(
            run.run_id, output_df
        )
        return replace(
            run,
            rows_raw=evaluated_count,
            rows_stg=evaluated_count,
            rows_mart=loaded_count,
            rows_quarantine=evaluated_count - loaded_count,
        )

    return logged_run(warehouse, RELEASE_FEED, new_run_id(), execute_release)


def _compute_release_outcomes(warehouse: Warehouse, rules: list[Rule]) -> DataFrame:
    # Trial runs stage no rows and rejected batches never succeeded, so neither is eligible for release.
    is_successful_load = (col("status") == SUCCESS) & (col("rows_stg") > 0)
    runs_df = warehouse.read(RUN_LOG).filter(col("pipeline_name") != RELEASE_FEED)
    run_order = struct("created_at", "run_id").alias("turn")

    resolved_df = warehouse.read(RELEASE_OUTCOMES).filter(col("outcome") != HELD)
    resolved_df = resolved_df.select(col("quarantined_by").alias("run_id"), *TXN_KEY)
    pending_df = null_safe_anti_join(
        warehouse.read(QUARANTINE), resolved_df, resolved_df.columns
    )
    pending_df = materialize(
        lookup_join(
            pending_df,
            runs_df.filter(is_successful_load).select("run_id", run_order),
            ["run_id"],
            "inner",
        )
    )
    rule_input_df = pending_df.withColumns(
        {"currency_std": col("currency"), "then": struct("rule_id", "fail_reason")}
    )
    evaluated_df = materialize(evaluate_rules(rule_input_df, rules))

    clean_df = get_clean_rows(evaluated_df)
    key_versions_df = union_all(
        df.select("run_id", *TXN_KEY)
        for df in (clean_df, resolved_df, warehouse.read(FACT))
    )
    key_versions_df, _ = sift(key_versions_df, {TXN_KEY: clean_df})
    key_versions_df = materialize(
        key_versions_df.join(clean_df, list(TXN_KEY), "left_semi")
    )
    key_versions_df = lookup_join(
        key_versions_df, runs_df.select("run_id", run_order), ["run_id"]
    )
    latest_runs_df = key_versions_df.groupBy(*TXN_KEY).agg(
        F.max("turn").alias("latest")
    )
    outcome = when(col("turn") < col("latest"), SUPERSEDED).otherwise(RELEASED)
    clean_outcomes_df = clean_df.join(latest_runs_df, list(TXN_KEY)).withColumn(
        "outcome", outcome
    )
    outcomes_df = union_all(
        [
            clean_outcomes_df,
            get_failed_rows(evaluated_df).withColumn("outcome", lit(HELD)),
        ]
    )
    return outcomes_df.withColumns(
        {"rule_id": col("then.rule_id"), "fail_reason": col("then.fail_reason")}
    )
