"""Roll back a load, even after later loads have run. Unlike a purge, this restores the fact rows that it overwrote."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from txnmart.functions.text import new_run_id, parse_run_id
from txnmart.operators.ranges import covering_ranges
from txnmart.plans.fact import REPLACED_FACTS
from txnmart.plans.load import logged_run
from txnmart.plans.release import RELEASE_OUTCOMES
from txnmart.plans.run_records import UNDONE, Run
from txnmart.schemas import FACT, RUN_LOG, TXN_KEY
from txnmart.scratch import materialize
from txnmart.sources.warehouse import Warehouse

UNDO_FEED = "undo"


def undo_run(warehouse: Warehouse, run_id: str) -> Run:
    """Revert each fact row last written by the run to its previous version, or delete it if there was none.

    The fact table is updated atomically. The run's staging rows, quarantined rows and rule results are deleted, and its
    status becomes 'undone'. Dimensions and watermarks are unchanged. The rollback is logged as a separate run, whose
    ``rows_mart`` counts the restored fact rows. It is safe to rerun, including after an interruption.
    """
    run_id, log_table = parse_run_id(run_id), warehouse.table(RUN_LOG)
    if log_table.read_run(run_id).isEmpty():
        raise LookupError(f"The log has no run {run_id}")

    def execute_rollback(run: Run) -> Run:
        fact_table = warehouse.table(FACT)
        replaced_table = warehouse.table(REPLACED_FACTS)
        before_images_df = materialize(
            _get_replaced_facts(replaced_table.read(), run_id, max_by)
        )
        other_facts_df = fact_table.read().filter(
            covering_ranges(before_images_df, FACT.sorted_by)
            & ~col("run_id").eqNullSafe(run_id)
        )
        superseded_keys_df = materialize(
            other_facts_df.select(*TXN_KEY).join(
                before_images_df, list(TXN_KEY), "left_semi"
            )
        )
        restored_count = fact_table.delete_run(
            run_id,
            instead=before_images_df.join(
                superseded_keys_df, list(TXN_KEY), "left_anti"
            ),
        )

        replaced_table.update(lambda df: _remove_run_from_lineage(df, run_id))
        warehouse.purge_run(run_id)
        warehouse.table(RELEASE_OUTCOMES).delete_run(run_id)
        log_table.replace_run(
            run_id, log_table.read_run(run_id).withColumn("status", lit(UNDONE))
        )
        return replace(
            run,
            rows_raw=restored_count,
            rows_stg=restored_count,
            rows_mart=restored_count,
        )

    return logged_run(warehouse, UNDO_FEED, new_run_id(), execute_rollback)


def _get_replaced_facts(
    replaced_df: DataFrame, run_id: str, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    """Return one before-image per key that the run replaced. Replays can leave several, so ``agg_func`` selects one."""
    grouped_by_key = replaced_df.filter(col("replaced_by") == run_id).groupBy(*TXN_KEY)
    return grouped_by_key.agg(
        agg_func(struct(*FACT.columns), "replaced_at").alias("fact")
    ).select("fact.*")


def _remove_run_from_lineage(replaced_df: DataFrame, run_id: str) -> DataFrame:
    """Remove the run from the replacement history, relinking later overwrites of its rows to the preceding versions."""
    written_by_run = col("run_id").eqNullSafe(run_id)
    replaced_by_others_df = replaced_df.filter(col("replaced_by") != run_id)
    successors_df = replaced_by_others_df.filter(written_by_run).select(
        *TXN_KEY, "replaced_by", "replaced_at"
    )
    relinked_df = successors_df.join(
        _get_replaced_facts(replaced_df, run_id, min_by), list(TXN_KEY)
    )
    return replaced_by_others_df.filter(~written_by_run).unionByName(relinked_df)
