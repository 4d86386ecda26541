"""Compare each deterministic job with its DuckDB reference query on realistic, edge-case and empty tables."""

from functools import partial

import pytest

from tests.support import assert_same_rows, query_exports
from txnmart.analytics import sql as analytics_sql
from txnmart.cli import discover_jobs
from txnmart.functions.text import parse_run_id
from txnmart.plans import sql as plans_sql
from txnmart.quality import sql as quality_sql
from txnmart.reports import sql as reports_sql
from txnmart.session import run_in_parallel
from txnmart.sources import sql as sources_sql
from txnmart.streaming import sql as streaming_sql

JOBS = discover_jobs()
SQL_BY_JOB = {
    name.removesuffix("_SQL").lower(): sql
    for module in (
        sources_sql,
        plans_sql,
        quality_sql,
        reports_sql,
        streaming_sql,
        analytics_sql,
    )
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}
DIMENSION_JOBS = [
    ("dim_customer_upsert", "customer", "customer_attributes"),
    ("dim_account_upsert", "account", "account_attributes"),
    ("dim_merchant_upsert", "merchant", "merchant_attributes"),
    ("dim_channel_upsert", "channel", "channel_attributes"),
    ("stream_dim_customer_upsert", "customer", "streamed_customer_attributes"),
]


@pytest.fixture
def on_all_exports(spark, sample_exports, awkward_exports, empty_exports):
    """Return a helper that runs a check on all three export folders in parallel."""
    folders = (awkward_exports, empty_exports, sample_exports)
    return lambda check: run_in_parallel(
        spark, [partial(check, folder) for folder in folders]
    )


def test_every_reference_query_is_covered():
    partial_queries = {
        "full_run_figures",
        "customer_periods",
        *(query_name for _, _, query_name in DIMENSION_JOBS),
    }
    assert SQL_BY_JOB.keys() - JOBS.keys() == partial_queries


@pytest.mark.parametrize("name", [name for name in SQL_BY_JOB if name in JOBS])
def test_job_matches_reference_query(spark, on_all_exports, name):
    def check(folder):
        assert_same_rows(
            JOBS[name](spark, folder).toArrow(), query_exports(folder, SQL_BY_JOB[name])
        )

    on_all_exports(check)


def test_full_run_matches_reference_query_except_for_run_id(spark, on_all_exports):
    def check(folder):
        result = JOBS["etl_full_run"](spark, folder).toArrow()
        assert parse_run_id(result["run_id"][0].as_py())
        assert_same_rows(
            result.drop_columns("run_id"),
            query_exports(folder, plans_sql.FULL_RUN_FIGURES_SQL),
        )

    on_all_exports(check)


@pytest.mark.parametrize(("name", "entity", "statement"), DIMENSION_JOBS)
def test_dimension_matches_reference_query_and_preserves_surrogate_keys(
    spark, on_all_exports, name, entity, statement
):
    def get_surrogate_keys_by_id(table):
        return dict(
            zip(table[f"{entity}_id"].to_pylist(), table[f"{entity}_sk"].to_pylist())
        )

    def check(folder):
        result = JOBS[name](spark, folder).toArrow()
        assert_same_rows(
            result.drop_columns(f"{entity}_sk"),
            query_exports(folder, SQL_BY_JOB[statement]),
        )

        before = get_surrogate_keys_by_id(query_exports(folder, f"FROM dim_{entity}"))
        after = get_surrogate_keys_by_id(result)
        max_existing_key = max(before.values(), default=0)
        assert before.items() <= after.items()
        assert all(
            after[new_id] > max_existing_key for new_id in after.keys() - before.keys()
        )
        assert len(set(after.values())) == result.num_rows

    on_all_exports(check)


def test_customer_history_matches_reference_query_with_unique_surrogate_keys(
    spark, on_all_exports
):
    def check(folder):
        result = JOBS["dim_customer_history"](spark, folder).toArrow()
        assert_same_rows(
            result.drop_columns("version_sk"),
            query_exports(folder, plans_sql.CUSTOMER_PERIODS_SQL),
        )
        assert len(result["version_sk"].drop_null().unique()) == result.num_rows

    on_all_exports(check)
