"""Tests for report behaviour not covered by the SQL comparison tests."""

from tests.support import make_df_from_columns, query_exports, run_id, values
from txnmart.quality.sql import ARRIVAL_NO, validated_rows_sql
from txnmart.reports.jobs import quality_page_report
from txnmart.reports.runs import explain_missing_results, find_runs


def test_quality_page_writes_first_fifty_quarantined_rows(
    spark, sample_exports, tmp_path
):
    page_df = quality_page_report(
        spark, sample_exports, sample_path=str(tmp_path / "sample")
    )
    expected = query_exports(
        sample_exports,
        f"""SELECT rule_id, txn_id FROM {validated_rows_sql(batch=ARRIVAL_NO)}
            WHERE batch = {page_df.first().run_no} AND rule_id IS NOT NULL ORDER BY ALL NULLS LAST LIMIT 50""",
    )
    sample_df = (
        spark.read.parquet(str(tmp_path / "sample"))
        .orderBy("row_no")
        .select("rule_id", "txn_id")
    )
    assert (
        sample_df.toArrow().to_pylist() == expected.to_pylist()
        and expected.num_rows == 50
    )


def test_find_runs_normalizes_user_entered_run_ids(spark):
    run_log_df = make_df_from_columns(spark, run_id=[run_id(1)], status=["failed"])
    input_df = make_df_from_columns(
        spark, typed=[f" {run_id(1).upper()} ", run_id(2), run_id(1)[:-1], None]
    )
    expected = [(run_id(1), "failed"), (run_id(2), None), (None, None), (None, None)]
    assert (
        values(find_runs(input_df, run_log_df, "typed"), "canonical_id", "status")
        == expected
    )


def test_missing_results_are_distinguished_from_empty_batch(spark):
    run_log_df = make_df_from_columns(
        spark, run_id=["a", "b", "c"], status=["success"] * 3, rows_raw=[5, None, 5]
    )
    explanations_df = explain_missing_results(
        run_log_df, make_df_from_columns(spark, run_id=["a", "a"])
    )
    assert values(explanations_df, "run_id", "explanation") == [
        ("b", "no new data"),
        ("c", "results missing"),
    ]
