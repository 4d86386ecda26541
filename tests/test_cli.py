import pytest

from tests.support import (
    MASTER_DATA,
    parse_utc,
    with_ingestion_metadata,
    export_tables,
    make_df,
    run_id,
    txn,
    values,
)
from txnmart import Warehouse
from txnmart.cli import main, discover_jobs
from txnmart.schemas import (
    FACT,
    PER_RUN_TABLES,
    RAW_ACCOUNTS,
    RAW_TRANSACTIONS,
    RUN_LOG,
)
from txnmart.sources.database import Database, configured_url


def run(command: str) -> None:
    main(command.split())


def test_end_to_end_from_setup_to_reports_and_purge(spark, tmp_path, capsys):
    root = tmp_path / "warehouse"
    report_dir = tmp_path / "report"
    run(f"setup {root}")
    run(
        f"generate {root} --transactions 2000 --start 2025-03-01 --months 1 --time-rate 0"
    )
    run(f"load {root} --run-id {run_id(1)}")
    run(f"compact {root} mart.fact_transactions")
    run(f"job {root} kpi_overall --output {report_dir}")
    run(f"quality {root}")
    run(f"unused {root}")

    warehouse = Warehouse(spark, str(root))
    stdout = capsys.readouterr().out
    ((extracted, loaded, quarantined),) = values(
        warehouse.read(RUN_LOG), "rows_raw", "rows_mart", "rows_quarantine"
    )
    assert extracted == loaded + quarantined == 2000 and quarantined > 0
    assert values(spark.read.parquet(str(report_dir)), "txn_cnt") == [loaded]
    assert "Amount within valid range" in stdout and "meta/etl_run_log/data" in stdout

    run(f"purge {root} {run_id(1)}")
    assert all(warehouse.read(spec).isEmpty() for spec in (*PER_RUN_TABLES, FACT))
    run(f"quality {root} --run-id {run_id(1)}")
    assert "results missing" in capsys.readouterr().out


def test_land_appends_to_raw_layer_unless_reset(spark, tmp_path):
    root = tmp_path / "warehouse"
    source_dir = export_tables(tmp_path, {RAW_TRANSACTIONS: [txn(1)]})
    run(f"setup {root} --source {source_dir}")
    run(f"land {root} {source_dir}")
    assert Warehouse(spark, str(root)).read(RAW_TRANSACTIONS).count() == 2
    run(f"land {root} {source_dir} --reset")
    assert Warehouse(spark, str(root)).read(RAW_TRANSACTIONS).count() == 1


def test_stream_processes_available_files_and_commands_respect_as_of(
    spark, tmp_path, master_exports, capsys
):
    root = tmp_path / "warehouse"
    input_dir = tmp_path / "raw_transactions.parquet"
    make_df(
        spark, RAW_TRANSACTIONS, [txn(1), txn(2, txn_time=parse_utc("2026-06-01"))]
    ).write.parquet(str(input_dir))
    run(f"setup {root} --source {master_exports}")
    run(f"stream {root} {input_dir} {tmp_path}/checkpoint --as-of 2026-05-01")
    assert values(Warehouse(spark, str(root)).read(FACT), "txn_id") == ["T1"]

    run(f"land {root} {tmp_path}")
    run(f"job {root} clean_kpi_by_source --as-of 2026-07-01")
    assert "|ATM|2|" in capsys.readouterr().out.replace(" ", "")


def test_incremental_database_ingestion_with_release_and_undo(spark, tmp_path):
    root = tmp_path / "warehouse"
    database = Database(spark, configured_url(spark))
    warehouse = Warehouse(spark, str(root))
    for spec, rows in {
        **MASTER_DATA,
        RAW_TRANSACTIONS: [txn(1), txn(2, account_id="A2")],
    }.items():
        database.append(spec, make_df(spark, spec, rows))
    run(f"setup {root}")
    for _ in range(2):
        run(f"land {root} {database.url}")
    run(f"load {root} --run-id {run_id(1)}")
    assert values(warehouse.read(FACT), "txn_id") == ["T1"]

    database.append(
        RAW_ACCOUNTS,
        make_df(spark, RAW_ACCOUNTS, [with_ingestion_metadata(account_id="A2")]),
    )
    database.append(
        RAW_TRANSACTIONS, make_df(spark, RAW_TRANSACTIONS, [txn(0), txn(3)])
    )
    run(f"land {root} {database.url}")
    assert values(warehouse.read(RAW_TRANSACTIONS), "txn_id") == ["T1", "T2", "T3"]
    assert values(warehouse.read(RAW_ACCOUNTS), "account_id") == ["A1", "A2"]
    run(f"release {root}")
    run(f"undo {root} {run_id(1)}")
    assert values(warehouse.read(FACT), "txn_id") == ["T2"]


def test_load_fails_on_nonexistent_warehouse_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run(f"load {tmp_path}/typo")


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())
