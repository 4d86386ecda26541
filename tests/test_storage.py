"""Tests for table storage, the warehouse, scratch space and database sources."""

import shutil
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    isnotnull,
    lit,
    raise_error,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import (
    MASTER_DATA,
    assert_same_rows,
    parse_utc,
    get_final_plan,
    make_df,
    make_df_from_columns,
    collect_records,
    settings,
    txn,
    values,
)
from txnmart import ExportFolder, Warehouse, open_tables, sandbox, schemas
from txnmart.operators import ranges
from txnmart.operators.constraints import (
    ConstraintViolation,
    ForeignKey,
    write_if_valid,
)
from txnmart.operators.ranges import covering_ranges
from txnmart.schemas import (
    LONG,
    RAW_ACCOUNTS,
    RAW_TRANSACTIONS,
    TEXT,
    TIME,
    TableSpec,
    columns,
)
from txnmart.scratch import checkpoint_root, materialize, scratch_scope
from txnmart.session import run_in_parallel
from txnmart.sources.database import Database, configured_url
from txnmart.sources.table import ConcurrentWriteError, Table
from txnmart.sources.tables import DataFrameTableProvider, run_query

TEST_COLUMNS = columns({"key"}, key=LONG, value=TEXT, run_id=TEXT, created_at=TIME)


@pytest.fixture
def keyed(spark, tmp_path) -> Table:
    """Return a table with a unique key, stored at a path that needs URI escaping."""
    return Table(
        spark,
        str(tmp_path / "50% of café"),
        TableSpec("mart", "keyed", TEST_COLUMNS, unique=(("key",),)),
    )


@pytest.fixture
def heap(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "heap"),
        TableSpec("stg", "heap", TEST_COLUMNS, defaults={"value": "unset"}),
    )


def snapshot_files(directory) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:").replace("///", "/"))


def test_append_matches_by_name_fills_defaults_and_ignores_empty_input(spark, heap):
    assert heap.read().columns == heap.spec.columns
    assert heap.append(make_df_from_columns(spark, run_id=["r"], key=["1"])) == 1
    paths = heap.paths()
    assert heap.append(heap.read().limit(0)) == 0
    assert heap.paths() == paths
    assert values(
        heap.read().filter(isnotnull("created_at")), "key", "value", "run_id"
    ) == [(1, "unset", "r")]
    with pytest.raises(ValueError, match="no column kye"):
        heap.append(make_df_from_columns(spark, kye=[1]))


@pytest.mark.parametrize("write", [Table.merge, Table.overwrite])
@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_constraint_violation_leaves_table_unchanged(spark, keyed, write, keys):
    keyed.overwrite(make_df_from_columns(spark, key=[1], value=["old"]))
    with pytest.raises(ConstraintViolation):
        write(keyed, make_df_from_columns(spark, key=keys))
    assert values(keyed.read(), "key", "value") == [(1, "old")]


def test_write_if_valid_enforces_foreign_keys(spark, keyed):
    foreign_keys = [ForeignKey("known", "key", make_df_from_columns(spark, key=[1, 2]))]
    assert values(
        write_if_valid(
            make_df_from_columns(spark, key=[1]), foreign_keys, keyed.overwrite
        )
    ) == [("known", 1, 0, True)]
    assert values(
        write_if_valid(
            make_df_from_columns(spark, key=[2, 3]), foreign_keys, keyed.overwrite
        )
    ) == [("known", 2, 1, False)]
    assert values(keyed.read(), "key") == [1]


def test_truncate_preserves_schema_for_plain_parquet_readers(spark, heap):
    heap.append(make_df_from_columns(spark, key=[1]))
    heap.truncate()
    parquet_df = spark.read.parquet(*heap.paths())
    assert parquet_df.isEmpty() and parquet_df.schema == TEST_COLUMNS.toNullable()


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.overwrite(make_df_from_columns(spark, key=[1], value=["old"]))
    failing_col = when(col("id") < 99, "new").otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        keyed.merge(
            spark.range(100).select(col("id").alias("key"), failing_col.alias("value"))
        )
    assert values(keyed.read(), "key", "value") == [(1, "old")]


def test_merge_rewrites_only_files_with_matched_rows(spark, keyed):
    keyed.overwrite(
        spark.range(40, numPartitions=4).select(
            col("id").alias("key"), lit("old").alias("value")
        )
    )
    before_df = keyed.read()
    assert (
        keyed.merge(make_df_from_columns(spark, key=[3, 50], value=[None, "new"])) == 2
    )
    assert len(set(before_df.inputFiles()) & set(keyed.read().inputFiles())) == 3

    keyed.merge(make_df_from_columns(spark, key=[4, 15, 50], value=["newer"] * 3))
    expected = dict.fromkeys(range(40), "old") | {
        3: None,
        4: "newer",
        15: "newer",
        50: "newer",
    }
    assert values(keyed.read(), "key", "value") == list(expected.items())
    assert values(before_df, "value") == ["old"] * 40
    assert keyed.merge(before_df.limit(0)) == 0 and keyed.read().count() == 41


def test_merging_small_batch_with_outlier_ids_touches_few_fact_files(spark, tmp_path):
    def make_facts(ids_df, txn_time):
        source_col = explode(lit(["ATM", "CC"])).alias("source_system")
        return ids_df.select(
            "txn_id", source_col, lit(parse_utc(txn_time)).alias("txn_time")
        )

    fact_table = Table(spark, str(tmp_path), schemas.FACT)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "80", "spark.sql.adaptive.enabled": "false"},
    ):
        fact_table.overwrite(
            make_facts(
                spark.range(100_000).select(
                    format_string("T%09d", "id").alias("txn_id")
                ),
                "2025-12-30",
            )
        )
    before_df = fact_table.read()
    ids = [
        "",
        "t000000007",
        "T000031337",
        *(f"T{number:09d}" for number in range(99_950, 101_000)),
    ]
    batch_df = make_facts(make_df_from_columns(spark, txn_id=ids), "2025-12-31")

    in_range_df = before_df.filter(covering_ranges(batch_df, schemas.FACT.sorted_by))
    assert in_range_df.count() == 2 * 51 and "PushedFilters: [Or(" in get_final_plan(
        in_range_df
    )
    fact_table.merge(batch_df)
    assert len(set(before_df.inputFiles()) - set(fact_table.read().inputFiles())) <= 6
    expected_df = (
        before_df.select(*batch_df.columns)
        .join(batch_df, "txn_id", "left_anti")
        .union(batch_df)
    )
    assert_same_rows(
        fact_table.read().select(*batch_df.columns).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("max_runs", [1, 30, ranges.MAX_RUNS])
def test_ranges_cover_all_keys_for_any_key_type_and_max_runs(
    spark, monkeypatch, max_runs
):
    monkeypatch.setattr(ranges, "MAX_RUNS", max_runs)
    number = xxhash64("id") % 300_000
    columns = {
        "kind": col("id") % 3,
        "number": number,
        "text": F.hex(number),
        "time": timestamp_seconds(number),
    }
    keys_df = spark.range(2000).withColumns(columns)
    for key_cols in (["number"], ["kind", "text"], ["time", "kind"]):
        assert keys_df.filter(covering_ranges(keys_df, key_cols)).count() == 2000


def test_unused_files_can_be_deleted_after_compaction(spark, heap):
    assert heap.unused_files().isEmpty()
    for key in range(3):
        heap.append(make_df_from_columns(spark, key=[key]))
    assert heap.unused_files().isEmpty()
    heap.compact()

    unused_paths = values(heap.unused_files(), "path")
    assert len(unused_paths) == 3
    for path in unused_paths:
        uri_to_path(path).unlink()
    assert values(heap.read(), "key") == [0, 1, 2]
    assert len(heap.read().inputFiles()) == 1


def test_replace_run_preserves_other_rows(spark, heap):
    heap.append(
        make_df_from_columns(spark, key=[1, 2, 3], run_id=["a", "b", None]).coalesce(1)
    )
    heap.replace_run("c", make_df_from_columns(spark, key=[4], run_id=["c"]))
    heap.replace_run("a", make_df_from_columns(spark, key=[5], run_id=["a"]))
    assert values(heap.read(), "key") == [2, 3, 4, 5]
    assert values(heap.read_run("b"), "key") == [2]

    heap.replace_run("a", heap.read().limit(0))
    heap.delete_run("b")
    heap.delete_run("b")
    assert values(heap.read(), "key") == [3, 4]


def test_writes_with_same_token_are_idempotent(spark, heap):
    for token in ("first", "first", "second"):
        heap.append(make_df_from_columns(spark, key=[1]), token=token)
    for _ in range(2):
        heap.update(lambda df: df.withColumn("key", col("key") + 1), token="third")
        heap.compact()
    assert values(heap.read(), "key") == [2, 2]


def test_update_fails_on_concurrent_write(spark, heap):
    def transform_with_concurrent_append(df):
        heap.append(make_df_from_columns(spark, key=[1]))
        return make_df_from_columns(spark, key=[2])

    with pytest.raises(ConcurrentWriteError):
        heap.update(transform_with_concurrent_append)
    assert values(heap.read(), "key") == [1]


def test_copied_table_is_independent_of_original(spark, heap, tmp_path):
    for key in range(9):
        heap.overwrite(make_df_from_columns(spark, key=[key]))
        assert values(heap.read(), "key") == [key]
    copied_table = Table(
        spark, str(shutil.copytree(tmp_path / "heap", tmp_path / "copy")), heap.spec
    )
    assert values(copied_table.read(), "key") == [8]
    assert all(path.startswith(copied_table.path) for path in copied_table.paths())


def test_setup_copies_all_values_and_is_idempotent(
    spark, tmp_path, awkward_exports, empty_exports
):
    exports = ExportFolder(spark, awkward_exports)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.setup(exports)
    snapshot = snapshot_files(tmp_path)
    warehouse.setup(ExportFolder(spark, empty_exports))

    assert snapshot_files(tmp_path) == snapshot
    assert all(warehouse.table(spec).exists() for spec in schemas.ALL_TABLES)
    for spec in schemas.PERSISTENT_TABLES:
        assert values(open_tables(spark, str(tmp_path)).read(spec)) == values(
            exports.read(spec)
        )


def test_land_rejects_entire_batch_if_any_run_id_is_null(spark, warehouse):
    batch = {
        RAW_ACCOUNTS: make_df(spark, RAW_ACCOUNTS, MASTER_DATA[RAW_ACCOUNTS]),
        RAW_TRANSACTIONS: make_df(
            spark, RAW_TRANSACTIONS, [txn(1), txn(2, run_id=None)]
        ),
    }
    with pytest.raises(ConstraintViolation):
        warehouse.land(batch)
    assert [warehouse.read(spec).count() for spec in batch] == [1, 0]


def test_partially_landed_batch_can_be_retried(spark, warehouse):
    partial_batch = {RAW_TRANSACTIONS: make_df(spark, RAW_TRANSACTIONS, [txn(1)])}
    full_batch = partial_batch | {
        RAW_ACCOUNTS: make_df(spark, RAW_ACCOUNTS, MASTER_DATA[RAW_ACCOUNTS])
    }
    warehouse.land(partial_batch, token="monday")
    warehouse.land(full_batch, token="monday")
    assert [warehouse.read(spec).count() for spec in full_batch] == [1, 2]
    warehouse.land(full_batch, reset=True, token="monday")
    assert [warehouse.read(spec).count() for spec in full_batch] == [1, 1]


def test_failed_setup_leaves_no_warehouse_and_can_be_retried(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    state = {"pipeline_name": "feed", "updated_at": parse_utc("2026-01-01")}
    with pytest.raises(ConstraintViolation):
        warehouse.setup(
            DataFrameTableProvider(
                spark,
                {schemas.ETL_STATE: make_df(spark, schemas.ETL_STATE, [state, state])},
            )
        )
    assert not warehouse.exists()
    warehouse.setup(
        DataFrameTableProvider(
            spark, {schemas.ETL_STATE: make_df(spark, schemas.ETL_STATE, [state])}
        )
    )
    assert warehouse.exists() and warehouse.read(schemas.ETL_STATE).count() == 1


def test_sandbox_does_not_modify_source(spark, awkward_exports):
    snapshot = snapshot_files(awkward_exports)
    fact_table = sandbox(ExportFolder(spark, awkward_exports), [schemas.FACT]).table(
        schemas.FACT
    )
    fact_table.merge(fact_table.read().withColumn("status", lit("changed")))
    assert set(values(fact_table.read(), "status")) == {"changed"}
    fact_table.truncate()
    assert snapshot_files(awkward_exports) == snapshot


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_in_parallel(spark, [lambda: materialize(spark.range(3))])
        path = uri_to_path(scoped_df.inputFiles()[0])
        assert path.exists() and path.is_relative_to(
            uri_to_path(checkpoint_root(spark))
        )
    assert not path.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("locate", [checkpoint_root, configured_url])
def test_cluster_does_not_fall_back_to_local_storage(master, locate):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="every executor"):
        locate(cluster_session)


def test_query_parameters_are_bound_not_interpolated(spark):
    # A synthetic SQL injection attempt.
    injection_payload = "x' OR '1'='1"
    tables = DataFrameTableProvider(
        spark,
        {
            RAW_TRANSACTIONS: make_df(
                spark,
                RAW_TRANSACTIONS,
                [txn(1), txn(2, source_system=injection_payload)],
            )
        },
    )
    query = "SELECT txn_id FROM raw_transactions WHERE source_system = :source AND amount >= :least"
    result_df = run_query(
        tables, [RAW_TRANSACTIONS], query, {"source": injection_payload, "least": 1}
    )
    assert values(result_df, "txn_id") == ["T2"]


def test_run_query_preserves_syntax_and_order_and_leaves_no_temp_views(spark):
    tables = DataFrameTableProvider(
        spark,
        {RAW_TRANSACTIONS: make_df(spark, RAW_TRANSACTIONS, [txn(1), txn(3), txn(2)])},
    )
    query = "WITH ids AS (SELECT '{' || txn_id AS id FROM raw_transactions) SELECT * FROM ids ORDER BY id DESC -- end"
    assert [
        row.id for row in run_query(tables, [RAW_TRANSACTIONS], query, {}).collect()
    ] == ["{T3", "{T2", "{T1"]
    assert not spark.catalog.dropTempView("raw_transactions")


def test_database_round_trips_values_and_reads_balanced_partitions(spark):
    daily_txns = [
        txn(day, txn_time=parse_utc("2026-01-01") + timedelta(days=day))
        for day in range(77)
    ]
    edge_case_txns = [
        txn(
            100,
            txn_time=None,
            currency="",
            merchant_id=None,
            amount=Decimal("9999999999999999.99"),
        ),
        txn(
            101,
            txn_time=parse_utc("1970-01-01"),
            currency=" \u3000TWD\t ",
            status="\U0001f600" * 20_000,
        ),
        txn(
            102,
            txn_time=parse_utc("2099-12-31 23:59:59.999999"),
            amount=Decimal("-0.01"),
        ),
    ]
    df = make_df(spark, RAW_TRANSACTIONS, daily_txns + edge_case_txns)
    database = Database(spark, configured_url(spark), connections=4)
    database.append(
        RAW_TRANSACTIONS, df.select(*reversed(df.columns)), rows_per_insert=7
    )
    database.append(RAW_TRANSACTIONS, df)

    stored_df = database.read(RAW_TRANSACTIONS)
    assert values(stored_df) == values(df.union(df))
    assert [
        row["count"]
        for row in collect_records(stored_df.groupBy(spark_partition_id()).count())
    ] == [40] * 4


def test_incremental_database_read_is_balanced_across_partitions(spark):
    historical_txns = [
        txn(day, txn_time=parse_utc("2025-01-01") + timedelta(days=day))
        for day in range(300)
    ]
    database = Database(spark, configured_url(spark), connections=4)
    database.append(
        RAW_TRANSACTIONS,
        make_df(
            spark,
            RAW_TRANSACTIONS,
            [*historical_txns, *map(txn, range(101)), txn(0, txn_time=None)],
        ),
    )
    recent_df = database.read(RAW_TRANSACTIONS, after=txn(0)["txn_time"])
    assert values(recent_df.groupBy(spark_partition_id()).count(), "count") == [25] * 4


def test_setup_migrates_tables_from_database(spark, tmp_path, awkward_exports):
    exports = ExportFolder(spark, awkward_exports)
    database = Database(spark, configured_url(spark))
    migrated_specs = [RAW_ACCOUNTS, schemas.DIM_CUSTOMER, schemas.FACT, schemas.RUN_LOG]
    for spec in migrated_specs:
        database.append(spec, exports.read(spec))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.setup(database, take_over=migrated_specs)
    for spec in migrated_specs:
        assert values(warehouse.read(spec)) == values(exports.read(spec))
