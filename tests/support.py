"""Test data builders and assertion helpers. All people, accounts and payments in the tests are synthetic."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txnmart import schemas
from txnmart.schemas import TableSpec

INGESTION_RUN_ID = "d0000000-0000-4000-8000-000000000000"


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def run_id(number: int) -> str:
    return f"a0000000-0000-4000-8000-{number:012d}"


def with_ingestion_metadata(**fields: object) -> dict:
    return {
        "ingestion_time": parse_utc("2026-01-15"),
        "run_id": INGESTION_RUN_ID,
    } | fields


def txn(number: int, **changes: object) -> dict:
    """Build a raw transaction that passes all rules against ``MASTER_DATA`` unless ``changes`` make it invalid."""
    defaults = with_ingestion_metadata(
        txn_id=f"T{number}",
        txn_time=parse_utc("2026-01-10") + timedelta(minutes=number),
        amount=Decimal("100.00"),
        currency="TWD",
        account_id="A1",
        customer_id="C1",
        channel_id="CH_ATM",
        txn_type="withdraw",
        status="success",
        source_system="ATM",
    )
    return defaults | changes


MASTER_DATA = {
    schemas.RAW_CUSTOMERS: [
        with_ingestion_metadata(customer_id="C1", name=" Ada\t Test ", risk_level="low")
    ],
    schemas.RAW_ACCOUNTS: [
        with_ingestion_metadata(account_id="A1", customer_id="C1", status="active")
    ],
    schemas.RAW_MERCHANTS: [
        with_ingestion_metadata(merchant_id="M1", mcc="0742", status="active")
    ],
    schemas.RAW_CHANNELS: [
        with_ingestion_metadata(channel_id="CH_ATM", channel_type="ATM")
    ],
}


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the spec's schema. Omitted fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema.toNullable()))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_df_from_columns(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def export_tables(export_dir: Path, tables: Mapping[TableSpec, list[dict]]) -> str:
    """Write every persistent table to ``export_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for spec in schemas.PERSISTENT_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec, [])),
            export_dir / f"{spec.flat_name}.parquet",
        )
    return str(export_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as a sorted list: scalars for one named column, otherwise tuples."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or "*"))),
        key=_sort_key,
    )
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def query_exports(export_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet export registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(export_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows, expected_rows = (
        list(zip(*table.select(exact_cols + float_cols).to_pydict().values()))
        for table in (actual, expected)
    )

    count_diff = Counter(row[: len(exact_cols)] for row in actual_rows)
    count_diff.subtract(row[: len(exact_cols)] for row in expected_rows)
    assert not any(
        count_diff.values()
    ), f"{exact_cols}: unexpected {list(+count_diff)[:3]}, missing {list(-count_diff)[:3]}"
    if float_cols:
        for left, right in zip(
            sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
        ):
            assert all(
                map(_is_close, left[len(exact_cols) :], right[len(exact_cols) :])
            ), f"{left} is not {right}"


def _is_close(left: float | None, right: float | None) -> bool:
    return left == right or (
        None not in (left, right) and math.isclose(left, right, rel_tol=1e-9)
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)
