"""Read-only table providers and a helper for querying them with SQL."""

from collections.abc import Iterable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from txnmart.files import FileSystem
from txnmart.operators.frames import create_empty_df
from txnmart.schemas import TableSpec
from txnmart.session import configure


class TableProvider(Protocol):
    """Interface for reading warehouse tables with their declared schema."""

    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame: ...


class ExportFolder:
    """A folder with one Parquet file or directory per table, such as ``raw_accounts.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def paths(self, spec: TableSpec) -> list[str]:
        return [f"{self.folder}/{spec.flat_name}.parquet"]

    def has(self, spec: TableSpec) -> bool:
        return all(map(FileSystem(self.spark, self.folder).exists, self.paths(spec)))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(*self.paths(spec))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read an export that is not a warehouse table, inferring the schema from its files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, spec: TableSpec, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the table's existing and newly added files as a stream."""
        # A file stream requires a directory or a glob. The braces make the path a glob, so a single file matches too.
        return read_stream(
            self.spark,
            spec,
            f"{self.folder}/{{{spec.flat_name}.parquet}}",
            max_files_per_batch,
        )


class DataFrameTableProvider:
    """A table provider backed by DataFrames. Tables that are not supplied read as empty."""

    def __init__(self, spark: SparkSession, frames: Mapping[TableSpec, DataFrame]):
        self.spark = configure(spark)
        self.frames = frames

    def read(self, spec: TableSpec) -> DataFrame:
        return (
            self.frames[spec]
            if spec in self.frames
            else create_empty_df(self.spark, spec.schema)
        )


def read_stream(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``. Without a limit, each micro-batch reads all new files."""
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def run_query(
    tables: TableProvider,
    specs: Iterable[TableSpec],
    query: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Query the given tables by their flat names. ``:name`` parameters are bound as values, never interpolated."""
    dfs_by_name = {spec.flat_name: tables.read(spec) for spec in specs}
    # CTEs scope the names to this query, which avoids overwriting the session's views or racing with other queries.
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dfs_by_name)
    body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return tables.spark.sql(
        f"WITH {ctes} ({body}\n)", args=dict(parameters), **dfs_by_name
    )
