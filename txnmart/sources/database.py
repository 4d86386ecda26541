"""Parallel JDBC reads and writes for warehouse tables in a relational database."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from txnmart.functions.times import EPOCH, audit_time
from txnmart.operators.frames import conform_schema
from txnmart.schemas import TIME, TableSpec
from txnmart.scratch import is_local, create_scratch_dir
from txnmart.session import configure

JDBC_URL_CONF_KEY = "spark.txnmart.jdbc.url"
ROWS_PER_INSERT = 5000


class Database:
    """Client for the database at a JDBC ``url``. ``options`` are Spark JDBC options, e.g. ``user`` and ``password``.

    Table names default to ``layer.table`` and can be overridden with ``names``. ``connections`` limits the number of
    tasks that access the database concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        names: Mapping[TableSpec, str] | None = None,
        connections: int = 8,
    ):
        self.spark = configure(spark)
        self.url = url
        self.options = dict(options or {})
        self.names = names or {}
        self.connections = connections

    def append(
        self, spec: TableSpec, df: DataFrame, rows_per_insert: int = ROWS_PER_INSERT
    ) -> None:
        """Append rows, matching columns by name. A missing table is created with the declared types.

        Each task inserts in one transaction, so a failure before the commit leaves no partial writes. A task lost just
        after its commit would insert duplicates on retry; the row count is validated to detect this.
        """
        df = conform_schema(df, spec.schema, spec.defaults_at(audit_time()))
        self._insert(spec, df.limit(0), rows_per_insert)
        expected = self._count(spec) + df.count()
        self._insert(spec, df, rows_per_insert)
        if (actual := self._count(spec)) != expected:
            raise RuntimeError(
                f"{self._name(spec)} should hold {expected} rows after the append, but holds {actual}"
            )

    def read(
        self,
        spec: TableSpec,
        after: datetime | None = None,
        cursor_column: str | None = None,
    ) -> DataFrame:
        """Read the table with its declared types, optionally filtered to rows where ``cursor_column > after``.

        ``cursor_column`` defaults to the first timestamp column. Filters are pushed down to the database, and matching
        rows are partitioned evenly across tasks, even if they all fall on the same day.
        """
        cursor_column = cursor_column or next(
            (column.name for column in spec.schema if column.dataType == TIME), None
        )
        predicates = (
            self._even_periods(spec, cursor_column, after) if cursor_column else None
        )
        df = self.spark.read.jdbc(
            self.url, self._name(spec), predicates=predicates, properties=self.options
        )
        return conform_schema(df, spec.schema)

    def _name(self, spec: TableSpec) -> str:
        return self.names.get(spec, spec.name)

    def _insert(self, spec: TableSpec, df: DataFrame, rows_per_insert: int) -> None:
        writer = df.write.options(
            batchsize=rows_per_insert, numPartitions=self.connections
        )
        writer.jdbc(self.url, self._name(spec), mode="append", properties=self.options)

    def _select(self, query: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({query}) selected", properties=self.options
        )

    def _count(self, spec: TableSpec) -> int:
        return int(
            self._select(f"SELECT COUNT(*) AS n FROM {self._name(spec)}").first()[0]
        )

    def _even_periods(
        self, spec: TableSpec, column: str, after: datetime | None
    ) -> list[str]:
        """Build JDBC partition predicates for time ranges with similar row counts. Nulls go to the first partition.

        Spark's built-in partitioning uses equal-width ranges, so one outlier dated 1970 skews the remaining rows into
        a single partition.
        """
        ts_col = f'"{column}"'
        condition = (
            "1 = 1"
            if after is None
            else f"{ts_col} > {_format_timestamp_literal(after)}"
        )
        aggs = f"MIN({ts_col}) AS lo, MAX({ts_col}) AS hi, COUNT(*) AS n"
        daily_stats = self._select(
            f"SELECT {aggs} FROM {self._name(spec)} WHERE {condition} GROUP BY CAST({ts_col} AS DATE)"
        )
        daily_stats = (
            daily_stats.orderBy("lo")
            .select(unix_micros("lo"), unix_micros("hi"), col("n").cast("long"))
            .collect()
        )
        bounds = [
            _format_timestamp_literal(EPOCH + timedelta(microseconds=boundary))
            for boundary in _compute_partition_boundaries(daily_stats, self.connections)
        ]
        if not bounds:
            return [condition]
        middle_predicates = (
            f"{ts_col} >= {low} AND {ts_col} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{condition} AND ({ts_col} < {bounds[0]} OR {ts_col} IS NULL)",
            *middle_predicates,
            f"{ts_col} >= {bounds[-1]}",
        ]


def _compute_partition_boundaries(
    daily_stats: list[tuple[int | None, int | None, int]], num_partitions: int
) -> list[int]:
    """Return the lower bound, in epoch microseconds, of each partition after the first.

    ``daily_stats`` holds each day's minimum timestamp, maximum timestamp and row count, in chronological order.
    """
    total_rows = sum(row_count for *_, row_count in daily_stats)
    cumulative_rows = 0
    boundaries = []
    for min_ts, max_ts, row_count in daily_stats:
        while (
            min_ts is not None
            and (
                row_offset := total_rows * (len(boundaries) + 1) // num_partitions
                - cumulative_rows
            )
            < row_count
        ):
            boundaries.append(
                min_ts + (max_ts - min_ts) * max(row_offset, 0) // row_count
            )
        cumulative_rows += row_count
    return sorted(set(boundaries))


def _format_timestamp_literal(timestamp: datetime) -> str:
    return f"{{ts '{timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(' ')}'}}"


def create_scratch_database(
    spark: SparkSession, specs: Iterable[TableSpec], url: str | None, prefix: str | None
) -> Database:
    """Return a ``Database`` for ``url`` or the configured URL, with a table name ``prefix`` (random if ``None``)."""
    prefix = f"trial_{uuid4().hex[:12]}_" if prefix is None else prefix
    return Database(
        spark,
        url or configured_url(spark),
        names={spec: prefix + spec.flat_name for spec in specs},
    )


def configured_url(spark: SparkSession) -> str:
    """Return the JDBC URL set in ``spark.txnmart.jdbc.url``.

    If unset, local mode falls back to a new embedded Derby database in a scratch directory. Embedded Derby opens no
    port and is only accessible from this process, so it cannot be used on a cluster.
    """
    url = spark.conf.get(JDBC_URL_CONF_KEY, None)
    if url:
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_CONF_KEY} to a database that every executor can reach"
        )
    derby_dir = create_scratch_dir(spark, "derby").path.removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_dir}/derby.log"
    )
    return f"jdbc:derby:{derby_dir}/database;create=true"
