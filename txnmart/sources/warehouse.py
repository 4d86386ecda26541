"""The warehouse: fifteen tables stored as ``<root>/<layer>/<table>``."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnmart.operators.constraints import enforce_constraints
from txnmart.operators.frames import conform_schema
from txnmart.schemas import (
    ALL_TABLES,
    FACT,
    PER_RUN_TABLES,
    RAW_TABLES,
    PERSISTENT_TABLES,
    TableSpec,
)
from txnmart.scratch import create_scratch_dir
from txnmart.session import configure, run_in_parallel
from txnmart.sources.table import Table, build_not_null_constraint
from txnmart.sources.tables import ExportFolder, TableProvider

logger = logging.getLogger(__name__)


class Warehouse:
    """The tables under ``root``, which may be any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        """Return the table, linked to its parent and children so that writes enforce referential integrity."""
        parent = self._table(spec.references) if spec.references else None
        return self._table(
            spec,
            parent,
            [self._table(child) for child in ALL_TABLES if child.references is spec],
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._table(spec).read()

    def paths(self, spec: TableSpec) -> list[str]:
        return self._table(spec).paths()

    def has(self, spec: TableSpec) -> bool:
        return self._table(spec).exists()

    def exists(self) -> bool:
        """Return whether all tables exist, meaning that ``setup`` has completed."""
        return all(map(self.has, ALL_TABLES))

    def setup(
        self,
        source: TableProvider | None = None,
        take_over: Iterable[TableSpec] = PERSISTENT_TABLES,
    ) -> None:
        """Create any missing tables, seeding those listed in ``take_over`` with a copy from ``source``."""
        specs_to_copy = set(take_over) if source else set()

        def create_table(table: Table) -> None:
            if table.spec in specs_to_copy:
                table.overwrite(source.read(table.spec))
            else:
                table.truncate()

        missing = [table for table in map(self.table, ALL_TABLES) if not table.exists()]
        run_in_parallel(
            self.spark,
            [
                partial(create_table, table)
                for table in missing
                if not table.spec.references
            ],
        )
        run_in_parallel(
            self.spark,
            [
                partial(create_table, table)
                for table in missing
                if table.spec.references
            ],
        )

    def land(
        self,
        raw_dfs: Mapping[TableSpec, DataFrame],
        reset: bool = False,
        token: str | None = None,
    ) -> None:
        """Append rows to the raw tables unmodified. With ``reset``, truncate the raw layer first.

        If any row lacks its ingestion time or delivery id, no table is changed. After a partial failure, retry with
        the same ``token`` to skip the tables that were already written.
        """

        def validate_not_null(spec: TableSpec) -> None:
            enforce_constraints(
                conform_schema(raw_dfs[spec], spec.schema),
                [build_not_null_constraint(spec)],
            )

        run_in_parallel(
            self.spark, [partial(validate_not_null, spec) for spec in raw_dfs]
        )
        if reset:
            self.truncate_raw()
        run_in_parallel(
            self.spark,
            [
                partial(self.table(spec).append, df, token)
                for spec, df in raw_dfs.items()
            ],
        )

    def truncate_raw(self) -> None:
        """Truncate the raw layer, preserving the mart, the run log and the watermarks."""
        run_in_parallel(self.spark, [self.table(spec).truncate for spec in RAW_TABLES])

    def purge_run(self, run_id: str) -> None:
        """Delete a run's staging rows, rule results, quarantine and facts. Facts it overwrote are not restored."""
        run_in_parallel(
            self.spark,
            [
                partial(self.table(spec).delete_run, run_id)
                for spec in (*PER_RUN_TABLES, FACT)
            ],
        )

    def _table(
        self,
        spec: TableSpec,
        parent: Table | None = None,
        children: Sequence[Table] = (),
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{spec.layer}/{spec.table}", spec, parent, children
        )


def open_tables(spark: SparkSession, location: str) -> Warehouse | ExportFolder:
    """Open ``location`` as a warehouse if one exists there, otherwise as an export folder."""
    warehouse = Warehouse(spark, location)
    return warehouse if warehouse.exists() else ExportFolder(spark, location)


def sandbox(
    source: Warehouse | ExportFolder, specs: Iterable[TableSpec] = ()
) -> Warehouse:
    """Create a scratch warehouse with shallow clones of the given ``source`` tables. All other tables start empty.

    No data is copied, and writes to the sandbox never modify ``source``. It lasts until the application ends.
    """
    warehouse = Warehouse(
        source.spark, create_scratch_dir(source.spark, "sandbox").path
    )
    run_in_parallel(
        source.spark,
        [partial(warehouse.table(spec).adopt, source.paths(spec)) for spec in specs],
    )
    logger.info("Working in the sandbox warehouse %s", warehouse.root)
    return warehouse


def create_scratch_table(spark: SparkSession, spec: TableSpec) -> Table:
    """Create an empty scratch table outside any warehouse, so foreign keys are not enforced."""
    return Table(spark, create_scratch_dir(spark, spec.table).path, spec)
