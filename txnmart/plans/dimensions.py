"""The four SCD Type 1 dimensions: one row per id, holding the latest master version under a stable surrogate key."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from txnmart import schemas
from txnmart.functions.text import standardize_name
from txnmart.operators.frames import union_all
from txnmart.operators.joins import distinct_keys
from txnmart.operators.merge import (
    assign_surrogate_keys,
    upsert,
    upsert_with_surrogate_keys,
)
from txnmart.operators.skew import fits_broadcast
from txnmart.operators.versions import get_current_versions
from txnmart.schemas import FACT, TableSpec
from txnmart.scratch import materialize
from txnmart.session import run_in_parallel
from txnmart.sources.warehouse import Warehouse


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table and its raw master table. Attributes are copied by name unless they are ``derived``."""

    table: TableSpec
    master: TableSpec
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.table.key[0]

    @property
    def surrogate(self) -> str:
        return self.table.columns[0]

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.table.required]


CUSTOMER = Dimension(
    schemas.DIM_CUSTOMER,
    schemas.RAW_CUSTOMERS,
    {"name_std": lambda: standardize_name(col("name"))},
)
ACCOUNT = Dimension(schemas.DIM_ACCOUNT, schemas.RAW_ACCOUNTS)
MERCHANT = Dimension(schemas.DIM_MERCHANT, schemas.RAW_MERCHANTS)
CHANNEL = Dimension(schemas.DIM_CHANNEL, schemas.RAW_CHANNELS)
DIMENSIONS = (ACCOUNT, CUSTOMER, CHANNEL, MERCHANT)
MASTER_ID_COLUMNS = tuple(dimension.key for dimension in DIMENSIONS)


def get_batch_ids(batch: DataFrame, **metrics: Column) -> DataFrame:
    """Materialize one row per dimension id referenced by the batch, with the other id columns null.

    Account and customer ids are returned as distinct pairs, so both surrogate keys can be looked up in one join.
    An extra row, flagged as ``whole``, holds the aggregate ``metrics`` for the entire batch.
    """
    id_groups = batch.groupingSets(
        [[ACCOUNT.key, CUSTOMER.key], [CHANNEL.key], [MERCHANT.key]], *MASTER_ID_COLUMNS
    )
    # Aggregate separately: as another grouping set, the metrics would also be computed and shuffled for every id.
    batch_totals = batch.agg(
        lit(True).alias("whole"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return materialize(
        union_all([id_groups.agg(lit(False).alias("whole")), batch_totals])
    )


def get_latest_versions_for_batch(
    dimension: Dimension, master: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return the latest master version of every id referenced by the batch, including by invalid rows.

    Both sides are deduplicated by id first, so the join has no hot keys. For a small batch, Spark pushes the join
    below the latest-version aggregation.
    """
    key = dimension.key
    return get_current_versions(master, key).join(
        distinct_keys(batch, [key]), key, "left_semi"
    )


def merge_dimension(
    existing: DataFrame,
    dimension: Dimension,
    versions: DataFrame,
    fact: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Upsert ``versions``, one master version per id, into the existing dimension rows and return the result.

    Only the dimension's own columns are selected, so contact details and identity tokens never reach the mart. For a
    small update, unaffected rows are neither sorted nor shuffled. For a large one, every row is shuffled once.
    """
    derived_columns = {name: derive() for name, derive in dimension.derived.items()} | {
        "updated_at": lit(as_of)
    }
    key, incoming = dimension.key, versions.withColumns(derived_columns).select(
        *existing.drop(dimension.surrogate).columns
    )
    steps = [
        lambda: materialize(incoming),
        lambda: _get_max_surrogate_key(dimension.surrogate, existing, fact),
    ]
    incoming, max_key = run_in_parallel(existing.sparkSession, steps)
    if not fits_broadcast(incoming.select(key)):
        return upsert_with_surrogate_keys(
            existing, incoming, dimension.surrogate, key, above=max_key
        )
    merged = upsert(existing.join(incoming, key, "left_semi"), incoming, [key])
    upserted = assign_surrogate_keys(merged, dimension.surrogate, key, above=max_key)
    return (
        existing.join(incoming, key, "left_anti")
        .unionByName(upserted)
        .select(*existing.columns)
    )


def upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, versions: DataFrame, as_of: datetime
) -> None:
    """Upsert one master version per id into the warehouse's dimension table."""
    fact = warehouse.read(FACT)
    warehouse.table(dimension.table).update(
        lambda existing: merge_dimension(existing, dimension, versions, fact, as_of)
    )


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, batch: DataFrame, as_of: datetime
) -> None:
    """Update the dimension table with the latest master data for the ids in ``batch``."""
    # source_system and run_id only break ties between otherwise identical versions, so drop them before the shuffle.
    master = warehouse.read(dimension.master).drop("source_system", "run_id")
    upsert_dimension(
        warehouse,
        dimension,
        get_latest_versions_for_batch(dimension, master, batch),
        as_of,
    )


def _get_max_surrogate_key(
    surrogate_key: str, existing: DataFrame, fact: DataFrame
) -> int:
    """Return the highest surrogate key in the dimension or fact table, or 0 if there is none.

    The fact table is included so that a new id never reuses a key that orphaned fact rows still reference.
    """
    max_key = 0
    # The fact table rarely has a higher key, so file statistics usually let the scan skip its rows entirely.
    for df in (existing, fact):
        if (
            max_row := df.select(surrogate_key)
            .filter(col(surrogate_key) > max_key)
            .orderBy(desc(surrogate_key))
            .first()
        ):
            max_key = max_row[surrogate_key]
    return max_key
