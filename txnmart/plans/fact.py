"""Between transactions with business ids and fact rows with surrogate keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from txnmart.functions.times import audit_time
from txnmart.operators.joins import (
    Lookup,
    prune_lookup,
    apply_lookups,
    merge_lookup_pair,
    null_safe_anti_join,
)
from txnmart.plans.dimensions import DIMENSIONS, Dimension
from txnmart.schemas import FACT, TEXT, TIME, TXN_KEY, TableSpec, columns
from txnmart.sources.tables import TableProvider
from txnmart.sources.warehouse import Warehouse

# The non-key fact columns that describe a transaction.
MEASURES = ("txn_time", "amount", "currency_std", "txn_type", "status")

# Before-images of all overwritten fact rows, kept so that a run can be rolled back.
REPLACED_FACTS = TableSpec(
    "meta",
    "replaced_facts",
    FACT.widened(columns((), replaced_by=TEXT, replaced_at=TIME)).schema,
)


def surrogate_key_lookups(
    tables: TableProvider, dimensions: Sequence[Dimension] = DIMENSIONS
) -> list[Lookup]:
    """Build lookups from business id to surrogate key. Rows with no dimension match are kept with a null key."""
    return [
        Lookup(
            tables.read(dim.table).select(dim.key, dim.surrogate), (dim.key,), ids=True
        )
        for dim in dimensions
    ]


def with_surrogate_keys(
    df: DataFrame,
    tables: TableProvider,
    batch_ids_df: DataFrame,
    sample_df: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the four surrogate keys to a batch, given its ``get_batch_ids`` and optional ``build_shared_sample`` results."""
    account_lookup, customer_lookup, *other_lookups = surrogate_key_lookups(tables)
    # The all-null pair is the only duplicate in ``batch_ids_df``, and it never matches a key anyway.
    id_pairs_df = batch_ids_df.dropna(
        how="all", subset=[*account_lookup.keys, *customer_lookup.keys]
    )
    lookups = [
        *merge_lookup_pair(
            account_lookup,
            customer_lookup,
            df,
            id_pairs_df,
            distinct=True,
            row_count=row_count,
        ),
        *other_lookups,
    ]
    return apply_lookups(
        df, [prune_lookup(lookup, batch_ids_df) for lookup in lookups], sample_df
    )


def build_fact_rows(clean_df: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Clean transactions that have their surrogate keys, in the layout of the fact."""
    return clean_df.withColumns(
        {"run_id": lit(run_id), "created_at": lit(as_of)}
    ).select(*FACT.columns)


def load_facts(
    warehouse: Warehouse,
    clean_df: DataFrame,
    run_id: str,
    as_of: datetime,
    expected_rows: int = 0,
) -> int:
    """Merge clean transactions that have their surrogate keys into the fact, keeping a copy of what they replace."""

    def archive_replaced_rows(replaced_df: DataFrame) -> None:
        audit_columns = {"replaced_by": lit(run_id), "replaced_at": lit(audit_time())}
        warehouse.table(REPLACED_FACTS).append(replaced_df.withColumns(audit_columns))

    return warehouse.table(FACT).merge(
        build_fact_rows(clean_df, run_id, as_of),
        run_id,
        archive_replaced_rows,
        expected_rows,
    )


def exclude_quarantined(staging_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return the staging rows that each run loaded rather than quarantined, even if later runs overwrote them."""
    return null_safe_anti_join(staging_df, quarantine_df, ["run_id", *TXN_KEY])


def with_business_ids(fact_df: DataFrame, tables: TableProvider) -> DataFrame:
    """Add the business id for each of the four surrogate keys. A null or unmatched key gives a null id."""
    reverse_lookups = (
        Lookup(lookup.table, tuple(lookup.adds), ids=True)
        for lookup in surrogate_key_lookups(tables)
    )
    account_lookup, customer_lookup, *other_lookups = reverse_lookups
    return apply_lookups(
        fact_df,
        [
            *merge_lookup_pair(account_lookup, customer_lookup, fact_df, fact_df),
            *other_lookups,
        ],
    )


def preview_changes(fact_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Classify each clean row by whether a merge would insert a fact row, update one, or leave it unchanged."""
    existing_df = fact_df.select(*TXN_KEY, struct(*MEASURES, "run_id").alias("old"))
    is_matched = isnotnull("old")
    changed_columns = concat_ws(
        ",",
        *(
            when(is_matched & ~equal_null(name, f"old.{name}"), name)
            for name in MEASURES
        ),
    )
    return clean_df.join(existing_df, list(TXN_KEY), "left").select(
        *TXN_KEY,
        when(~is_matched, "insert")
        .when(changed_columns != "", "update")
        .otherwise("same")
        .alias("change_type"),
        changed_columns.alias("changed_columns"),
        col("old.amount").alias("old_amount"),
        col("amount").alias("new_amount"),
        col("old.run_id").alias("old_run_id"),
    )
