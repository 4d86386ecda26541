"""Type 2 slowly changing dimensions (SCD2), which preserve attribute history as validity periods."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType

from txnmart.operators.constraints import ConstraintViolation
from txnmart.operators.frames import union_all
from txnmart.operators.joins import distinct_keys, lookup_join
from txnmart.operators.merge import assign_surrogate_keys, upsert
from txnmart.operators.ordered import (
    aggregate_preceding_rows,
    running_max,
    with_previous_row,
)
from txnmart.operators.versions import get_version_history
from txnmart.plans.dimensions import Dimension
from txnmart.schemas import LONG, TEXT, TIME, TableSpec, columns
from txnmart.scratch import materialize, scratch_scope
from txnmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def history_table_spec(dimension: Dimension) -> TableSpec:
    """Build the SCD2 table spec, with one row per id and validity period. The current period has a null ``valid_to``."""
    text_columns = dict.fromkeys([dimension.key, *dimension.attributes], TEXT)
    required = {"version_sk", dimension.key, "valid_from", "is_current"}
    schema = columns(
        required,
        version_sk=LONG,
        **text_columns,
        valid_from=TIME,
        valid_to=TIME,
        is_current=BooleanType(),
    )
    unique_key = (dimension.key, "valid_from")
    return TableSpec(
        "mart",
        f"{dimension.table.table}_history",
        schema,
        unique=(unique_key,),
        sorted_by=("valid_from",),
    )


@scratch_scope()
def merge_history(
    warehouse: Warehouse, dimension: Dimension, arrival: DataFrame
) -> int:
    """Open a period for each master data version in ``arrival`` that changes an attribute, closing the previous one.

    Batches are expected in order. A version that is no newer than its id's current period is ignored, so the merge is
    idempotent. Only the dimension's own attributes are tracked, and a ``version_sk`` never changes.

    Returns the number of ignored versions that conflict with the stored history, and logs a warning if there are any.
    """
    table = warehouse.table(history_table_spec(dimension))
    key = dimension.key
    derived_columns = {name: derive() for name, derive in dimension.derived.items()} | {
        "valid_from": col("ingestion_time")
    }
    versions_df = get_version_history(arrival, key).withColumns(derived_columns)
    versions_df = materialize(
        versions_df.select(key, *dimension.attributes, "valid_from")
    )
    affected_history_df = materialize(
        lookup_join(table.read(), distinct_keys(versions_df, [key]), [key], "left_semi")
    )

    periods_df = _changed_periods(
        affected_history_df.filter("is_current"), versions_df, key, dimension.attributes
    )
    max_version_sk = table.read().agg(zeroifnull(F.max("version_sk"))).scalar()
    periods_df = periods_df.withColumn("period", struct(*table.spec.key))
    changes_df = materialize(
        assign_surrogate_keys(
            periods_df, "version_sk", "period", max_version_sk
        ).select(*table.spec.columns)
    )
    validate_periods(upsert(affected_history_df, changes_df, table.spec.key), key)
    lost_version_count = _count_lost_versions(
        affected_history_df, versions_df, key, dimension.attributes
    )
    table.merge(changes_df)
    if lost_version_count:
        logger.warning(
            "%d version(s) came too late for %s: rebuild it from the master",
            lost_version_count,
            table.spec.name,
        )
    return lost_version_count


def validate_periods(history_df: DataFrame, key: str) -> None:
    """Raise ``ConstraintViolation`` unless each id has exactly one current period and no two that overlap."""
    overlaps_previous = isnotnull("previous") & ~(
        col("previous.valid_to") <= col("valid_from")
    ).eqNullSafe(True)
    per_id = with_previous_row(history_df, [key], ["valid_from"], ["valid_to"]).groupBy(
        key
    )
    per_id = per_id.agg(
        count_if("is_current").alias("current"),
        count_if(overlaps_previous).alias("overlaps"),
    )
    violation_counts_df = per_id.agg(
        count_if(col("current") != 1).alias("one current period"),
        F.sum("overlaps").alias("no overlap"),
    )
    if violations := {
        name: count
        for name, count in violation_counts_df.first().asDict().items()
        if count
    }:
        raise ConstraintViolation(violations)


def _changed_periods(
    current_df: DataFrame, versions_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the new periods, which have no ``version_sk`` yet, and the current periods that they close."""
    current_starts_df = current_df.select(key, col("valid_from").alias("since"))
    newer_df = lookup_join(versions_df, current_starts_df, [key]).filter(
        isnull("since") | (col("valid_from") > col("since"))
    )
    timeline_df = with_previous_row(
        union_all([current_df.drop("valid_to"), newer_df]),
        [key],
        ["valid_from"],
        attributes,
    )
    is_unchanged = struct(*attributes) == struct(
        *(f"previous.{name}" for name in attributes)
    )
    period_starts_df = timeline_df.filter(isnull("previous") | ~is_unchanged).drop(
        "previous"
    )

    # In descending time order, the previous row is the next period, whose start is this period's ``valid_to``.
    periods_df = with_previous_row(
        period_starts_df.withColumn("age", -unix_micros("valid_from")),
        [key],
        ["age"],
        ["valid_from"],
    )
    periods_df = periods_df.withColumns(
        {"valid_to": col("previous.valid_from"), "is_current": isnull("previous")}
    )
    return periods_df.filter(isnull("version_sk") | ~col("is_current"))


def _count_lost_versions(
    history_df: DataFrame, versions_df: DataFrame, key: str, attributes: Sequence[str]
) -> int:
    """Count late versions (no newer than their id's current period) that do not match the history as of their time."""
    current_starts_df = history_df.filter("is_current").select(
        key, col("valid_from").alias("since")
    )
    late_df = lookup_join(versions_df, current_starts_df, [key], "inner").filter(
        col("valid_from") <= col("since")
    )
    if late_df.isEmpty():
        return 0

    # Stored periods have a null ``since``, so they sort before incoming versions with the same timestamp.
    effective_period = running_max(
        when(isnull("since"), struct("valid_from", struct(*attributes).alias("values")))
    )
    timeline_df = aggregate_preceding_rows(
        union_all([history_df, late_df]),
        [key],
        ["valid_from", "since"],
        period=effective_period,
    )
    return timeline_df.filter(
        isnotnull("since") & ~struct(*attributes).eqNullSafe(col("period.values"))
    ).count()
