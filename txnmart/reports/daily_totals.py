"""Daily aggregates maintained incrementally from deltas, without re-aggregating the fact table.

The table stores only additive measures (counts and sums). Rates are derived on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when
from pyspark.sql.types import BooleanType

from txnmart.functions.numbers import is_failed, rounded_percent
from txnmart.functions.times import day_bucket
from txnmart.schemas import LONG, MONEY_TOTAL, TEXT, TIME, TXN_KEY, TableSpec, columns

_TOTAL_COLUMN_TYPES = {
    "txn_cnt": LONG,
    "failed_cnt": LONG,
    "amount_cnt": LONG,
    "total_amount": MONEY_TOTAL,
}


def totals_table_spec(group_cols: Sequence[str] = ()) -> TableSpec:
    """Return the table spec for totals grouped by day and the string columns ``group_cols``.

    ``touched`` flags the rows affected by the latest delta.
    """
    schema = columns(
        {"day"},
        day=TIME,
        **dict.fromkeys(group_cols, TEXT),
        **_TOTAL_COLUMN_TYPES,
        touched=BooleanType(),
    )
    return TableSpec(
        "mart",
        "_by_".join(["daily_totals", *group_cols]),
        schema,
        unique=(("day", *group_cols),),
    )


def compute_daily_totals(
    transactions: DataFrame, group_cols: Sequence[str] = (), sign: int = 1
) -> DataFrame:
    """The totals of the dated transactions; with ``sign`` -1, what takes them out of a table again."""
    return (
        transactions.filter(isnotnull("txn_time"))
        .groupBy(day_bucket(col("txn_time")).alias("day"), *group_cols)
        .agg(
            (count("*") * sign).alias("txn_cnt"),
            (count_if(is_failed()) * sign).alias("failed_cnt"),
            (count("amount") * sign).alias("amount_cnt"),
            (F.sum("amount") * sign).cast(MONEY_TOTAL).alias("total_amount"),
            lit(True).alias("touched"),
        )
    )


def compute_merge_delta(
    fact: DataFrame, incoming: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the delta in totals from upserting ``incoming`` into ``fact``: incoming rows minus replaced rows."""
    replaced = fact.join(incoming, list(TXN_KEY), "left_semi")
    return compute_daily_totals(incoming, group_cols).unionByName(
        compute_daily_totals(replaced, group_cols, sign=-1)
    )


def apply_delta(
    totals: DataFrame, delta: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``delta`` to ``totals`` and drop groups with no remaining transactions."""
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in _TOTAL_COLUMN_TYPES.items()
    )
    return (
        totals.withColumn("touched", lit(False))
        .unionByName(delta)
        .groupBy("day", *group_cols)
        .agg(*sums, F.max("touched").alias("touched"))
        .filter(col("txn_cnt") > 0)
    )


def compute_daily_metrics(
    totals: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """The totals as count, amount and failure rate, the same as computed from the transactions themselves."""
    return totals.select(
        "day",
        *group_cols,
        "txn_cnt",
        when(col("amount_cnt") > 0, col("total_amount")).alias("total_amount"),
        rounded_percent(col("failed_cnt"), col("txn_cnt")).alias("fail_rate_pct"),
        "touched",
    )
