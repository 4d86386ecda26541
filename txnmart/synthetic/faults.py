"""Inject faults into a fraction of any table's rows to measure a rule set's detection rate.

Each injector preserves all rows and columns, flags the selected rows in ``injected`` and writes the corrupted values
to ``<column>_out``; ``apply_fault`` then overwrites the originals. Results are deterministic for a given seed,
regardless of row order or partitioning. Except for name noise, exactly ``floor(n * rate)`` of the n rows are selected.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lower,
    timestamp_add,
    upper,
    when,
)

from txnmart.defaults import SEED
from txnmart.functions.draws import RowRandomGenerator
from txnmart.operators.frames import union_all
from txnmart.operators.joins import distinct_keys, lookup_join
from txnmart.operators.ordered import index_by_hash
from txnmart.operators.sampling import ROW_ID, exact_sample_condition, with_row_ids
from txnmart.quality.bank_rules import with_standard_currency
from txnmart.quality.rules import Rule, evaluate_rules, prepare_rules
from txnmart.schemas import TXN_KEY
from txnmart.scratch import materialize
from txnmart.session import run_in_parallel

# Default fraction of rows affected by each fault, in the order the faults are applied to synthetic data.
FAULT_RATES = {
    "duplicate": 0.015,
    "reference": 0.01,
    "currency": 0.008,
    "amount": 0.006,
    "time": 0.004,
}
NAME_NOISE_RATE = 0.08

# Values to inject: prefixes for unknown ids, invalid currency codes (standardization repairs the first three), ranges
# of negative and excessive amounts, and day offsets for future timestamps.
UNKNOWN_ID_PREFIXES = {
    "account_id": "AC_BAD_",
    "customer_id": "CU_BAD_",
    "channel_id": "CH_BAD_",
    "merchant_id": "M_BAD_",
}
BAD_CURRENCIES = ("NTD", "twd", "TWD ", "ABC", "", None)
NEGATIVE_AMOUNT_RANGE = (-1000, -1)
EXCESSIVE_AMOUNT_RANGE = (5_000_000, 50_000_000)
FUTURE_DAYS_RANGE = (1, 29)

FaultInjector = Callable[[DataFrame], DataFrame]


def add_name_noise(
    rows: DataFrame,
    column: str = "name",
    rate: float = NAME_NOISE_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Pad each name with spaces or change its case with probability ``rate``, recording the noise type in ``noise``."""
    name, noise = col(column), col("noise")
    weights = {"pad": rate / 2, "upper": rate / 4, "lower": rate / 4, "none": 1 - rate}
    noisy_name = (
        when(noise == "pad", concat(lit(" "), name, lit("  ")))
        .when(noise == "upper", upper(name))
        .when(noise == "lower", lower(name))
    )
    noise_df = with_row_ids(rows).withColumn(
        "noise", _create_random_sampler(seed).weighted("noise", weights)
    )
    return _mark_fault_rows(noise_df, noise != "none", {column: noisy_name}, like=rows)


def duplicate_ids(
    rows: DataFrame,
    column: str = "txn_id",
    rate: float = FAULT_RATES["duplicate"],
    seed: int = SEED,
) -> DataFrame:
    """Replace each selected row's id with one sampled with replacement from all rows, possibly its own."""
    df, rng, is_selected = _select_fault_rows(rows, "duplicate", rate, seed)
    recipients_df = materialize(
        df.filter(is_selected).withColumn(
            "_seat", rng.below("seat", max(df.count(), 1))
        )
    )

    # Indexing every row to look up the sampled positions (_seat) would need a full shuffle. Equivalently, pair the
    # recipients with an equal number of random donors; recipients with the same position share the first one's donor.
    donor_sample_df = df.filter(exact_sample_condition(df, rng.bits("donors"), rate))
    donors_df = materialize(
        donor_sample_df.select(
            rng.bits("donor order").alias("_donor"), col(column).alias("_donated")
        )
    )
    first_pair_index = F.min("_pair").over(Window.partitionBy("_seat"))
    indexed_recipients_df = index_by_hash(recipients_df, ROW_ID, "_pair").withColumn(
        "_pair", first_pair_index
    )
    matched_df = materialize(
        indexed_recipients_df.join(index_by_hash(donors_df, "_donor", "_pair"), "_pair")
    )

    combined_df = union_all(
        [df.filter(~is_selected), matched_df.select(*df.columns, "_donated")]
    )
    return _mark_fault_rows(
        combined_df, is_selected, {column: col("_donated")}, like=rows
    ).drop("_donated")


def break_foreign_keys(
    rows: DataFrame,
    prefixes: Mapping[str, str] = UNKNOWN_ID_PREFIXES,
    rate: float = FAULT_RATES["reference"],
    seed: int = SEED,
) -> DataFrame:
    """Set one foreign key per selected row to null or an unknown id, recording its name in ``broken_column``."""
    df, rng, is_selected = _select_fault_rows(rows, "reference", rate, seed)
    df = df.withColumn(
        "broken_column", when(is_selected, rng.choice("column", list(prefixes)))
    )
    suffix = rng.choice("null or unknown", [None, rng.code("unknown id", 6)])
    fault_values = {
        name: when(col("broken_column") == name, concat(lit(prefix), suffix)).otherwise(
            col(name)
        )
        for name, prefix in prefixes.items()
    }
    return _mark_fault_rows(df, is_selected, fault_values, like=rows)


def spoil_currency(
    rows: DataFrame,
    column: str = "currency",
    rate: float = FAULT_RATES["currency"],
    seed: int = SEED,
) -> DataFrame:
    """Inject a misspelled, unknown, empty or null currency into each selected row."""
    df, rng, is_selected = _select_fault_rows(rows, "currency", rate, seed)
    return _mark_fault_rows(
        df, is_selected, {column: rng.choice("bad currency", BAD_CURRENCIES)}, like=rows
    )


def spoil_amount(
    rows: DataFrame,
    column: str = "amount",
    rate: float = FAULT_RATES["amount"],
    seed: int = SEED,
) -> DataFrame:
    """Inject a zero, negative or excessive amount into each selected row."""
    df, rng, is_selected = _select_fault_rows(rows, "amount", rate, seed)
    amounts = [
        0,
        rng.amount("negative", *NEGATIVE_AMOUNT_RANGE),
        rng.amount("excessive", *EXCESSIVE_AMOUNT_RANGE),
    ]
    return _mark_fault_rows(
        df, is_selected, {column: rng.choice("bad amount", amounts)}, like=rows
    )


def date_in_future(
    rows: DataFrame,
    as_of: datetime,
    column: str = "txn_time",
    rate: float = FAULT_RATES["time"],
    seed: int = SEED,
) -> DataFrame:
    """Inject a timestamp a whole number of days after ``as_of`` into each selected row."""
    df, rng, is_selected = _select_fault_rows(rows, "time", rate, seed)
    future_time = timestamp_add(
        "HOUR", rng.between("days ahead", *FUTURE_DAYS_RANGE) * 24, lit(as_of)
    )
    return _mark_fault_rows(df, is_selected, {column: future_time}, like=rows)


def build_transaction_fault_injectors(
    as_of: datetime, rates: Mapping[str, float] = FAULT_RATES, seed: int = SEED
) -> dict[str, FaultInjector]:
    """The injectors for raw transactions that ``rates`` names, by name."""
    injectors = {
        "duplicate": duplicate_ids,
        "reference": break_foreign_keys,
        "currency": spoil_currency,
        "amount": spoil_amount,
        "time": partial(date_in_future, as_of=as_of),
    }
    return {
        name: partial(injectors[name], rate=rate, seed=seed)
        for name, rate in rates.items()
    }


def apply_fault(df: DataFrame) -> DataFrame:
    """Replace the original columns with their ``<column>_out`` values, keeping the fault marker columns."""
    output_to_original = {
        f"{name}_out": name for name in df.columns if f"{name}_out" in df.columns
    }
    return df.withColumns(
        {name: col(out) for out, name in output_to_original.items()}
    ).drop(*output_to_original)


def compute_detection_rates(
    clean_df: DataFrame, rules: Sequence[Rule], injectors: Mapping[str, FaultInjector]
) -> DataFrame:
    """Inject each fault into a separate copy of the clean raw rows and count the corrupted rows that ``rules`` reject.

    Only corrupted rows are evaluated, in a batch with the rows that share their keys; no other rows affect the result.
    """
    df = with_row_ids(clean_df)

    def measure_detection(name: str) -> DataFrame:
        trial_df = with_standard_currency(apply_fault(injectors[name](df)))
        corrupted_df = materialize(trial_df.filter("injected"))
        same_key_df = lookup_join(
            trial_df,
            distinct_keys(corrupted_df, TXN_KEY, drop_null=False),
            TXN_KEY,
            "left_semi",
        )
        return evaluate_rules(corrupted_df, prepare_rules(same_key_df, rules)).agg(
            lit(name).alias("fault"),
            count("*").alias("injected_cnt"),
            count("rule_id").alias("caught_cnt"),
        )

    return union_all(
        run_in_parallel(
            clean_df.sparkSession,
            [partial(measure_detection, name) for name in injectors],
        )
    )


def _create_random_sampler(seed: int) -> RowRandomGenerator:
    return RowRandomGenerator(col(ROW_ID), seed)


def _select_fault_rows(
    rows: DataFrame, fault: str, rate: float, seed: int
) -> tuple[DataFrame, RowRandomGenerator, Column]:
    """Return the rows with row ids, their random generator, and the predicate that selects rows for the fault."""
    df = with_row_ids(rows)
    rng = _create_random_sampler(seed)
    return df, rng, exact_sample_condition(df, rng.bits(f"rows for {fault}"), rate)


def _mark_fault_rows(
    df: DataFrame, is_selected: Column, values: Mapping[str, Column], like: DataFrame
) -> DataFrame:
    outputs = {
        f"{name}_out": when(is_selected, value).otherwise(col(name))
        for name, value in values.items()
    }
    marked_df = df.withColumns({"injected": is_selected, **outputs})
    return marked_df if ROW_ID in like.columns else marked_df.drop(ROW_ID)
