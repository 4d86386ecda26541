"""Summaries of rule evaluation results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    to_date,
    unix_date,
    when,
)

from txnmart.functions.numbers import fail_ratio
from txnmart.operators.frames import conform_schema
from txnmart.quality.rules import Rule, evaluate_rules, get_failed_rows
from txnmart.schemas import DQ_RESULTS, QUARANTINE


def count_rule_failures(
    evaluated_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count failures per group and rule in a single aggregation.

    ``total_cnt`` counts the rows in the group, ``fail_cnt`` the rows that fail the rule, and ``first_cnt`` the rows for
    which it is the first failed rule.
    """
    rule_structs = (
        struct(
            lit(rule.rule_id).alias("rule_id"),
            lit(rule.name).alias("rule_name"),
            count("*").alias("total_cnt"),
            count_if(~col(rule.flag)).alias("fail_cnt"),
            count_if(col("rule_id") == rule.rule_id).alias("first_cnt"),
        )
        for rule in rules
    )
    return (
        evaluated_df.groupBy(*by)
        .agg(array(*rule_structs).alias("rules"))
        .select(*by, inline("rules"))
    )


def build_rule_results(
    evaluated_df: DataFrame,
    rules: Sequence[Rule],
    run_id: str,
    as_of: datetime,
    batch_size: int | None = None,
) -> DataFrame:
    """Build a run's rows for the rule results table: one per rule, or none for an empty batch.

    If ``batch_size`` is given, ``evaluated_df`` only needs to contain the failed rows.
    """
    total_count = (
        col("total_cnt") if batch_size is None else lit(batch_size).cast("long")
    )
    counts_df = (
        count_rule_failures(evaluated_df, rules)
        .withColumn("total_cnt", total_count)
        .filter(col("total_cnt") > 0)
    )
    ratio = fail_ratio(col("fail_cnt"), col("total_cnt"))
    results_df = counts_df.withColumns(
        {"run_id": lit(run_id), "fail_ratio": ratio, "created_at": lit(as_of)}
    )
    return results_df.select(*DQ_RESULTS.columns)


def build_quarantine_rows(
    evaluated_df: DataFrame, run_id: str, as_of: datetime
) -> DataFrame:
    """Build a run's quarantine rows from the failed rows as staged, without the source currency or ingestion time."""
    column_overrides = {
        "run_id": lit(run_id),
        "currency": col("currency_std"),
        "created_at": lit(as_of),
    }
    return conform_schema(
        get_failed_rows(evaluated_df)
        .withColumns(column_overrides)
        .drop("ingestion_time"),
        QUARANTINE.schema,
    )


def compute_rule_overlap(evaluated_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the row count and total amount per set of failed rules. The empty set represents the clean rows."""
    failed_rule_ids = array_compact(
        array(*(when(~col(rule.flag), rule.rule_id) for rule in rules))
    )
    return (
        evaluated_df.groupBy(*(rule.flag for rule in rules))
        .agg(count("*").alias("row_cnt"), F.sum("amount").alias("total_amount"))
        .select(
            array_join(failed_rule_ids, ",").alias("failed_rules"),
            size(failed_rule_ids).alias("rule_cnt"),
            "row_cnt",
            "total_amount",
        )
    )


def detect_daily_spikes(
    evaluated_df: DataFrame,
    baseline_days: int = 7,
    spike_factor: int = 3,
    min_bad_rows: int = 5,
) -> DataFrame:
    """Compute failure rates per source and ingestion day, flagging any over ``spike_factor`` times the trailing rate."""
    daily_df = evaluated_df.groupBy(
        "source_system", to_date("ingestion_time").alias("ingestion_day")
    ).agg(count("*").alias("row_cnt"), count("rule_id").alias("bad_cnt"))
    baseline_window = (
        Window.partitionBy("source_system")
        .orderBy(unix_date("ingestion_day"))
        .rangeBetween(-baseline_days, -1)
    )
    row_count = col("row_cnt")
    bad_count = col("bad_cnt")
    baseline_row_count = F.sum(row_count).over(baseline_window)
    baseline_bad_count = F.sum(bad_count).over(baseline_window)
    # Compare the rates by cross-multiplying, using decimals because the products can overflow 64 bits.
    exceeds_threshold = (
        bad_count.cast("decimal(19,0)") * baseline_row_count
        > (baseline_bad_count * spike_factor).cast("decimal(19,0)") * row_count
    )
    return daily_df.withColumns(
        {
            "bad_rate": bad_count / row_count,
            "baseline_rate": baseline_bad_count / baseline_row_count,
            "is_spike": (bad_count >= min_bad_rows)
            & exceeds_threshold.eqNullSafe(True),
        }
    )


def estimate_failures(
    batch_df: DataFrame, rules: Sequence[Rule], one_in: int, seed: int
) -> DataFrame:
    """Estimate each rule's failure count from a random sample. Only valid for row-level rules."""
    counts_df = count_rule_failures(
        evaluate_rules(batch_df.sample(1 / one_in, seed), rules), rules
    )
    return counts_df.select(
        "rule_id",
        lit(batch_df.count()).cast("long").alias("total_cnt"),
        counts_df["total_cnt"].alias("sample_cnt"),
        (col("fail_cnt") * one_in).alias("fail_est"),
    )
