"""Scores for transactions that are valid but unlike what their account usually does.

The log of an amount is modelled as the usual level of its type and currency, plus an offset of the account, plus
normal noise. An account also has habits: how often it pays by card, at night and in a foreign currency. Every
estimate starts from that of the wider population and moves away from it as history accumulates, so new accounts and
rare types are scored too.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    hour,
    lit,
    log,
    sqrt,
    struct,
    var_pop,
    var_samp,
    when,
)

from txnmart.operators.frames import collect_first_row
from txnmart.operators.joins import Lookup, apply_lookups
from txnmart.quality.bank_rules import CARD_SOURCE
from txnmart.scratch import materialize

HOME_CURRENCY = "TWD"
NIGHT_END_HOUR = 6

# Weight of the population prior, in pseudo-observations, when estimating a mean, a variance or a behaviour rate.
LEVEL_PRIOR, SPREAD_PRIOR, HABIT_PRIOR = 3, 10, 20
MIN_VARIANCE = 0.01

# Flag a transaction when it is more than e ** 7 (about 1,000) times less likely than the account's most likely one.
ANOMALY_THRESHOLD = 7.0

SCORE_COLUMNS = ("expected_amount", "amount_z", "anomaly_score", "is_anomaly", "reason")

_TXN_GROUP_KEYS = ("txn_type", "currency_std")


def fit_baseline(fact_df: DataFrame, accounts_df: DataFrame) -> list[Lookup]:
    """Fit baselines per (type, currency) group and per ``account_id``, as lookups to apply before ``score``."""
    history_df = fact_df.filter(col("amount") > 0).withColumn("size", log("amount"))
    population_stats = collect_first_row(
        history_df.agg(
            avg("size").alias("level"),
            coalesce(var_samp("size"), lit(1.0)).alias("variance"),
            *(
                _shrink_to_prior(count_if(indicator), count("*"), 0.5, 2).alias(name)
                for name, indicator in _behaviour_indicators().items()
            ),
        )
    )
    group_lookup = _fit_group_baseline(history_df, population_stats)
    return [
        group_lookup,
        _fit_account_baseline(
            apply_lookups(history_df, [group_lookup]), accounts_df, population_stats
        ),
    ]


def score(
    transactions_df: DataFrame, alert_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to valid transactions that have looked up their baseline.

    ``amount_z`` is the amount's distance from ``expected_amount`` in standard deviations. ``anomaly_score`` is the log
    of how much less likely the transaction is than its account's most usual one. Where ``is_anomaly`` is true,
    ``reason`` names what adds most to the score.
    """
    log_amount = log("amount")
    expected_log_amount = coalesce(
        col("kind_level") + col("account_offset"), log_amount
    )
    z_score = (log_amount - expected_log_amount) / sqrt(
        _clip_variance(col("kind_variance") * col("account_spread"))
    )
    components = {"amount": col("amount_z") * col("amount_z") / 2}
    for name, indicator in _behaviour_indicators().items():
        rate = col(f"{name}_share")
        components[name] = log(
            greatest(rate, 1 - rate) / when(indicator, rate).otherwise(1 - rate)
        )

    top_component = greatest(
        *(
            struct(component.alias("part"), lit(name).alias("name"))
            for name, component in components.items()
        )
    )
    is_anomaly = col("anomaly_score") > alert_score
    return (
        transactions_df.withColumns(
            {"expected_amount": exp(expected_log_amount), "amount_z": z_score}
        )
        .withColumn("anomaly_score", sum(components.values()))
        .withColumns(
            {
                "is_anomaly": is_anomaly,
                "reason": when(is_anomaly, top_component["name"]),
            }
        )
    )


def _fit_group_baseline(
    history_df: DataFrame, population_stats: Mapping[str, float | None]
) -> Lookup:
    log_amount = col("size")
    row_count = count("*")
    prior_mean = population_stats["level"]
    prior_variance = population_stats["variance"]
    group_stats_df = history_df.groupBy(*_TXN_GROUP_KEYS).agg(
        _shrink_to_prior(
            F.sum(log_amount), row_count, prior_mean or 0.0, LEVEL_PRIOR
        ).alias("kind_level"),
        _shrink_to_prior(
            _sum_squared_deviations(log_amount),
            row_count - 1,
            prior_variance,
            SPREAD_PRIOR,
        ).alias("kind_variance"),
    )
    # With no history at all, kind_level stays null, so the amount contributes nothing to the score.
    defaults = {"kind_variance": prior_variance} | (
        {} if prior_mean is None else {"kind_level": prior_mean}
    )
    return Lookup(materialize(group_stats_df), _TXN_GROUP_KEYS, otherwise=defaults)


def _fit_account_baseline(
    history_df: DataFrame,
    accounts_df: DataFrame,
    population_stats: Mapping[str, float | None],
) -> Lookup:
    row_count = count("*")
    indicators = _behaviour_indicators()
    residual = col("size") - col("kind_level")
    standardized_residual = residual / sqrt(_clip_variance(col("kind_variance")))
    rates = {
        name: _shrink_to_prior(
            count_if(indicator), row_count, population_stats[name], HABIT_PRIOR
        )
        for name, indicator in indicators.items()
    }
    profiles_df = history_df.groupBy("account_sk").agg(
        row_count.alias("history_cnt"),
        _shrink_to_prior(F.sum(residual), row_count, 0.0, LEVEL_PRIOR).alias(
            "account_offset"
        ),
        _shrink_to_prior(
            _sum_squared_deviations(standardized_residual),
            row_count - 1,
            1.0,
            SPREAD_PRIOR,
        ).alias("account_spread"),
        *(rate.alias(f"{name}_share") for name, rate in rates.items()),
    )
    profiles_by_id_df = profiles_df.join(
        accounts_df.select("account_sk", "account_id"), "account_sk"
    ).drop("account_sk")
    new_account_defaults = {
        "history_cnt": 0,
        "account_offset": 0.0,
        "account_spread": 1.0,
    }
    default_rates = {f"{name}_share": population_stats[name] for name in indicators}
    return Lookup(
        materialize(profiles_by_id_df),
        ("account_id",),
        otherwise=new_account_defaults | default_rates,
    )


def _behaviour_indicators() -> dict[str, Column]:
    return {
        "card_use": col("source_system") == CARD_SOURCE,
        "time_of_day": hour("txn_time") < NIGHT_END_HOUR,
        "foreign_currency": col("currency_std") != HOME_CURRENCY,
    }


def _sum_squared_deviations(value: Column) -> Column:
    """Return an aggregate expression for the sum of squared deviations from the group mean."""
    return var_pop(value) * count("*")


def _clip_variance(variance: Column) -> Column:
    return greatest(variance, lit(MIN_VARIANCE))


def _shrink_to_prior(
    total: Column, num_observations: Column, prior: float, prior_weight: int
) -> Column:
    return (total + prior * prior_weight) / (num_observations + prior_weight)
