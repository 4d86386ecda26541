"""Test approximate aggregates against exact results, and models against held-out data or ground truth."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tests import awkward_bank
from tests.support import (
    parse_utc,
    export_tables,
    make_df,
    query_exports,
    collect_records,
    values,
)
from txnmart import ExportFolder
from txnmart.analytics import anomalies, failure_risk, jobs, limits, segments, sketches
from txnmart.operators.joins import apply_lookups
from txnmart.plans.fact import with_business_ids
from txnmart.quality import sql as quality_sql
from txnmart.schemas import DIM_ACCOUNT, FACT


@pytest.fixture(params=["sample_exports", "awkward_exports", "empty_exports"])
def exports(request) -> str:
    return request.getfixturevalue(request.param)


def to_money_decimal(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_active_party_estimates_are_within_five_percent(spark, exports):
    exact = query_exports(
        exports,
        """SELECT grain, date_trunc(grain, txn_time)::DATE AS period_start, source_system, count(*) AS txn_cnt,
                  count(DISTINCT account_sk) AS accounts, count(DISTINCT customer_sk) AS customers
           FROM (SELECT *, unnest(['day', 'month']) AS grain FROM fact_transactions WHERE txn_time IS NOT NULL)
           GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, row in zip(
        values(jobs.approx_active_parties(spark, exports)),
        exact.to_pylist(),
        strict=True,
    ):
        expected = tuple(row.values())
        assert estimated[:4] == expected[:4]
        assert estimated[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, exports):
    groups = defaultdict(list)
    for row in query_exports(
        exports, "FROM fact_transactions WHERE amount IS NOT NULL ORDER BY amount"
    ).to_pylist():
        groups[row["txn_type"], row["currency_std"]].append(row["amount"])

    for row in collect_records(jobs.approx_amount_quantiles(spark, exports)):
        amounts = groups.pop((row["txn_type"], row["currency_std"]))
        assert row["txn_cnt"] == len(amounts)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not groups


def test_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    large_amounts = [
        Decimal("-1234567890123456.78"),
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
    ]
    quantiles_df = sketches.estimate_amount_quantiles(
        make_df(spark, FACT, [{"amount": amount} for amount in large_amounts]),
        ["txn_type"],
    )
    assert values(quantiles_df, "p50", "p99") == [(large_amounts[1], large_amounts[2])]


def test_heavy_hitters_include_all_accounts_over_one_percent(spark, exports):
    exact = query_exports(
        exports,
        """SELECT source_system, account_id, count(*) AS n, (sum(n) OVER (PARTITION BY source_system))::BIGINT AS total
           FROM raw_transactions WHERE account_id IS NOT NULL GROUP BY source_system, account_id""",
    )
    heavy_hitters = {
        row[:2]: row[2:] for row in values(jobs.approx_heavy_accounts(spark, exports))
    }
    for source, account, row_count, total in zip(*exact.to_pydict().values()):
        if (source, account) in heavy_hitters:
            assert row_count >= 0.005 * total
            assert heavy_hitters.pop((source, account)) == (
                total,
                pytest.approx(row_count, abs=0.002 * total),
            )
        else:
            assert row_count < 0.01 * total
    assert not heavy_hitters


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id = col("id")
    account = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 99 == 1, -2)
        .when(row_id % 201 == 2, -3)
        .otherwise(row_id)
    )
    df = spark.range(300_000).withColumns(
        {
            "source_system": lit("ATM"),
            "txn_time": lit(parse_utc("2026-01-01")),
            "account_id": account.cast("string"),
            "account_sk": row_id,
            "customer_sk": row_id % 50_000,
        }
    )
    heavy_hitters = dict(
        values(sketches.find_heavy_hitter_accounts(df), "account_id", "row_est")
    )
    assert heavy_hitters == pytest.approx({"-1": 100_000, "-2": 3031}, abs=600)
    for estimates in values(
        sketches.estimate_active_parties(df), "account_est", "customer_est"
    ):
        assert estimates == pytest.approx((300_000, 50_000), rel=0.05)


def test_outlier_trimming_keeps_constant_and_boundary_amounts_and_stops_after_ten_iterations(
    spark,
):
    groups = {
        "equal": [19.99] * 7,
        "on the limit": [10] * 9 + [777],
        "past the limit": [10] * 10 + [777],
        None: [10_000] * 30 + [10_000 * math.exp(20 / 3**step) for step in range(12)],
    }
    rows = [
        {"txn_type": name, "amount": to_money_decimal(amount)}
        for name, amounts in groups.items()
        for amount in amounts
    ]
    limits_by_type = {
        row["txn_type"]: row
        for row in collect_records(
            limits.compute_amount_limits(make_df(spark, FACT, rows), ["txn_type"])
        )
    }
    assert [limits_by_type[name]["kept_cnt"] for name in groups] == [7, 10, 10, 32]
    assert (
        limits_by_type["equal"]["lower_limit"],
        limits_by_type["equal"]["upper_limit"],
    ) == pytest.approx((19.99, 19.99), rel=1e-12)
    assert limits_by_type["past the limit"]["upper_limit"] == pytest.approx(
        10, rel=1e-12
    )


def test_failure_risk_outperforms_channel_baseline_on_held_out_transactions(
    spark, sample_exports, tmp_path
):
    scored_df = jobs.failure_risk_model(
        spark, sample_exports, model_path=str(tmp_path / "model")
    )
    fact_pdf = query_exports(sample_exports, "FROM fact_transactions").to_pandas()
    train_pdf = fact_pdf[fact_pdf.txn_time < jobs.TRAIN_BEFORE].assign(
        failed=lambda pdf: pdf.status == "failed"
    )
    test_pdf = scored_df.toArrow().to_pandas().merge(fact_pdf)
    channel_baseline = test_pdf.channel_sk.map(
        train_pdf.groupby("channel_sk").failed.mean()
    ).fillna(train_pdf.failed.mean())

    assert len(test_pdf) == (fact_pdf.txn_time >= jobs.TRAIN_BEFORE).sum()
    assert compute_auc(test_pdf.fail_probability, test_pdf.failed) > compute_auc(
        channel_baseline, test_pdf.failed
    )
    assert test_pdf.fail_probability.mean() == pytest.approx(
        train_pdf.failed.mean(), abs=0.01
    )

    unlabeled_df = (
        ExportFolder(spark, sample_exports)
        .read(FACT)
        .where(col("txn_time") >= jobs.TRAIN_BEFORE)
        .drop("status")
    )
    rescored_df = failure_risk.score(
        failure_risk.load_model(spark, str(tmp_path / "model")), unlabeled_df
    )
    assert values(rescored_df, "fail_probability") == values(
        scored_df, "fail_probability"
    )


@pytest.mark.parametrize("signal", ["none", "channel", "several"])
def test_failure_risk_is_never_worse_than_channel_baseline(
    spark, sample_exports, tmp_path, signal
):
    table = query_exports(sample_exports, "FROM fact_transactions")
    fact_pdf = table.to_pandas()
    failure_prob = 0.08 + (signal != "none") * 0.02 * (
        fact_pdf.channel_sk.rank(method="dense").fillna(0) % 5
    )
    failure_prob += (signal == "several") * 0.3 * (fact_pdf.txn_time.dt.hour >= 18)

    for seed in range(3):
        fact_pdf["failed"] = (
            np.random.default_rng(seed).random(len(fact_pdf)) < failure_prob
        )
        status = pa.array(np.where(fact_pdf.failed, "failed", "success"))
        (export_dir := tmp_path / str(seed)).mkdir()
        pq.write_table(
            table.drop_columns("status").append_column("status", status),
            export_dir / "fact_transactions.parquet",
        )
        train_pdf = fact_pdf[fact_pdf.txn_time < jobs.TRAIN_BEFORE]
        test_pdf = (
            jobs.failure_risk_model(spark, str(export_dir))
            .toArrow()
            .to_pandas()
            .merge(fact_pdf)
        )
        channel_baseline = test_pdf.channel_sk.map(
            train_pdf.groupby("channel_sk").failed.mean()
        ).fillna(train_pdf.failed.mean())
        auc_gain = compute_auc(
            test_pdf.fail_probability, test_pdf.failed
        ) - compute_auc(channel_baseline, test_pdf.failed)
        assert auc_gain > 0.03 if signal == "several" else auc_gain == 0
        assert test_pdf.fail_probability.mean() == pytest.approx(
            train_pdf.failed.mean(), abs=0.02
        )


@pytest.mark.parametrize(
    ("statuses", "expected"), [([], 0.5), (["success"] * 99, 0), (["failed"] * 99, 1)]
)
def test_failure_risk_handles_empty_or_single_class_training_data(
    spark, statuses, expected
):
    history = [
        {"status": status, "source_system": "ATM", "amount": to_money_decimal(100)}
        for status in statuses
    ]
    model = failure_risk.train_model(make_df(spark, FACT, history))
    test_df = make_df(
        spark,
        FACT,
        [
            {},
            {"source_system": "NEW", "amount": to_money_decimal(-1), "channel_sk": 9},
            *history[:1],
        ],
    )
    for probability in values(failure_risk.score(model, test_df), "fail_probability"):
        assert probability == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize("awkward_seed", [None, 3, 4])
def test_segment_inertia_is_close_to_best_of_many_kmeans_restarts(
    spark, sample_exports, tmp_path, awkward_seed
):
    export_dir = (
        export_tables(tmp_path, awkward_bank.tables(awkward_seed))
        if awkward_seed
        else sample_exports
    )
    segments_pdf = (
        jobs.account_segments(spark, export_dir).orderBy("account_sk").toPandas()
    )
    expected_features = query_exports(
        export_dir,
        """SELECT account_sk, count(*), geomean(amount), avg((source_system = 'CC')::INT) FROM fact_transactions
           WHERE account_sk IS NOT NULL AND amount > 0 GROUP BY ALL ORDER BY ALL""",
    )
    assert segments_pdf.drop(columns="segment").to_numpy() == pytest.approx(
        expected_features.to_pandas().to_numpy()
    )

    points = np.column_stack(
        [
            np.log(segments_pdf.txn_cnt),
            np.log(segments_pdf.typical_amount),
            segments_pdf.card_share,
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    distances = compute_squared_distances(segments_pdf.segment)
    assert set(segments_pdf.segment) == set(range(5))
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert distances[segments_pdf.index, segments_pdf.segment].sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(300))
    )


@pytest.mark.parametrize("kinds", [0, 1, 2, 5])
def test_few_distinct_account_profiles_get_one_segment_each(spark, kinds):
    amounts = [10, 10.01, 10.02, 500, 90_000][:kinds] + [10] * 40 * (kinds > 1)
    rows = [
        {"account_sk": key, "amount": to_money_decimal(amount), "source_system": "ATM"}
        for key, amount in enumerate(amounts)
    ]
    pairs = set(
        values(
            segments.segment_accounts(make_df(spark, FACT, rows)),
            "typical_amount",
            "segment",
        )
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == kinds


def test_every_clean_transaction_gets_finite_anomaly_score(spark, exports):
    scored_pdf = jobs.transaction_anomaly_scores(spark, exports).toArrow().to_pandas()
    assert (
        len(scored_pdf)
        == query_exports(exports, f"FROM {quality_sql.clean()}").num_rows
    )
    assert (
        np.isfinite(scored_pdf.anomaly_score).all()
        and (scored_pdf.anomaly_score >= 0).all()
    )
    assert (scored_pdf.reason.notna() == scored_pdf.is_anomaly).all()


def test_detects_injected_amount_outliers_in_held_out_transactions(
    spark, sample_exports
):
    tables = ExportFolder(spark, sample_exports)
    fact_df = tables.read(FACT).where(col("amount") > 0)
    is_held_out = col("txn_time") >= jobs.TRAIN_BEFORE
    # Inject anomalies by multiplying about 5% of the amounts by 100.
    held_out_df = with_business_ids(fact_df.where(is_held_out), tables).withColumn(
        "planted", xxhash64("txn_id") % 20 == 0
    )
    held_out_df = held_out_df.withColumn(
        "amount", col("amount") * when(col("planted"), 100).otherwise(1)
    )
    baseline = anomalies.fit_baseline(
        fact_df.where(~is_held_out), tables.read(DIM_ACCOUNT)
    )
    scored_pdf = (
        anomalies.score(apply_lookups(held_out_df, baseline)).toArrow().to_pandas()
    )

    assert compute_auc(scored_pdf.anomaly_score, scored_pdf.planted) > 0.98
    assert scored_pdf.is_anomaly[scored_pdf.planted].mean() > 0.7
    assert scored_pdf.is_anomaly[~scored_pdf.planted].mean() < 0.01


def test_anomalies_are_scored_against_per_account_baseline(spark):
    rng = random.Random(5)

    def make_payment(account, amount, hour=12):
        txn_time = parse_utc("2025-06-01") + timedelta(hours=hour)
        return {
            "account_sk": account,
            "amount": to_money_decimal(amount),
            "txn_time": txn_time,
            "currency_std": "TWD",
        }

    account_profiles = {
        1: (50, 12),
        2: (50_000, 3),
        **dict.fromkeys(range(3, 20), (1500, 12)),
    }
    history = [
        make_payment(account, amount * rng.lognormvariate(0, 0.3), hour)
        for account, (amount, hour) in account_profiles.items()
        for _ in range(200)
    ]
    incoming = [
        make_payment(1, 50_000),
        make_payment(2, 50_000, hour=3),
        make_payment(3, 1500, hour=3),
        make_payment(None, 1500),
    ]
    accounts_df = spark.range(20).select(
        col("id").alias("account_sk"), F.hex("id").alias("account_id")
    )
    baseline = anomalies.fit_baseline(make_df(spark, FACT, history), accounts_df)
    incoming_df = make_df(spark, FACT, incoming).join(accounts_df, "account_sk", "left")
    scored_df = anomalies.score(apply_lookups(incoming_df, baseline), alert_score=5)
    expected = [
        (1, 200, "amount"),
        (2, 200, None),
        (3, 200, "time_of_day"),
        (None, 0, None),
    ]
    assert values(scored_df, "account_sk", "history_cnt", "reason") == expected
