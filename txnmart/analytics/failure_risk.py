"""Which transactions fail: each channel's past failure share, or a logistic model where that is clearly better."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    log,
    try_divide,
    xxhash64,
)

from txnmart.files import FileSystem
from txnmart.functions.numbers import is_failed
from txnmart.operators.frames import create_single_row_df, union_all
from txnmart.operators.joins import lookup_join
from txnmart.schemas import TXN_KEY
from txnmart.scratch import materialize
from txnmart.session import run_in_parallel

logger = logging.getLogger(__name__)

HOURS_PER_DAYPART = 6
NUM_HASHED_FEATURES = 2**14
MAX_ITERATIONS = 200

# Prior standard deviation of the coefficients (in log-odds), which sets the L2 regularization strength. It prevents
# overfitting on rare feature values and has less influence as the training set grows.
PRIOR_EFFECT = 1.0
# Logistic regression is selected only if its validation AUC beats the baseline by this many standard errors.
MIN_LOGISTIC_ADVANTAGE = 2.5


@dataclass(frozen=True)
class ChannelShares:
    """Baseline model. ``shares`` holds the exact failure rate per channel; its null channel holds the overall rate."""

    shares: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ChannelShares":
        rate = try_divide(F.sum(col("label") * col("weight")), F.sum("weight"))
        rates_df = (
            train_df.filter(isnotnull("channel"))
            .groupBy("channel")
            .agg(rate.alias("share"))
        )
        return cls(
            materialize(
                union_all(
                    [rates_df, train_df.agg(coalesce(rate, lit(0.5)).alias("share"))]
                )
            )
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        probability = coalesce(
            "share", self.shares.filter(isnull("channel")).select("share").scalar()
        )
        return lookup_join(features_df, self.shares, ["channel"]).withColumn(
            "fail_probability", probability
        )

    def save(self, path: str) -> None:
        self.shares.write.parquet(path)


@dataclass(frozen=True)
class Logistic:
    pipeline: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Logistic":
        # Add a small pseudo-count per class so the model stays finite even if the training data has only one class.
        priors = [
            create_single_row_df(train_df.sparkSession, label=label, weight=0.001)
            for label in (0.0, 1.0)
        ]
        train_df = materialize(union_all([train_df, *priors]).hint("rebalance"))
        reg_param = 1 / (PRIOR_EFFECT**2 * train_df.agg(F.sum("weight")).first()[0])
        hasher = FeatureHasher(
            inputCols=list(_build_features()),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        pipeline = Pipeline(stages=[hasher, regression]).fit(train_df)
        if pipeline.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
            logger.warning(
                "The logistic model has not converged after %d passes", MAX_ITERATIONS
            )
        return cls(pipeline)

    def predict(self, features_df: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(features_df)
        return scored_df.withColumn(
            "fail_probability", vector_to_array(col("probability"))[1]
        )

    def save(self, path: str) -> None:
        self.pipeline.save(path)


RiskModel = ChannelShares | Logistic


def train_model(history_df: DataFrame) -> RiskModel:
    """Fit the better kind of model on transactions with a known outcome.

    Transactions with equal features are counted first, so all fitting passes over a small table of weights however
    long the history is.
    """
    label_and_fold = {
        "label": is_failed().cast("double"),
        "half": xxhash64(*TXN_KEY) < 0,
    }
    grouped = history_df.withColumns(_build_features() | label_and_fold).groupBy(
        *_build_features(), *label_and_fold
    )
    counts_df = materialize(grouped.agg(F.count("*").cast("double").alias("weight")))
    return (
        Logistic.fit(counts_df)
        if _should_use_logistic(counts_df)
        else ChannelShares.fit(counts_df)
    )


def load_model(spark: SparkSession, path: str) -> RiskModel:
    if FileSystem(spark, path).exists(f"{path}/stages"):
        return Logistic(PipelineModel.load(path))
    return ChannelShares(spark.read.parquet(path))


def score(model: RiskModel, txn_df: DataFrame) -> DataFrame:
    """Add a ``fail_probability`` column. Status is not used, and null or unseen feature values have no effect."""
    return model.predict(txn_df.withColumns(_build_features())).select(
        *txn_df.columns, "fail_probability"
    )


def _should_use_logistic(counts_df: DataFrame) -> bool:
    """Return whether logistic regression significantly outperforms the baseline in two-fold cross-validation."""
    class_counts = [
        count
        for *_, count in counts_df.groupBy("half", "label").sum("weight").collect()
    ]
    if len(class_counts) < 4:
        return False

    def compute_auc_gain(fold: bool) -> float:
        train_df = counts_df.filter(col("half") == fold)
        test_df = counts_df.filter(col("half") != fold)
        lr_auc, baseline_auc = (
            _compute_auc(cls.fit(train_df).predict(test_df))
            for cls in (Logistic, ChannelShares)
        )
        return lr_auc - baseline_auc

    # Standard error of the mean AUC across both folds, under the null hypothesis of uninformative scores.
    std_error = np.sqrt(sum(1 / count for count in class_counts) / 48)
    auc_gains = run_in_parallel(
        counts_df.sparkSession,
        [partial(compute_auc_gain, fold) for fold in (False, True)],
    )
    return np.mean(auc_gains) > MIN_LOGISTIC_ADVANTAGE * std_error


def _compute_auc(scored_df: DataFrame) -> float:
    """Compute ROC AUC from a histogram of log probabilities (bin width 0.01, so at most 75,000 rows are collected)."""
    bucket = F.round(log("fail_probability"), 2).alias("step")
    counts = (
        F.sum(col("weight") * (col("label") == label).cast("int")) for label in (1, 0)
    )
    positives, negatives = np.array(
        scored_df.groupBy(bucket).agg(*counts).orderBy("step").drop("step").collect()
    ).T
    return (
        positives
        @ (negatives.cumsum() - negatives / 2)
        / (positives.sum() * negatives.sum())
    )


def _build_features() -> dict[str, Column]:
    """Return feature expressions by name. All are categorical except the log amount, rounded to the nearest 0.5."""
    return {
        "source": col("source_system"),
        "type": col("txn_type"),
        "channel": col("channel_sk").cast("string"),
        "currency_code": col("currency_std"),
        "daypart": floor(hour("txn_time") / HOURS_PER_DAYPART).cast("string"),
        "log_amount": F.round(log(greatest(col("amount"), lit(1))) * 2) / 2,
    }
