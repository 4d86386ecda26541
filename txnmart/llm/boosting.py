"""Gradient-boosted trees for binary classification, trained on a bounded sample and scored in SQL or NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_NUM_BINS = 64
# Each tree's splits are chosen on about this many rows, sampled by gradient magnitude. Leaf values use all rows.
_SPLIT_SAMPLE_ROWS = 12_000
# The L2 penalty on leaf values, and the minimum loss reduction required to split a node.
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row with nodes in level order.

    A sample goes to the right child if its ``feature`` exceeds the ``threshold``, which is infinite for unsplit nodes.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of a feature matrix."""
        scores = np.full(len(feature_matrix), self.prior)
        num_internal = self.feature.shape[1]
        flat_values = feature_matrix.ravel()
        row_offsets = np.arange(len(feature_matrix)) * feature_matrix.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(feature_matrix), np.intp)
            for _ in range(num_internal.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (flat_values[row_offsets + feature[node]] > threshold[node])
                )
            scores += leaf[node - num_internal]
        return scores

    def logit_column(self, feature_columns: Sequence[str]) -> Column:
        """Return the same log odds as ``logits``, as a sum of SQL conditionals over the named columns."""
        num_internal = self.feature.shape[1]

        def subtree_to_sql(tree: int, node: int) -> str:
            if node >= num_internal:
                return f"{self.leaf[tree, node - num_internal]:.17e}"
            if np.isinf(threshold := self.threshold[tree, node]):
                return subtree_to_sql(tree, 2 * node + 1)
            condition = (
                f"`{feature_columns[self.feature[tree, node]]}` > {threshold:.17e}"
            )
            return f"IF({condition}, {subtree_to_sql(tree, 2 * node + 2)}, {subtree_to_sql(tree, 2 * node + 1)})"

        return expr(
            " + ".join(
                [
                    f"{self.prior:.17e}",
                    *(subtree_to_sql(tree, 0) for tree in range(len(self.leaf))),
                ]
            )
        )


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting of the logistic loss on quantile histograms. With no rows, every logit is 0."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_internal = 2**depth - 1
    trees = trees if len(feature_matrix) else 0
    model = BoostedTrees(
        prior,
        np.zeros((trees, num_internal), np.intp),
        np.full((trees, num_internal), np.inf),
        np.zeros((trees, num_internal + 1)),
    )
    if not trees:
        return model

    bin_edges = np.array(
        [_compute_bin_thresholds(column) for column in feature_matrix.T]
    )
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix.T)
        ],
        np.uint8,
    )
    logits = np.full(len(feature_matrix), prior)
    row_indices = np.arange(len(feature_matrix))
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probs = sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            _SPLIT_SAMPLE_ROWS * np.abs(residuals) / np.abs(residuals).sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(feature_matrix)) < sample_probs)
        sampled_bins = bins[:, sampled]
        weighted_stats = (
            np.array([residuals[sampled], hessians[sampled]]) / sample_probs[sampled]
        )
        node = np.zeros(len(feature_matrix), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                sampled_bins, node[sampled], num_nodes, *weighted_stats
            )
            model.feature[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.threshold[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
        residual_sums, hessian_sums = (
            np.bincount(node, values, num_internal + 1)
            for values in (residuals, hessians)
        )
        model.leaf[tree] = rate * residual_sums / (hessian_sums + _L2_PENALTY)
        logits += model.leaf[tree, node]
    return model


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return ascending thresholds at midpoints between observed values, padded with at least one infinity."""
    distinct = np.unique(values).astype(float)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > _NUM_BINS:
        quantiles = np.quantile(
            values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"
        )
        lower_indices = np.intersect1d(
            lower_indices, np.searchsorted(distinct, quantiles)
        )
    return np.pad(
        (distinct[lower_indices] + distinct[lower_indices + 1]) / 2,
        (0, _NUM_BINS - len(lower_indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-side bin for each node of a level. The final bin means no split."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(
                node * _NUM_BINS + feature_bins, values, num_nodes * _NUM_BINS
            ).reshape(num_nodes, _NUM_BINS)
            for feature_bins in bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + _L2_PENALTY)

    left_sums = np.array(
        [cumulative_histograms(residuals), cumulative_histograms(hessians)]
    )
    parent_sums = left_sums[..., -1:]
    gain = (
        leaf_score(*left_sums)
        + leaf_score(*(parent_sums - left_sums))
        - leaf_score(*parent_sums)
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gain.max(axis=1) > _MIN_GAIN, split_bin, _NUM_BINS - 1)
