"""Gibbs sampling of Chinese restaurant process seating arrangements under a Pitman-Yor process.

Predictions depend on a seating only through the table count of each dish, so only those counts are sampled. Given one
auxiliary gamma variable per restaurant, the dishes are independent, and ``c`` customers of a dish occupy ``t`` tables
with probability proportional to ``S(c, t) * weight ** t``. ``S`` is the generalized Stirling number, which sums over
all such arrangements. See Teh, "A Bayesian interpretation of interpolated Kneser-Ney" (2006).
"""

from dataclasses import dataclass

import numpy as np

from txnmart.llm.arrays import find_runs

# Maximum customer count for which table counts are sampled from precomputed Stirling numbers. Larger counts use a
# binomial approximation with the saddle-point mean and variance, which has an error of about one table.
TABULATED = 256


@dataclass(frozen=True)
class PitmanYor:
    """A Pitman-Yor process. The parent's weight is ``strength`` (the concentration) plus ``discount`` per table."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def own_share(
        self, customers: np.ndarray, tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_customers: np.ndarray, total_tables: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table, whose dish is sampled from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def first_seating(self, customers: np.ndarray) -> np.ndarray:
        """Initialize table counts from their expected power law, so that the sampler converges quickly."""
        return np.rint(customers**self.discount).astype(np.int64)

    def draw_table_weight(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable. A dish's weight is this value times its parent probability."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count and weight."""
        tables = np.minimum(customers, 1)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= TABULATED))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        log_stirling = self.log_stirling(customers[exact_idx].max(initial=0))
        for start, length in zip(*find_runs(customers[exact_idx])):
            group_idx = exact_idx[start : start + length]
            support = np.arange(1, customers[group_idx[0]] + 1)[:, None]
            logits = log_stirling[len(support), support] + support * np.log(
                weights[group_idx]
            )
            cumulative_weights = np.exp(
                np.maximum(logits - logits.max(axis=0), -100)
            ).cumsum(axis=0)
            tables[group_idx] = 1 + (
                cumulative_weights < rng.random(length) * cumulative_weights[-1]
            ).sum(axis=0)
        approx_idx = np.flatnonzero(customers > TABULATED)
        tables[approx_idx] = self._draw_for_crowds(
            customers[approx_idx], weights[approx_idx], rng
        )
        return tables

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Compute ``log S(c, t)`` for ``c`` and ``t`` from 0 to ``max_customers``."""
        log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_s[0, 0] = 0
        for c in range(max_customers):
            t = np.arange(1, c + 1)
            log_s[c + 1, t] = log_s[c, t] + np.log(c - self.discount * t)
            log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
        return log_s

    def _draw_for_crowds(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        # The saddle point x solves weight * x * (1 - x) ** (discount - 1) = customers. Newton's method finds its logit.
        target = np.log(customers / weights)
        one_minus_discount = 1 - self.discount
        logit = np.zeros(len(customers))
        for _ in range(20):
            log_x = -np.logaddexp(0, -logit)
            log_1mx = -np.logaddexp(0, logit)
            logit -= (log_x - one_minus_discount * log_1mx - target) / (
                np.exp(log_1mx) + one_minus_discount * np.exp(log_x)
            )
        mean = -weights * np.expm1(self.discount * log_1mx) / self.discount
        explained_variance = (
            customers
            * np.exp(log_1mx)
            / (np.exp(log_1mx) + one_minus_discount * np.exp(log_x))
        )
        trials = np.ceil(mean / np.clip(explained_variance / mean, 1e-6, 1))
        return np.minimum(
            1 + rng.binomial(trials.astype(np.int64), mean / trials), customers
        )
