"""Allow or block URLs by the longest matching rule, falling back to gradient-boosted trees on lexical features.

The trees are trained on a bounded sample and compiled to SQL conditionals. Parsing, rule matching, feature extraction
and scoring then run as a single projection of built-in functions, with no shuffle and no Python on the executors.
"""

import re
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    exp,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from txnmart.llm.boosting import BoostedTrees, fit_trees

# Maximum number of suffixes tracked per suffix type. Less frequent suffixes are treated as unseen.
MAX_SUFFIX_VOCAB_SIZE = 128
# Pseudo-count that smooths each suffix's block rate towards the overall block rate.
_SMOOTHING = 10
# Maps each suffix type to the URL part it is extracted from and its regex.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"\.[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
}


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class SuffixStatistics:
    """Target encoding for URL suffixes: the smoothed block rate per frequent suffix, and the overall block rate."""

    shares: Mapping[str, float]
    overall: float

    @classmethod
    def count(cls, suffixes: Sequence[str], labels: np.ndarray) -> "SuffixStatistics":
        overall_rate = float(labels.sum() / max(len(labels), 1))
        blocked_counts = Counter(
            suffix for suffix, label in zip(suffixes, labels) if label
        )
        top_suffixes = Counter(suffixes).most_common(MAX_SUFFIX_VOCAB_SIZE)
        block_rates = {
            suffix: (blocked_counts[suffix] + _SMOOTHING * overall_rate)
            / (total + _SMOOTHING)
            for suffix, total in top_suffixes
        }
        return cls(block_rates, overall_rate)

    def of_values(self, suffixes: Sequence[str]) -> list[float]:
        return [self.shares.get(suffix, self.overall) for suffix in suffixes]

    def of_column(self, suffix: Column) -> Column:
        rate_map = create_map(
            *(lit(item) for entry in self.shares.items() for item in entry)
        )
        return coalesce(
            try_element_at(rate_map.cast("map<string,double>"), suffix),
            lit(self.overall),
        )


@dataclass(frozen=True)
class UrlModel:
    suffixes: Mapping[str, SuffixStatistics]
    trees: BoostedTrees


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ``host`` and ``path`` columns from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the string, with ASCII letters
    lowercased. It includes any port or user name. Both parts are empty for null and for text without ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def generate_seed_labels(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> DataFrame:
    """Generate heuristic ``(url, blocked)`` labels for an unlabelled crawl.

    A URL is blocked if its host contains one of ``blocked_words`` with no adjacent letters, or if its longest matching
    rule blocks it.
    """
    parsed_df = pages.select("url").withColumns(parse_url_parts("url"))
    has_blocked_word = col("host").rlike(
        f"(?<![a-z])(?:{'|'.join(map(re.escape, blocked_words)) or '(?!)'})(?![a-z])"
    )
    return parsed_df.select(
        "url",
        (
            has_blocked_word
            | _longest_matching_rule(rules)["verdict"].eqNullSafe("block")
        ).alias("blocked"),
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 30,
    depth: int = 3,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct ``(url, blocked)`` rows, sampled by hash. Rows with nulls are ignored.

    With no training examples, every URL scores 0.5 and is allowed.
    """
    examples = (
        labelled_df.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = (
        examples.orderBy(xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .withColumns(parse_url_parts("url"))
    )
    lexical_features = _lexical_features()
    rows = (
        examples.withColumns(lexical_features | _extract_suffixes())
        .drop("url", "host", "path")
        .collect()
    )

    labels = np.array([row.blocked for row in rows], float)
    suffixes = {
        suffix_type: [row[suffix_type] for row in rows]
        for suffix_type in _SUFFIX_PATTERNS
    }
    suffix_stats = {
        suffix_type: SuffixStatistics.count(suffixes[suffix_type], labels)
        for suffix_type in _SUFFIX_PATTERNS
    }
    feature_values = [[row[name] for row in rows] for name in lexical_features]
    feature_values += [
        suffix_stats[suffix_type].of_values(suffixes[suffix_type])
        for suffix_type in _SUFFIX_PATTERNS
    ]
    return UrlModel(
        suffix_stats,
        fit_trees(np.array(feature_values, float).T, labels, num_trees, depth),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` per input row, including duplicates.

    ``rule`` is the host and path of the longest matching rule (ties go to the first listed), or null. If no rule
    matches, the verdict is 'block' when ``score``, the predicted block probability, exceeds ``block_threshold``. A null
    URL is treated as an empty string.
    """
    suffix_features = {
        suffix_type: model.suffixes[suffix_type].of_column(suffix)
        for suffix_type, suffix in _extract_suffixes().items()
    }
    features = _lexical_features() | suffix_features
    scored_df = (
        pages.select("page_id", coalesce("url", lit("")).alias("url"))
        .withColumns(parse_url_parts("url"))
        .withColumns({**features, "match": _longest_matching_rule(rules)})
        .withColumn("score", 1 / (1 + exp(-model.trees.logit_column(list(features)))))
    )
    verdict = coalesce(
        "match.verdict",
        when(col("score") > block_threshold, "block").otherwise("allow"),
    )
    return scored_df.select(
        "page_id", "host", "path", "match.rule", verdict.alias("verdict"), "score"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*matches, lit(None).cast("struct<rule:string,verdict:string>"))


def _lexical_features() -> dict[str, Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "host_depth": _count(host, r"[^.]+"),
        "path_depth": _count(path, r"[^/]+"),
        "host_hyphens": _count(host, "-"),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(query, "[^&;]+"),
        "tracking_parameters": _count(
            query, "(?:^|[&;])(?:utm_[a-z]+|[a-z]{1,3}clid|aff|ref)="
        ),
    }


def _extract_suffixes() -> dict[str, Column]:
    return {
        suffix_type: regexp_extract(url_part, pattern, 0)
        for suffix_type, (url_part, pattern) in _SUFFIX_PATTERNS.items()
    }


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return zeroifnull(try_divide(_count(text, "[0-9]"), length(text)))


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy, in bits."""
    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    probs = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probs, lit(0.0), lambda acc, p: acc - p * log2(p))
