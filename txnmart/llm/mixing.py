"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size in words. Each document is emitted ``floor(rate)`` times,
plus once more with probability equal to the fractional part of the rate. The draw is a hash of the document, so it is
deterministic across reruns and task retries. Sizes are pre-aggregated before the shuffle and rates are attached with a
lookup join, so no task ever holds an entire source.

Sampling variance can leave a source far from its target if it has few documents or their sizes are highly skewed. Each
source therefore evaluates several hash seeds and uses the one that comes closest to the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnmart.functions.draws import RowRandomGenerator
from txnmart.llm.frames import materialize_and_free_shuffles
from txnmart.llm.words import word_count
from txnmart.operators.joins import lookup_join
from txnmart.operators.ordered import with_global_row_number


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence assigned to the
    sources round-robin, in code point order with null last. The mix has ``volume`` times the word count of the corpus.
    Each target is capped at ``max_rate`` times its source's size; the excess is redistributed to the others by weight.

    Each source picks the best of ``tries`` seeds. This biases a document's sampling probability only to the extent that
    its own size determines whether the target is met. With ``tries=1``, all draws are independent.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_rate: int = 3
    seed: int = 0
    tries: int = 32

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_rate) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )
        if self.tries < 1:
            raise ValueError("A recipe needs at least one try")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    A null source is treated like any other, null text has size 0, and a source with no words gets no copies. Duplicate
    rows are counted separately and get the same number of copies.
    """
    sized_docs = docs.select(
        struct("*").alias("row"),
        "source",
        word_count("text").alias("size"),
        RowRandomGenerator(struct("doc_id", "text"), config.seed)
        .bits("copy")
        .alias("fingerprint"),
    )
    doc_sizes = materialize_and_free_shuffles(sized_docs.drop("row"))
    sources = materialize_and_free_shuffles(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rates = _with_targets(_with_weights(sources, config.weights), config)
    plan = lookup_join(
        sized_docs,
        materialize_and_free_shuffles(
            _with_best_attempt(doc_sizes, rates, config.tries)
        ),
        ["source"],
    )
    copies = floor("rate") + _should_add_extra_copy(col("try")).cast("long")
    return plan.withColumn("copies", copies).drop("fingerprint", "try")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``docs``, emitting each row with all its columns as many times as ``plan_mix`` specifies."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return plan_mix(docs, config).select("row", repeats).select("row.*")


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered = with_global_row_number(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    weight = lit(list(map(float, weights)))[(col("row_no") - 1) % len(weights)]
    return materialize_and_free_shuffles(
        numbered.select("source", "source_size", weight.alias("weight"))
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until capped sources' excess is reallocated."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * config.max_rate
        remaining_budget = F.sum(size) * config.volume - F.sum(
            when(is_capped, size * config.max_rate).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = least(weight * words_per_weight, (size * config.max_rate).cast("double"))
    rate = zeroifnull(try_divide(target, size))
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def _should_add_extra_copy(attempt: Column) -> Column:
    """Return the Bernoulli draw that decides whether a document gets an extra copy in the given attempt."""
    return (
        RowRandomGenerator(struct("fingerprint", attempt), 0).fraction("extra")
        < col("rate") % 1
    )


def _with_best_attempt(
    doc_sizes: DataFrame, rates: DataFrame, num_attempts: int
) -> DataFrame:
    """Add each source's ``try``: the attempt whose extra copies best match the words still needed after full repeats."""
    residual_words = col("rate") % 1 * col("source_size")

    def evaluate_attempt(attempt: Column) -> Column:
        sampled_words = F.sum(
            when(_should_add_extra_copy(attempt), col("size")).otherwise(0)
        )
        return struct(
            F.abs(sampled_words - residual_words).alias("miss"), attempt.alias("try")
        )

    best = array_min(
        array(*(evaluate_attempt(lit(attempt)) for attempt in range(num_attempts)))
    )
    return (
        lookup_join(doc_sizes, rates, ["source"])
        .groupBy(*rates.columns)
        .agg(best["try"].alias("try"))
    )
