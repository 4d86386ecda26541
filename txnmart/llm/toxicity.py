"""Toxicity classification with multiple-instance learning: train on document labels, predict per sentence.

A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``. The document probability is a
noisy-OR over its sentences and a ``leak`` term, which accounts for causes that the model cannot observe. Maximizing the
likelihood of the document labels attributes each toxic label to the sentences that best explain it, so the same weights
also locate the toxic spans.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
    zeroifnull,
)

from txnmart.llm.arrays import positions_within_sequences
from txnmart.llm.batches import iter_text_chunks
from txnmart.llm.boosting import sigmoid
from txnmart.llm.frames import materialize_and_free_shuffles
from txnmart.llm.shingles import SimilarityConfig

# Prefix lengths used as stems. A word that is too rare to get its own weight falls back to a stem, and so shares the
# weight learned from its other forms.
STEM_LENGTHS = range(4, 9)
# Minimum toxicity probability for a sentence to be reported.
OFFENDING_THRESHOLD = 0.5

_SENTENCE_PATTERN = re.compile(
    r"(?=\S)(?:[^.!?。！？\n]++|[.!?]++(?=\S))*+[.!?。！？]*"
)
_TOKEN_PATTERN = re.compile(r"\w+")
_RESULT_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)

# Initialize sentences as almost certainly non-toxic, so that document length alone never predicts toxicity.
_INITIAL_BIAS = -12.0
# A sentence with a single low-confidence feature starts this far below the log odds of the documents with that feature.
_INITIAL_LOGIT_PENALTY = 3.0
# Mean of the unit-variance Gaussian prior on the log odds of a sentence with a single high-confidence feature.
_CONFIDENT_LOGIT = 0.5
# Number of smallest shingle hashes kept per example. Examples that share one are treated as duplicates.
_NUM_FINGERPRINTS = 4
_NUM_STEPS = 400
_LEARNING_RATE = 0.15


def word_features(word: str) -> list[str]:
    """Return the word and its shorter stems, each stem marked with a trailing hyphen."""
    return [
        word,
        *(word[:length] + "-" for length in STEM_LENGTHS if length < len(word)),
    ]


def _words(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.casefold())


class _Lexicon(dict):
    """Memoized mapping from a word to the index of its first matching feature, or None if no feature matches."""

    def __init__(self, features: Iterable[str]):
        super().__init__()
        self._numbers = {name: index for index, name in enumerate(features)}

    def __missing__(self, word: str) -> int | None:
        self[word] = min(
            map(self._numbers.get, self._numbers.keys() & word_features(word)),
            default=None,
        )
        return self[word]

    def features_of(self, sentence: str) -> tuple[int, ...]:
        return tuple(sorted(set(map(self.__getitem__, _words(sentence))) - {None}))


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``bias`` and ``leak`` are log odds. Each word uses the first entry in ``weights`` that matches it or one of its stems.
    """

    weights: Mapping[str, float]
    bias: float
    leak: float

    def judge_text(self, text: str) -> dict:
        return self.judge_texts([text])[0]

    def judge_texts(self, texts: Iterable[str]) -> list[dict]:
        lexicon = _Lexicon(self.weights)
        weights = list(self.weights.values())
        return [self._judge(text, lexicon, weights) for text in texts]

    def _judge(self, text: str, lexicon: _Lexicon, weights: list[float]) -> dict:
        sentences = list(_SENTENCE_PATTERN.finditer(text))
        sentence_features = (lexicon.features_of(sentence[0]) for sentence in sentences)
        logits = self.bias + np.array(
            [sum(map(weights.__getitem__, features)) for features in sentence_features],
            float,
        )
        probs = sigmoid(logits)
        return {
            "score": -np.expm1(
                -np.logaddexp(0, logits).sum() - np.logaddexp(0, self.leak)
            ),
            "offending": [
                (*sentences[i].span(), probs[i])
                for i in np.flatnonzero(probs >= OFFENDING_THRESHOLD)
            ],
        }

    def judge(self, text: Column | str) -> Column:
        """Return a struct column with the text's toxicity ``score`` and its ``offending`` sentences."""
        span_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
        )
        result_type = pa.struct(
            {"score": pa.float64(), "offending": pa.list_(span_type)}
        )

        @arrow_udf(_RESULT_SCHEMA)
        def judge_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.judge_texts(text.as_py() or "" for text in texts), result_type
            )

        return judge_toxicity(make_valid_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``offending`` for every input row, including duplicate rows and null IDs.

    ``score`` is the probability that the document is toxic; null or empty text scores the leak probability.
    ``offending`` lists sentences as zero-based ``[start, end)`` code point offsets, each with its own ``score``.
    """
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.judge("text")["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train on the full text of at most ``max_documents`` IDs, sampled by hash from ``labels(doc_id, toxic)``.

    Null IDs and labels are ignored, an ID is toxic if any of its labels is, and a duplicate ID uses ``max(text)``.
    Exact and near duplicates are removed; otherwise every rare word in a heavily duplicated toxic document would look
    toxic. Spark selects the ``max_features`` features most associated with toxic documents, and only their occurrences
    are collected to the driver. Unless both classes are present, the model flags no sentences.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    examples = docs.select("doc_id", make_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize_and_free_shuffles(
        examples.groupBy("doc_id", "toxic").agg(
            coalesce(F.max("text"), lit("")).alias("text")
        )
    )
    examples = examples.join(
        broadcast(materialize_and_free_shuffles(_find_duplicate_ids(examples))),
        "doc_id",
        "left_anti",
    )
    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    base_rate = (num_toxic + 1) / (num_examples + 2)

    selected_features = (
        _select_toxic_features(examples, num_toxic / num_examples, max_features)
        if 0 < num_toxic < num_examples
        else []
    )
    if not selected_features:
        return ToxicityModel({}, -np.inf, float(_logit(base_rate)))
    feature_names, precisions, confidence_values = zip(*selected_features)
    bags = _Bags.gather(examples, feature_names)
    confidence = np.array(confidence_values)

    initial_weights = (
        confidence * _CONFIDENT_LOGIT
        + (1 - confidence) * (_logit(np.array(precisions)) - _INITIAL_LOGIT_PENALTY)
        - _INITIAL_BIAS
    )
    *weights, bias, leak = _optimize_with_adam(
        bags,
        np.array([*initial_weights, _INITIAL_BIAS, _logit(base_rate / 4)]),
        confidence,
    ).tolist()
    return ToxicityModel(dict(zip(feature_names, weights)), bias, leak)


def _find_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return the IDs of examples that share a fingerprint with an example that has the same label and a smaller ID."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = SimilarityConfig().shingle(chunk["text"])
            is_fingerprint = positions_within_sequences(sizes) < _NUM_FINGERPRINTS
            doc_rows = chunk.select(["doc_id", "toxic"]).take(
                np.repeat(np.arange(len(chunk)), sizes)[is_fingerprint]
            )
            yield doc_rows.append_column("mark", pa.array(shingles[is_fingerprint]))

    fingerprints_df = examples.mapInArrow(
        compute_fingerprints,
        examples.select("doc_id", "toxic").schema.add("mark", "long"),
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "mark"))
    return (
        fingerprints_df.withColumn("earliest", min_doc_id)
        .filter("doc_id > earliest")
        .select("doc_id")
    )


def _select_toxic_features(
    examples: DataFrame, toxic_rate: float, limit: int
) -> list[tuple[str, float, float]]:
    """Select the features most associated with toxic documents, ranked by log-likelihood ratio.

    Returns ``(name, precision, confidence)`` tuples, where confidence estimates whether the association is significant
    after correcting for multiple testing. High-confidence features come first (words, then stems from longest to
    shortest), followed by the rest in descending order of log-likelihood ratio.
    """
    counts_df = materialize_and_free_shuffles(_count_features(examples))
    doc_count = col("seen")
    toxic_count = col("hits")
    num_tested, toxic_occurrence_rate = counts_df.agg(
        count("*"), F.sum(toxic_count) / (F.sum(doc_count) + 1)
    ).first()
    # Correct for length bias: if toxic documents are longer, every word appears to be associated with them.
    base_rate = max(toxic_rate, toxic_occurrence_rate or 0)
    outcomes = [(toxic_count, base_rate), (doc_count - toxic_count, 1 - base_rate)]
    llr = sum(
        zeroifnull(observed * log(observed / doc_count / expected_rate))
        for observed, expected_rate in outcomes
    )
    top_features = (
        counts_df.filter(toxic_count > 1)
        .select(
            "feature",
            ((toxic_count + base_rate) / (doc_count + 1)).alias("precision"),
            llr.alias("evidence"),
        )
        .filter(col("precision") > (1 + 2 * base_rate) / 3)
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
        .collect()
    )

    def sort_key(feature: tuple[str, float, float]) -> tuple:
        name, _, confidence = feature
        return (0, name.endswith("-"), -len(name)) if confidence > 0.5 else (1,)

    selected_features = [
        (name, precision, sigmoid(evidence - np.log(num_tested)))
        for name, precision, evidence in top_features
    ]
    return sorted(selected_features, key=sort_key)


def _count_features(examples: DataFrame) -> DataFrame:
    """Count the documents (``seen``) and toxic documents (``hits``) per ``feature``. Stems sum over their word forms."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in zip(
                chunk["text"].to_pylist(), chunk["toxic"].to_pylist()
            ):
                doc_counts.update(words := set(_words(text)))
                toxic_counts.update(words if is_toxic else ())
            if doc_counts:
                yield pa.record_batch(
                    {
                        "word": [*doc_counts],
                        "seen": [*doc_counts.values()],
                        "hits": [toxic_counts[w] for w in doc_counts],
                    }
                )

    @arrow_udf("array<string>")
    def extract_features(words: pa.Array) -> pa.Array:
        return pa.array(map(word_features, words.to_pylist()), pa.list_(pa.string()))

    agg_exprs = [F.sum(name).alias(name) for name in ("seen", "hits")]
    word_counts_df = (
        examples.mapInArrow(count_words, "word string, seen long, hits long")
        .groupBy("word")
        .agg(*agg_exprs)
    )
    return (
        word_counts_df.withColumn("feature", explode_outer(extract_features("word")))
        .groupBy("feature")
        .agg(*agg_exprs)
    )


@dataclass(frozen=True)
class _Bags:
    """Training documents as sparse bags of sentences.

    Within a document, sentences with the same set of selected features are grouped into one *kind* and counted. An
    *entry* is one (kind, feature) pair.
    """

    toxic: np.ndarray
    document_of_kind: np.ndarray
    sentences_of_kind: np.ndarray
    kind_of_entry: np.ndarray
    feature_of_entry: np.ndarray

    @classmethod
    def gather(cls, examples: DataFrame, features: tuple[str, ...]) -> "_Bags":
        @arrow_udf("array<struct<features: array<int>, sentences: long>>")
        def count_sentence_kinds(texts: pa.Array) -> pa.Array:
            lexicon = _Lexicon(features)
            kind_type = pa.struct(
                {"features": pa.list_(pa.int32()), "sentences": pa.int64()}
            )
            counts_per_doc = (
                Counter(
                    map(lexicon.features_of, _SENTENCE_PATTERN.findall(text.as_py()))
                )
                for text in texts
            )
            return pa.array(
                [list(kind_counts.items()) for kind_counts in counts_per_doc],
                pa.list_(kind_type),
            )

        table = (
            examples.select(
                "doc_id", "toxic", count_sentence_kinds("text").alias("kinds")
            )
            .toArrow()
            .sort_by("doc_id")
        )
        kinds = table["kinds"].combine_chunks()
        feature_lists, sentence_counts = kinds.flatten().flatten()
        kind_arrays = kinds.value_parent_indices(), sentence_counts
        entry_arrays = feature_lists.value_parent_indices(), feature_lists.flatten()
        return cls(*map(np.asarray, (table["toxic"], *kind_arrays, *entry_arrays)))

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return the gradient of the labels' negative log-likelihood with respect to the weights, bias and leak."""
        weights, (bias, leak) = params[:-2], params[-2:]
        logits = bias + np.bincount(
            self.kind_of_entry,
            weights[self.feature_of_entry],
            len(self.document_of_kind),
        )
        # A document is non-toxic with probability exp(-hazard).
        hazard = np.bincount(
            self.document_of_kind,
            self.sentences_of_kind * np.logaddexp(0, logits),
            len(self.toxic),
        )
        hazard = hazard + np.logaddexp(0, leak)
        grad_hazard = np.where(self.toxic, np.exp(-hazard) / np.expm1(-hazard), 1)
        grad_logits = (
            grad_hazard[self.document_of_kind]
            * self.sentences_of_kind
            * sigmoid(logits)
        )
        grad_weights = np.bincount(
            self.feature_of_entry, grad_logits[self.kind_of_entry], len(weights)
        )
        return np.append(
            grad_weights, [grad_logits.sum(), grad_hazard.sum() * sigmoid(leak)]
        )


def _optimize_with_adam(
    bags: _Bags, params: np.ndarray, confidence: np.ndarray
) -> np.ndarray:
    """Fit the parameters using Adam with a learning rate that decays linearly to zero.

    Weights are constrained to be non-negative, so no word can cancel out a toxic word in the same sentence.
    Low-confidence features get an L1 penalty and stay non-zero only if they explain documents that no other feature
    does. High-confidence features get a Gaussian prior instead, so a toxic word keeps its weight even if it only ever
    co-occurs with others.
    """
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_STEPS + 1):
        gradient = bags.gradient(params)
        grad_prior = confidence * (params[:-2] + params[-2] - _CONFIDENT_LOGIT)
        gradient[:-2] += grad_prior + 1 - confidence
        gradient[-2] += grad_prior.sum() + params[-2] - _INITIAL_BIAS
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 0.01)
        )
        params = params - _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
        params[:-2] = np.maximum(params[:-2], 0)
    return params


def _logit(prob: float | np.ndarray) -> np.ndarray:
    return np.log(prob / (1 - prob))
