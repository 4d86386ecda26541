import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, make_documents_df, read
from tests.support import values
from txnmart.llm import seating
from txnmart.llm.jobs import language_model_scores
from txnmart.llm.pitman_yor import SamplingConfig, fit_pitman_yor
from txnmart.llm.seating import PitmanYor

PROCESS = PitmanYor(discount=0.75, strength=1.0)


def test_token_counts_and_baseline_score_are_exact(spark, corpus):
    tokens = {
        doc["doc_id"]: [*(doc["text"] or "").encode().lower().split(), None]
        for doc in read(corpus, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in tokens}
    counts = Counter(
        token
        for doc_id, text in tokens.items()
        if not held_out[doc_id]
        for token in text
    )
    total = counts.total()
    results = collect_by_id(language_model_scores(spark, corpus))
    assert results.keys() == tokens.keys()
    for doc_id, text in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in text
        )
        expected = [
            doc_id,
            held_out[doc_id],
            len(text),
            sum(token in counts for token in text),
            total,
            pytest.approx(base_score),
        ]
        assert list(results[doc_id].values())[:6] == expected
        assert results[doc_id]["score"] < 0
        assert results[doc_id]["perplexity"] == pytest.approx(
            10 ** (-results[doc_id]["score"] / len(text))
        )
    held_out_rows = [row for row in results.values() if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > 0.9 * sum(
        row["base_score"] for row in held_out_rows
    )


def test_learns_markov_source_across_many_cells_with_skewed_bigram(spark):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)]
    transitions = {word: [*rng.sample(words[1:], 3), "w0"] for word in words} | {
        "w0": ["w0", "w0", "w0", "w1"]
    }

    def sample_document() -> tuple[str, float]:
        tokens = [rng.choice(words)]
        log_prob = math.log10(0.02 / len(words))
        while rng.random() > 0.02:
            tokens.append(rng.choice(candidates := transitions[tokens[-1]]))
            log_prob += math.log10(0.98 * candidates.count(tokens[-1]) / 4)
        return " ".join(tokens), log_prob

    texts, true_log_probs = zip(*(sample_document() for _ in range(1200)))
    model = fit_pitman_yor(
        make_documents_df(spark, texts[200:]), SamplingConfig(tokens_per_cell=2000)
    )
    assert model.chain.bands > 3 and max(model.salts.values()) > 2
    scores = values(model.score(make_documents_df(spark, texts[:200])), "score")
    assert sum(scores) == pytest.approx(sum(true_log_probs[:200]), rel=0.02)
    assert values(
        model.score(make_documents_df(spark, texts[:200]).repartition(5)), "score"
    ) == pytest.approx(scores, rel=1e-12)
    reversed_texts = [" ".join(reversed(text.split())) for text in texts[:200]]
    assert sum(
        values(model.score(make_documents_df(spark, reversed_texts)), "score")
    ) < 2 * sum(scores)


def test_predictive_distribution_is_normalized_for_every_context(spark):
    model = fit_pitman_yor(
        make_documents_df(spark, ["a b a a c", "b a", "a b a b", None, "c c c a"])
    )
    words = ["a", "b", "c", "unknown"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    probs = {
        texts[doc_id]: 10**score
        for doc_id, score in values(
            model.score(make_documents_df(spark, texts)), "doc_id", "score"
        )
    }
    # The probabilities of all possible texts form a geometric series in these ratios and must sum to one.
    ratios = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in words]
            for first in words
        ]
    )
    non_empty_probs = np.array([probs[word] for word in words]) @ np.linalg.inv(
        np.eye(len(words)) - ratios
    )
    assert probs[""] + non_empty_probs.sum() == pytest.approx(1, rel=1e-9)


def test_handles_duplicate_ids_null_ids_and_empty_training_set(spark):
    model = fit_pitman_yor(
        make_documents_df(spark, []), SamplingConfig(burn_in=0, samples=1)
    )
    scored_df = model.score(
        make_documents_df(spark, ["a", "b c", None, "d"], ids=[1, 1, 2, None])
    )
    assert values(scored_df) == [(1, 3, 0, 0, 0, 1), (2, 1, 0, 0, 0, 1)]
    assert values(model.score(make_documents_df(spark, []))) == []


def test_gibbs_sampling_converges_to_enumerated_posterior():
    observations = [0, 0, 1, 0, 1, 0, 0, 1]
    base_probs = np.array([0.3, 0.6])
    seatings = Counter({(): 1.0})
    for dish in observations:
        prev_seatings, seatings = seatings, Counter()
        for tables, weight in prev_seatings.items():
            seatings[*tables, (dish, 1)] += (
                weight
                * (PROCESS.strength + PROCESS.discount * len(tables))
                * base_probs[dish]
            )
            for i, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    seatings[
                        *tables[:i], (dish, size + 1), *tables[i + 1 :]
                    ] += weight * (size - PROCESS.discount)
    posterior = Counter()
    for tables, weight in seatings.items():
        posterior[tuple(np.bincount([dish for dish, _ in tables]))] += (
            weight / seatings.total()
        )

    rng, num_chains = np.random.default_rng(0), 40_000
    tables = np.ones((num_chains, 2), int)
    for _ in range(25):
        weights = (
            PROCESS.draw_table_weight(tables.sum(axis=1), rng)[:, None] * base_probs
        )
        tables = PROCESS.draw_tables(
            np.tile(np.bincount(observations), num_chains), weights.ravel(), rng
        ).reshape(num_chains, 2)
    sampled = Counter(map(tuple, tables))
    assert {
        counts: sampled[counts] / num_chains for counts in posterior
    } == pytest.approx(dict(posterior), abs=0.008)


@pytest.mark.parametrize("weight", [1e-9, 0.5, 20, 300, 1e5])
def test_approximate_table_sampler_is_close_to_exact_for_large_counts(
    monkeypatch, weight
):
    args = np.full(4000, 400), np.full(4000, weight), np.random.default_rng(0)
    approximate = PROCESS.draw_tables(*args)
    monkeypatch.setattr(seating, "TABULATED", 400)
    exact = PROCESS.draw_tables(*args)
    assert approximate.mean() == pytest.approx(exact.mean(), abs=1.5)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.3)
