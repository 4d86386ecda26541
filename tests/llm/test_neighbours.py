from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import read, with_conflicting_columns
from tests.support import make_df_from_columns, values
from txnmart.llm.jobs import embedding_neighbours
from txnmart.llm.neighbours import CollisionIndex, LshConfig, find_nearest_neighbours


def make_embeddings_df(spark, vectors, ids=None):
    vectors = pa.array(list(vectors), pa.list_(pa.float32()))
    return with_conflicting_columns(
        make_df_from_columns(
            spark,
            vec_id=pa.array(ids or range(len(vectors)), pa.int64()),
            embedding=vectors,
        )
    )


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k against brute-force search, after asserting that results are complete, correctly scored and sorted."""
    vectors = vectors.astype(np.float32).astype(float)
    hits = 0
    assert [result[:2] for result in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for query_id, rows in groupby(results, lambda result: result[0]):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        *_, neighbour_ids, actual_scores = map(list, zip(*rows))
        assert actual_scores == pytest.approx(scores[neighbour_ids], rel=1e-12)
        assert neighbour_ids == sorted(
            neighbour_ids, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += len(set(neighbour_ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, sample_exports):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(
                read(sample_exports, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert (
        compute_recall(
            values(embedding_neighbours(spark, sample_exports)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )


def test_recall_across_shards_with_skewed_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"),
        embeddings_df,
        10,
        LshConfig(shard_rows=700, block_queries=25),
    )
    assert (
        compute_recall(values(neighbours_df), vectors, range(0, 3000, 50), 10) >= 0.95
    )


def test_search_scores_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((100, 32)), 40, axis=0
    ) + 0.3 * rng.standard_normal((4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = CollisionIndex(vectors, LshConfig()).search(
        vectors[::80], np.zeros((50, 4000), bool), 10
    )
    true_neighbours = np.argsort(-vectors[::80] @ vectors.T, axis=1)[:, :10]
    assert (
        np.isfinite(np.take_along_axis(scores, true_neighbours, axis=1)).mean() >= 0.95
    )
    assert np.isfinite(scores).mean() < 0.03


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [1, -np.inf],
    ]
    df = make_embeddings_df(
        spark,
        [[1, 0], [-2, 5], [-2, 7], [-2, 7], [9, 9], [1, 1, 1], *invalid_vectors],
        [0, 1, 2, 2, None, *range(3, 11)],
    )
    expected = [
        (0, 1, 1, -2.0),
        (0, 2, 2, -2.0),
        (1, 1, 2, 39.0),
        (1, 2, 0, -2.0),
        (2, 1, 1, 39.0),
        (2, 2, 0, -2.0),
    ]
    assert values(find_nearest_neighbours(df, df, 20)) == expected
    assert (
        values(find_nearest_neighbours(df, df.limit(0), 20))
        == values(find_nearest_neighbours(df.limit(0), df, 20))
        == []
    )
