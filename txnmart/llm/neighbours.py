"""Approximate nearest neighbour search by collision counting in query-centred windows.

Implements query-aware locality-sensitive hashing (Huang et al., VLDB 2015). Each random projection of the vectors is
stored as a sorted array. A vector collides with a query if it falls in a window around the query's projection, and
vectors that reach the collision threshold are scored exactly. Virtual rehashing widens the windows, without rebuilding
the index, until they cover the distance to the k-th neighbour. One extra coordinate reduces maximum inner product
search to a minimum distance search.

Rows are hash-partitioned into shards by id, so large numbers of identical vectors do not cause skew. Every query block
is searched against every shard, and Spark keeps the top k results per query.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil, comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from txnmart.llm.arrays import positions_within_sequences, find_runs
from txnmart.llm.frames import deduplicate_by_key
from txnmart.operators.ordered import top_n_per_group

# Queries per search batch, chosen so that their collision counts fit in the CPU cache.
_QUERY_BATCH_SIZE = 64
_RESULT_COLUMN_TYPES = {
    "query_id": pa.int64(),
    "vec_id": pa.int64(),
    "score": pa.float64(),
}


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH index and search.

    A window extends ``half_width`` times the search radius on each side, and the radius grows by a factor of up to
    ``growth`` per iteration. A true neighbour is missed with probability at most ``miss_rate``. ``shard_rows`` and
    ``block_queries`` bound the memory used per task.
    """

    projections: int = 128
    half_width: float = 1.25
    first_radius: float = 0.5
    growth: float = 2.0
    miss_rate: float = 0.05
    seed: int = 0
    shard_rows: int = 8192
    block_queries: int = 32_768

    @property
    def threshold(self) -> int:
        """The highest collision threshold that misses a vector within the radius with probability <= ``miss_rate``."""
        p = erf(self.half_width / sqrt(2))
        n = self.projections
        binomial_pmf = (
            comb(n, hits) * p**hits * (1 - p) ** (n - hits) for hits in range(n)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


class CollisionIndex:
    """LSH index holding the sorted random projections of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, config: LshConfig):
        self._vectors = vectors
        self._hashing = config
        self._threshold = config.threshold
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._lines = np.random.default_rng(config.seed).standard_normal(
            (config.projections, unit_vectors.shape[1])
        )
        projected = self._lines @ unit_vectors.T
        self._sorted = np.sort(projected, axis=1)
        self._places = np.argsort(np.argsort(projected, axis=1), axis=1).astype(
            np.min_scalar_type(len(vectors))
        )

    def search(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
        """Return a matrix of exact inner products for candidates, with ``-inf`` for all other or ``excluded`` pairs."""
        norms = np.linalg.norm(queries, axis=1)
        centres = self._lines[:, :-1] @ (queries.T / norms)
        scores = np.full(excluded.shape, -np.inf)
        unscored = ~excluded
        active = np.arange(len(queries))
        radius = np.full(len(queries), self._hashing.first_radius)
        while len(active):
            is_candidate = (
                self._collisions(centres[:, active], radius * self._hashing.half_width)
                >= self._threshold
            )
            for query, candidates in zip(active, is_candidate):
                new_candidates = np.flatnonzero(candidates & unscored[query])
                # Unlike a matrix product, this gives identical vectors exactly equal scores.
                scores[query, new_candidates] = (
                    self._vectors[new_candidates] * queries[query]
                ).sum(axis=1)
                unscored[query, new_candidates] = False
            cosine = _kth_largest_score(scores[active], k) / (
                self._scale * norms[active]
            )
            distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
            unfinished = (distance > radius) & unscored[active].any(axis=1)
            active = active[unfinished]
            radius = np.minimum(radius * self._hashing.growth, distance)[unfinished]
        return scores

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count, for each query and vector, how many of the query's windows contain the vector."""
        counts = np.zeros(
            (len(half_widths), len(self._vectors)), np.min_scalar_type(len(centres))
        )
        for values, ranks, centre in zip(self._sorted, self._places, centres):
            start = np.searchsorted(values, centre - half_widths, "left").astype(
                ranks.dtype
            )[:, None]
            end = np.searchsorted(values, centre + half_widths, "right").astype(
                ranks.dtype
            )[:, None]
            # Ranks are unsigned, so those before the window wrap around to large values.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return up to ``k`` corpus rows with the largest inner product per query, as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. Scores are exact in double precision; ties go to the smaller id.
    A query never matches its own id or a vector of a different dimension. Rows with a null id are dropped, as are
    vectors that are null, all zero or contain a null or non-finite value. Duplicate ids keep their greatest vector.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    num_blocks = ceil(queries.count() / config.block_queries)
    num_shards = ceil(corpus.count() / config.shard_rows)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if len(query_block) and len(shard):
            (query_ids, query_vectors), (ids, vectors) = _to_ids_and_matrix(
                query_block
            ), _to_ids_and_matrix(shard)
            index = CollisionIndex(vectors, config)
            for batch in np.array_split(
                np.arange(len(query_block)), ceil(len(query_block) / _QUERY_BATCH_SIZE)
            ):
                scores = index.search(
                    query_vectors[batch], query_ids[batch, None] == ids, k
                )
                query_idx, vector_idx = _top_k_indices(scores, k)
                results.append(
                    pa.record_batch(
                        [
                            query_ids[batch][query_idx],
                            ids[vector_idx],
                            scores[query_idx, vector_idx],
                        ],
                        list(_RESULT_COLUMN_TYPES),
                    )
                )
        return pa.Table.from_batches(results, pa.schema(_RESULT_COLUMN_TYPES))

    group_keys = ["block", "shard", "dimensions"]
    grouped_queries = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*group_keys)
    grouped_corpus = _partition_and_replicate(
        corpus, "shard", num_shards, "block", num_blocks
    ).groupBy(*group_keys)
    candidates = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(
        candidates, [desc("score"), "vec_id"], k, within=["query_id"]
    )
    return top_k.select("query_id", col("row_no").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    # Spark orders NaN above infinity, so checking the min and max catches every non-finite value.
    min_value = array_min("vector")
    max_value = array_max("vector")
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & (size(array_compact("vector")) == size("vector"))
    )
    return deduplicate_by_key(
        df.filter(is_finite & ((min_value != 0) | (max_value != 0))), "id", "vector"
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition the rows by id, and replicate each row once per partition of the other side."""
    key_cols = {
        partition_col: pmod(xxhash64("id"), max(num_partitions, 1)).cast("int"),
        "dimensions": size("vector"),
    }
    return df.withColumns(key_cols).withColumn(
        replica_col, explode(sequence(lit(0), lit(max(num_replicas, 1) - 1)))
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    return table["id"].to_numpy(), np.asarray(
        table["vector"].combine_chunks().flatten(), float
    ).reshape(len(table), -1)


def _kth_largest_score(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th largest score, or ``-inf`` if it has fewer than ``k``."""
    return (
        np.sort(scores, axis=1)[:, -k]
        if k <= scores.shape[1]
        else np.full(len(scores), -np.inf)
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, skipping ``-inf``. Earlier columns win ties."""
    row, column = np.nonzero(
        (scores >= _kth_largest_score(scores, k)[:, None]) & (scores > -np.inf)
    )
    order = np.lexsort([column, -scores[row, column], row])[
        positions_within_sequences(find_runs(row)[1]) < k
    ]
    return row[order], column[order]
