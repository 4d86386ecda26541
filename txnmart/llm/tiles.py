"""Find similar pairs (links) within blocks of shingle sets, using tiles of bounded size.

Each member of a block has a *role* bitmask, and two members are compared only if their combined masks cover both roles.
Members with the same mask are hash-partitioned into slices. Each pair of slices that must be compared forms a tile.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from txnmart.llm.batches import map_groups
from txnmart.llm.divide_skip import InvertedIndex
from txnmart.llm.frames import materialize_and_free_shuffles
from txnmart.llm.shingles import SimilarityConfig
from txnmart.operators.joins import lookup_join

# The set can be the smaller side of a similar pair in this block.
ROLE_LEADER = 1
# The set's links still need to be found.
ROLE_CANDIDATE = 2
BOTH_ROLES = ROLE_LEADER | ROLE_CANDIDATE

# A slice ID modulo this value gives the slice's role mask.
_NUM_ROLE_MASKS = BOTH_ROLES + 1
# Per-set overhead, in shingles, added when sizing slices. This bounds the number of tiny sets in a slice.
_SET_OVERHEAD = 100


def with_slices(blocks: DataFrame, slice_shingles: int) -> DataFrame:
    """Add ``slice`` and ``slices`` (the block's slice count per role mask) to ``(block, doc_id, size, roles)`` rows.

    A block that fits in one slice is searched in full, regardless of roles. Blocks with no pairs to compare are dropped.
    """
    weight = col("size") + _SET_OVERHEAD
    roles = col("roles")
    fits_one_slice = F.sum(weight) <= slice_shingles

    def count_slices(role_mask: int) -> Column:
        required_slices = ceil(
            zeroifnull(F.sum(when(roles == role_mask, weight))) / slice_shingles
        )
        return when(fits_one_slice, int(role_mask == BOTH_ROLES)).otherwise(
            least(required_slices, count_if(roles == role_mask))
        )

    has_pairs = (count("*") > 1) & (bit_or(roles) == BOTH_ROLES)
    agg_exprs = fits_one_slice.alias("whole"), when(
        has_pairs, array(*map(count_slices, range(_NUM_ROLE_MASKS)))
    ).alias("slices")
    sliced_df = lookup_join(
        blocks,
        materialize_and_free_shuffles(blocks.groupBy("block").agg(*agg_exprs).dropna()),
        ["block"],
        "inner",
    )
    sliced_df = sliced_df.withColumn(
        "roles", when(col("whole"), BOTH_ROLES).otherwise(roles)
    )
    return sliced_df.withColumn(
        "slice",
        pmod(xxhash64("doc_id"), col("slices")[roles]) * _NUM_ROLE_MASKS + roles,
    )


def search_tiles(
    sets_df: DataFrame, sliced_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per tile, each linked ``node``, the smallest ID reachable from it (``other``) and its ``links`` count.

    ``sets_df`` must have ``doc_id``, ``copies``, ``size`` and ``shingles``. Link counts include duplicate copies, and
    each link is counted in exactly one tile.
    """
    routes_df = sliced_df.groupBy("doc_id").agg(
        collect_list(struct("block", "roles", "slice", "slices")).alias("routes")
    )
    earlier_routes = F.filter("routes", lambda route: route["block"] < col("block"))
    role_mask = col("kind")
    num_slices = col("count")
    tiles_df = (
        sets_df.join(routes_df, "doc_id")
        .select("*", inline("routes"))
        .select("*", posexplode("slices").alias("kind", "count"))
        .filter((role_mask.bitwiseOR(col("roles")) == BOTH_ROLES) & (num_slices > 0))
        .withColumn(
            "partner",
            explode(
                sequence(
                    role_mask,
                    role_mask + (num_slices - 1) * _NUM_ROLE_MASKS,
                    lit(_NUM_ROLE_MASKS),
                )
            ),
        )
        .withColumns(
            {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
        )
        .withColumns(
            {
                "earlier_blocks": earlier_routes["block"],
                "earlier_roles": earlier_routes["roles"],
            }
        )
        .drop("routes", "roles", "slices", "kind", "count", "partner")
    )
    search_fn = partial(_search_tile, similarity=similarity)
    return materialize_and_free_shuffles(
        map_groups(
            tiles_df,
            ["block", "low", "high"],
            search_fn,
            "node long, other long, links long",
            ["slice"],
        )
    )


def _search_tile(
    tile: tuple[int, int, int], rows: Iterator[dict], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Build an inverted index over the low slice and query it with each set in the high slice."""
    (_, low_slice, high_slice), rows = tile, list(rows)
    doc_ids, copies, sizes, slice_ids = np.array(
        [(row["doc_id"], row["copies"], row["size"], row["slice"]) for row in rows]
    ).T
    indexed_rows = rows[: np.count_nonzero(slice_ids == low_slice)]
    if not indexed_rows:
        return
    index = InvertedIndex([row["shingles"] for row in indexed_rows])
    earlier_members = _get_earlier_block_members(indexed_rows)

    roots = doc_ids.copy()
    link_counts = np.zeros_like(doc_ids)
    for query_idx in np.flatnonzero(slice_ids == high_slice):
        # Check each pair only once: with the later set as the query, and in the first block that compares the two.
        eligible = np.arange(len(indexed_rows)) < query_idx
        for block, query_roles in zip(
            rows[query_idx]["earlier_blocks"], rows[query_idx]["earlier_roles"]
        ):
            if block in earlier_members:
                row_indices, roles = earlier_members[block]
                eligible[row_indices[roles | query_roles == BOTH_ROLES]] = False
        if not eligible.any():
            continue
        candidates, overlaps = index.search(
            rows[query_idx]["shingles"],
            int(similarity.overlap(sizes[query_idx])),
            eligible,
        )
        matches = candidates[
            100 * overlaps
            >= similarity.min_pct * (sizes[query_idx] + sizes[candidates] - overlaps)
        ]
        link_counts[query_idx] += copies[matches].sum()
        link_counts[matches] += copies[query_idx]
        if len(roots_to_merge := np.unique(roots[np.append(matches, query_idx)])) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    if link_counts.any():
        yield pa.record_batch(
            [values[link_counts > 0] for values in (doc_ids, roots, link_counts)],
            ["node", "other", "links"],
        )


def _get_earlier_block_members(rows: list[dict]) -> dict[int, np.ndarray]:
    """Map each earlier block to the indices of the rows that also belong to it and their roles in that block."""
    members = defaultdict(list)
    for row_idx, row in enumerate(rows):
        for block, roles in zip(row["earlier_blocks"], row["earlier_roles"]):
            members[block].append((row_idx, roles))
    return {block: np.array(pairs).T for block, pairs in members.items()}
