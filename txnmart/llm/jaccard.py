"""An exact Jaccard self-join on word shingles, using T-occurrence search to find links (pairs of similar documents).

Spark groups candidate documents into tiles of bounded size, and DivideSkip searches each tile:

1. Documents with identical shingle sets are collapsed into an equivalence class with one representative.
2. A set is pruned if too many of its smallest shingles are unique to it. This prefix filter eliminates most of a
   corpus at the cost of shuffling about a third of its shingles.
3. The remaining sets sort their shingles by ascending document frequency. Two linked sets must share a shingle in
   their first fifth, so a set is assigned to the block of each such shingle. Shingles with the same minimum ``doc_id``
   share a block.
4. Large blocks are split into slices, and each tile is a pair of slices.

No step loses a link. A tile returns link counts and a spanning forest, never the pairs themselves. Shingles are
compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from txnmart.llm.arrays import (
    lengths_to_offsets,
    positions_within_sequences,
    concat_ranges,
    find_runs,
    mix_hash64,
    to_list_array,
)
from txnmart.llm.batches import (
    merge_partial_sums,
    bucket_partial_sums,
    map_groups,
    iter_text_chunks,
)
from txnmart.llm.frames import deduplicate_documents, materialize_and_free_shuffles
from txnmart.llm.shingles import SimilarityConfig
from txnmart.llm.tiles import (
    BOTH_ROLES,
    ROLE_LEADER,
    ROLE_CANDIDATE,
    search_tiles,
    with_slices,
)
from txnmart.operators.graph import connected_components
from txnmart.operators.joins import Lookup, lookup_join, apply_lookups
from txnmart.session import get_shuffle_partitions

# Number of shingles per slice. Bounds the memory used by a tile and does not affect results.
SHINGLES_PER_SLICE = 400_000
# Number of shingles each task sorts to find those that occur only once.
SHINGLES_PER_BUCKET = 1_500_000
# Size of the hash filter that avoids shuffling the text of pruned documents. Bounds the size of its broadcast.
_FILTER_SLOTS = 1 << 20


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``n_links`` (its linked document count).

    ``component_id`` is the smallest id in the connected component. A-Z is lower-cased. A text with too few words forms
    a single shingle; a null text or one with no words has no shingles and no links. Duplicate ids keep their maximum
    text, and rows with a null id are dropped.

    Counting links requires comparing all distinct near-duplicates of a text pairwise, across many tiles. If only the
    components are needed, use ``near_duplicate_components`` to avoid that cost.
    """
    members, shingle_sets, blocks = _prepare_join_inputs(docs, similarity)
    matches = search_tiles(
        shingle_sets, with_slices(blocks, slice_shingles), similarity
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    return apply_lookups(
        members,
        [
            Lookup(_compute_components(matches), ("node",)),
            Lookup(link_counts, ("node",)),
        ],
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "node").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return the same ``doc_id`` and ``component_id`` as ``jaccard_join``, at linear cost for large duplicate clusters.

    In a large block, all sets are first compared against one slice. Sets that end up in the block's largest component
    need not be compared with each other, so the second pass only searches for links of the remaining sets.
    """
    members, shingle_sets, blocks = _prepare_join_inputs(docs, similarity)

    def search_blocks(block_rows: DataFrame, keep_roles: Column) -> DataFrame:
        roles = col("roles").bitwiseAND(
            when(keep_roles, BOTH_ROLES).otherwise(ROLE_LEADER)
        )
        masked_blocks = materialize_and_free_shuffles(
            block_rows.withColumn("roles", roles).select(*blocks.columns)
        )
        return search_tiles(
            shingle_sets, with_slices(masked_blocks, slice_shingles), similarity
        )

    sliced_blocks = materialize_and_free_shuffles(with_slices(blocks, slice_shingles))
    components = _compute_components(
        search_blocks(sliced_blocks, keep_roles=col("slice") == BOTH_ROLES)
    )
    if not (large_blocks := sliced_blocks.filter(~col("whole"))).isEmpty():
        labeled_blocks = lookup_join(
            large_blocks, components.toDF("doc_id", "component"), ["doc_id"]
        )
        component_sizes = (
            labeled_blocks.dropna(subset="component")
            .groupBy("block", "component")
            .count()
        )
        largest_components = materialize_and_free_shuffles(
            component_sizes.groupBy("block").agg(
                max_by("component", "count").alias("largest")
            )
        )
        in_largest = (col("component") == col("largest")).eqNullSafe(True)
        remaining_matches = search_blocks(
            lookup_join(labeled_blocks, largest_components, ["block"]),
            keep_roles=~in_largest,
        )
        components = _compute_components(
            remaining_matches.select("node", "other").union(components)
        )
    return lookup_join(members, components, ["node"]).select(
        "doc_id", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each ``jaccard_join`` component, preserving all columns."""
    representative_ids = (
        near_duplicate_components(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    ranked_docs = docs.select(
        col("doc_id").cast("long"), struct("*").alias("row")
    ).withColumn("place", row_number)
    return (
        ranked_docs.filter(col("place") == 1)
        .join(materialize_and_free_shuffles(representative_ids), "doc_id", "left_semi")
        .select("row.*")
    )


def _prepare_join_inputs(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their equivalence classes, the candidate shingle sets, and those sets' blocks."""
    docs = deduplicate_documents(docs)
    members = _build_equivalence_classes(docs, similarity)
    shingle_sets = _build_shingle_sets(
        docs, _find_candidate_classes(docs, members, similarity), similarity
    )
    return members, shingle_sets, _assign_blocks(shingle_sets, similarity)


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize_and_free_shuffles(
        connected_components(edges.select("node", "other")).select("node", "component")
    )


def _build_equivalence_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's ``size``, ``tolerance``, class representative (``node``) and class size (``copies``)."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = similarity.shingle(chunk["text"])
            hash_arrays = shingles, mix_hash64(shingles.view(np.uint64)).view(np.int64)
            checksums = (
                np.diff(lengths_to_offsets(hashes)[lengths_to_offsets(sizes)])
                for hashes in hash_arrays
            )
            columns = [chunk["doc_id"], sizes, similarity.tolerance(sizes), *checksums]
            yield pa.record_batch(
                columns, ["doc_id", "size", "tolerance", "sum_a", "sum_b"]
            )

    fingerprints = materialize_and_free_shuffles(
        docs.mapInArrow(
            compute_fingerprints,
            "doc_id long, size long, tolerance long, sum_a long, sum_b long",
        )
    )
    duplicate_classes = materialize_and_free_shuffles(
        fingerprints.filter(col("size") > 0)
        .groupBy("sum_a", "sum_b")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    singleton_defaults = {
        "node": coalesce("node", "doc_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialize_and_free_shuffles(
        lookup_join(fingerprints, duplicate_classes, ["sum_a", "sum_b"])
        .withColumns(singleton_defaults)
        .drop("sum_a", "sum_b")
    )


def _find_candidate_classes(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, copies)`` for classes whose prefix overlaps other prefixes enough to allow a match."""
    num_prefix_shingles = similarity.prefix(members.agg(F.sum("size")).first()[0] or 0)
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        num_prefix_shingles // SHINGLES_PER_BUCKET + 1,
    )

    def bucket_prefix_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = similarity.shingle(chunk["text"])
            shingles = shingles[
                concat_ranges(lengths_to_offsets(sizes)[:-1], similarity.prefix(sizes))
            ]
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), similarity.prefix(sizes))
            # Two occurrences prove that a shingle is shared, so even the most frequent is sent at most twice per chunk.
            order = np.argsort(shingles)
            order = order[positions_within_sequences(find_runs(shingles[order])[1]) < 2]
            order = order[np.lexsort([order, shingles[order] % num_buckets])]
            starts, lengths = find_runs(bucket_ids := shingles[order] % num_buckets)
            columns = [
                bucket_ids[starts],
                to_list_array(shingles[order], lengths),
                to_list_array(doc_ids[order], lengths),
            ]
            yield pa.record_batch(columns, ["bucket", "shingles", "owners"])

    def count_unshared(bucket: int, rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        shingles, doc_ids = map(
            np.concatenate, zip(*((row["shingles"], row["owners"]) for row in rows))
        )
        order = np.argsort(shingles)
        starts, occurrences = find_runs(shingles[order])
        counts = np.unique(doc_ids[order[starts[occurrences == 1]]], return_counts=True)
        return bucket_partial_sums(
            [pa.record_batch(list(counts), ["doc_id", "unshared"])], num_buckets
        )

    bucketed_shingles = docs.mapInArrow(
        bucket_prefix_shingles, "bucket long, shingles array<long>, owners array<long>"
    )
    partial_counts = map_groups(
        bucketed_shingles,
        ["bucket"],
        count_unshared,
        "bundle long, doc_id array<long>, unshared array<long>",
    )
    unshared_counts = merge_partial_sums(partial_counts)
    classes = members.filter((col("doc_id") == col("node")) & (col("size") > 0)).join(
        unshared_counts, "doc_id", "left"
    )
    return materialize_and_free_shuffles(
        classes.filter(zeroifnull("unshared") <= col("tolerance")).select(
            "doc_id", "copies"
        )
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, copies, size, shingles)`` for the candidate documents."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = similarity.shingle(chunk["text"])
            columns = [
                chunk["doc_id"],
                chunk["copies"],
                sizes,
                to_list_array(shingles, sizes),
            ]
            yield pa.record_batch(columns, ["doc_id", "copies", "size", "shingles"])

    slot = pmod(xxhash64("doc_id"), _FILTER_SLOTS).alias("slot")
    prefiltered_docs = (
        docs.select("*", slot)
        .join(broadcast(candidates.select(slot).distinct()), "slot", "left_semi")
        .drop("slot")
    )
    schema = "doc_id long, copies long, size long, shingles array<long>"
    return materialize_and_free_shuffles(
        prefiltered_docs.join(candidates, "doc_id").mapInArrow(compute_shingles, schema)
    )


def _assign_blocks(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(block, doc_id, size, roles)`` so that any two linked sets share a block where the smaller is a leader.

    The smaller set must share a larger fraction of its shingles (8/9 at a threshold of 0.8), so documents that only
    mostly consist of the same boilerplate are not compared with each other.
    """
    cumulative_count = col("passed")
    scaled_min_overlap = similarity.min_pct * col("size")
    roles = when(
        (100 + similarity.min_pct) * cumulative_count >= 2 * scaled_min_overlap,
        BOTH_ROLES,
    ).otherwise(ROLE_CANDIDATE)
    postings = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "first")
    prefix_blocks = materialize_and_free_shuffles(
        lookup_join(
            postings,
            materialize_and_free_shuffles(shingle_stats.filter(col("holders") > 1)),
            ["shingle"],
            "inner",
        )
        .groupBy("doc_id", "holders", "first")
        .count()
        .withColumn("passed", F.sum("count").over(frequency_window))
        .join(shingle_sets.select("doc_id", "size"), "doc_id")
        .filter(100 * cumulative_count >= scaled_min_overlap)
        .select("doc_id", "size", "first", roles.alias("roles"))
        .distinct()
    )
    # Each edit shared by a few near-duplicates would form its own block. One pointer jump on ``first`` merges them.
    parent_blocks = (
        prefix_blocks.groupBy("doc_id").agg(F.min("first")).toDF("first", "block")
    )
    merged_blocks = lookup_join(prefix_blocks, parent_blocks, ["first"]).groupBy(
        coalesce("block", "first").alias("block"), "doc_id", "size"
    )
    return materialize_and_free_shuffles(
        merged_blocks.agg(bit_or("roles").alias("roles"))
    )
