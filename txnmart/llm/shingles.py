"""Hashed word shingling, and the overlap and prefix-filter bounds implied by a Jaccard similarity threshold."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from txnmart.llm.arrays import lengths_to_offsets, concat_ranges, find_runs, mix_hash64
from txnmart.llm.words import HASH_MULTIPLIER, hash_words


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``min_pct`` %."""

    words: int = 5
    min_pct: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.min_pct <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be above 0 and at most 100"
            )

    def shingle(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes concatenated into one array, and the count per text."""
        hashes, lengths = hash_words(texts)
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        offsets = lengths_to_offsets(lengths + self.words)
        padded = np.zeros(offsets[-1] + self.words, np.uint64)
        padded[concat_ranges(offsets[:-1], lengths)] = hashes
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.words):
            rolling_hashes = (
                rolling_hashes * HASH_MULTIPLIER
                + padded[shift : shift + len(rolling_hashes)]
            )

        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        shingles = mix_hash64(rolling_hashes[concat_ranges(offsets[:-1], counts)]).view(
            np.int64
        )
        for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            doc_shingles.sort()
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        distinct_idx, _ = find_runs(doc_indices, shingles)
        return shingles[distinct_idx], np.bincount(
            doc_indices[distinct_idx], minlength=len(counts)
        )

    def overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum number of shingles a set shares with any match, which is also the match's minimum size."""
        return (size * self.min_pct + 99) // 100

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix-filter length. That many smallest shingles hold at least a fifth of the minimum overlap."""
        return size - self.overlap(size) + (self.overlap(size) + 4) // 5

    def tolerance(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of shingles in a set's prefix that can be missing from a matching set's prefix."""
        return self.prefix(size) - (self.overlap(self.overlap(size)) + 4) // 5
