"""Word tokenization and hashing. A word is a maximal run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, size

from txnmart.llm.arrays import (
    lengths_to_offsets,
    positions_within_sequences,
    mix_hash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fibonacci hashing constant: 2 ** 64 divided by the golden ratio, an odd number with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_LANE_BYTES + 1)], np.uint64
)


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of the ASCII-lowercased words in all texts, and the word count per text."""
    lowercased = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *lowercased, b" " * _LANE_BYTES]), np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    word_starts = boundaries[::2]
    word_lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte lanes, and hash each lane together with its distance from the end of the word.
    lane_counts = (word_lengths + _LANE_BYTES - 1) // _LANE_BYTES
    lane_offsets = positions_within_sequences(lane_counts) * _LANE_BYTES
    remaining_bytes = np.repeat(word_lengths, lane_counts) - lane_offsets
    sliding_view = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=1)
    lane_values = (
        sliding_view[np.repeat(word_starts, lane_counts) + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
    )
    lane_hashes = mix_hash64(
        mix_hash64(lane_values) + remaining_bytes.astype(np.uint64) * HASH_MULTIPLIER
    )

    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in lowercased]))
    return np.add.reduceat(lane_hashes, lengths_to_offsets(lane_counts)[:-1]), np.diff(
        np.searchsorted(word_starts, text_starts)
    )
