"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of ``SPLIT_PATTERN``. Whether a piece starts at a character depends only on a few adjacent
characters, so all boundaries are found with vectorized array operations, which is many times faster than regex matching.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnmart.llm.arrays import lengths_to_offsets

# The split pattern used with the public 50,000-token rank files, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all texts' UTF-8 pieces and each text's offsets into it. Null texts have no pieces."""
    strings = texts.fill_null("").to_pylist()
    joined = "".join(strings)
    text_offsets = lengths_to_offsets(list(map(len, strings)))
    boundaries = np.flatnonzero(
        _find_piece_boundaries(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
        )
    )

    data = joined.encode()
    character_offsets = np.flatnonzero(
        np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
    )
    buffers = [None, pa.py_buffer(character_offsets[boundaries]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_offsets)


def _find_piece_boundaries(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of piece boundaries, with one entry before each code point and one for the end of the input."""
    char_classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. If it is a plain space, attach it to the word.
    last_space = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_boundary[last_space] = True
    is_boundary[last_space + 1] = code_points[last_space] != ord(" ")

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as letter, number, whitespace or other, using Arrow's Unicode tables."""
    lookup = np.zeros(sys.maxunicode + 1, np.uint8)
    lookup[code_points] = 1
    unique_code_points = np.flatnonzero(lookup)
    characters = pa.array(map(chr, unique_code_points), pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]"),
    }
    lookup[unique_code_points] = np.select(
        [np.asarray(mask) for mask in class_masks.values()], list(class_masks), _OTHER
    )
    return lookup[code_points]
