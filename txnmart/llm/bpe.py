"""Byte-level BPE encoding and decoding on padded NumPy matrices.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces of similar length form the
rows of one matrix. At each step, every row merges its leftmost lowest-rank pair and the matrix shrinks by one column,
until no row has a mergeable pair. No shuffle is needed, and a failed task can simply be retried.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from txnmart.llm.arrays import lengths_to_offsets, find_runs, to_list_array
from txnmart.llm.batches import chunk_bounds
from txnmart.llm.pieces import pretokenize

# Merging is quadratic in row width, so longer pieces are encoded as overlapping windows of this many bytes.
ROW_BYTES = 512

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Encodes text to token ids and decodes ids to bytes, using a rank table that must contain every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"The ranks lack {len(missing)} single bytes, such as {missing[0]:#04x}"
            )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._token_sizes = pc.binary_length(self._tokens).fill_null(0).to_numpy()

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``.tiktoken`` file. Only the driver needs the file, since the tables are serialized with the tasks."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null and empty texts produce no tokens."""

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.encode_texts(texts.slice(*bounds))
                    for bounds in chunk_bounds(texts)
                ]
            )

        return bpe_encode(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. The result is null if the list is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_lists(id_lists)

        return bpe_decode(ids)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = pretokenize(texts)
        pieces = pieces.dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(_PAD).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. A piece in the vocabulary maps to that token, even if merging would differ."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_PAD).to_numpy()
        sizes = pc.binary_length(pieces).to_numpy()
        known_indices = np.flatnonzero(vocab_ids != _PAD)
        short_indices = np.flatnonzero((vocab_ids == _PAD) & (sizes <= ROW_BYTES))
        long_indices = np.flatnonzero((vocab_ids == _PAD) & (sizes > ROW_BYTES))
        encoded = [
            to_list_array(vocab_ids[known_indices], np.ones_like(known_indices)),
            self._merge_pieces(pieces.take(short_indices)),
            pa.array(
                map(self._merge_long, pieces.take(long_indices).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([known_indices, short_indices, long_indices]))
        )

    def _merge_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Bucket the pieces by length, rounded up to a power of two, and merge each bucket as one matrix."""
        sizes = pc.binary_length(pieces).to_numpy()
        order = np.argsort(sizes)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for start, count in zip(*find_runs(np.ceil(np.log2(sizes[order])))):
            bucket = order[start : start + count]
            # Pad one column on each side so that every token has two neighbours.
            matrix = np.full((count, sizes[bucket[-1]] + 2), _PAD, np.int32)
            byte_mask = np.arange(matrix.shape[1] - 1) < sizes[bucket, None]
            matrix[:, 1:][byte_mask] = self._byte_ids[
                np.frombuffer(b"".join(pieces.take(bucket).to_pylist()), np.uint8)
            ]
            for rows, ids in self._merge_rows(matrix.copy()):
                matrix[rows] = _PAD
                matrix[rows, : ids.shape[1]] = ids
            encoded.append(
                to_list_array(matrix[matrix != _PAD], (matrix != _PAD).sum(axis=1))
            )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and final token ids of rows as they finish merging."""
        rows = np.arange(len(ids))
        ranks = self._rank_of(ids.ravel(), np.roll(ids, -1).ravel()).reshape(ids.shape)
        while True:
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), merge_pos]
            if (done := merged_ids == _NO_MERGE).any():
                yield rows[done], ids[done]
                if done.all():
                    return
                rows, ids, ranks, merge_pos, merged_ids = (
                    values[~done]
                    for values in (rows, ids, ranks, merge_pos, merged_ids)
                )
            active_rows = np.arange(len(rows))
            keep_mask = np.ones(ids.shape, bool)
            keep_mask[active_rows, merge_pos + 1] = False
            ids, ranks = ids[keep_mask].reshape(len(rows), -1), ranks[
                keep_mask
            ].reshape(len(rows), -1)
            ids[active_rows, merge_pos] = merged_ids
            ranks[active_rows, merge_pos - 1] = self._rank_of(
                ids[active_rows, merge_pos - 1], merged_ids
            )
            ranks[active_rows, merge_pos] = self._rank_of(
                merged_ids, ids[active_rows, merge_pos + 1]
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair in the hash table. A miss has index -1, which selects ``_NO_MERGE``."""
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_long(self, piece: bytes, width: int = ROW_BYTES) -> np.ndarray:
        """Encode half-overlapping windows and stitch adjacent ones where both have the same token at the same offset.

        The result is exact, because a token sequence is a text's encoding if every adjacent pair is the encoding of
        its own bytes. In a long repeated pattern a window can be misaligned; it is then re-encoded from a token
        boundary of the previous window. If they still share no token, the windows are widened, at worst to the whole
        piece.
        """

        def pack_with_offsets(start: int, window: pa.ListScalar) -> np.ndarray:
            ids = window.values.to_numpy()
            return (start + lengths_to_offsets(self._token_sizes[ids])[:-1]) << 32 | ids

        merge_window = cache(lambda window: self._merge_pieces(pa.array([window]))[0])
        starts = range(0, max(len(piece) - width // 2, 1), width // 2)
        windows = map(
            pack_with_offsets,
            starts,
            self._merge_pieces(
                pa.array(piece[start : start + width] for start in starts)
            ),
        )
        finalized, pending = [], next(windows)
        for start, current in zip(starts[1:], windows):
            if not np.isin(current, pending).any():
                aligned_start = (
                    pending[max(np.searchsorted(pending, start << 32) - 1, 0)] >> 32
                )
                current = pack_with_offsets(
                    aligned_start, merge_window(piece[aligned_start : start + width])
                )
            if not len(shared := np.intersect1d(pending, current, assume_unique=True)):
                return self._merge_long(piece, width * 3)
            finalized.append(pending[pending < shared[0]])
            pending = current[current >= shared[0]]
        return np.concatenate([*finalized, pending]).astype(np.int32)
