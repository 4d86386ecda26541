"""Serialize arrays of small integers to compact bytes, to avoid shuffling a wide row per token."""

from collections.abc import Iterator

import numpy as np
import zstandard


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress equal-length arrays of non-negative integers. They are unpacked as signed 64-bit integers.

    Values are encoded as base-128 varints. Bytes at the same position are similar, so each byte plane is compressed as
    a separate block.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    byte_planes = (plane for values in arrays for plane in _places(values))
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join(
        [
            np.array([len(arrays), len(arrays[0])], "<u4").tobytes(),
            *blocks,
            compressor.flush(),
        ]
    )


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    num_arrays, length = np.frombuffer(packed, "<u4", 2).tolist()
    buffer = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(memoryview(packed)[8:]),
        np.uint8,
    )
    arrays = []
    for _ in range(num_arrays):
        values, buffer = _decode_varints(buffer, length)
        arrays.append(values)
    return arrays


def _places(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield varint byte planes, least significant first. The top bit marks values that continue in the next plane."""
    while len(values):
        has_more = values > 0x7F
        yield values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) * np.uint8(0x80)
        values = values[np.flatnonzero(has_more)] >> 7


def _decode_varints(buffer: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``length`` values from their byte planes and return them with the rest of the buffer."""
    low_bytes = buffer[:length]
    buffer = buffer[length:]
    values = (low_bytes & 0x7F).astype(np.int64)
    if len(continued_idx := np.flatnonzero(low_bytes > 0x7F)):
        high_bits, buffer = _decode_varints(buffer, len(continued_idx))
        values[continued_idx] |= high_bits << 7
    return values, buffer
