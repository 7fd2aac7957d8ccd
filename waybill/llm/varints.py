"""Varint encoding for lists of small non-negative integers, using seven data bits per byte.

Spark arrays use four or eight bytes per element, including in shuffle data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from waybill.llm.batches import lengths_to_offsets
from waybill.llm.words import encode_utf8


def pack(
    values: np.ndarray, list_offsets: np.ndarray, ascending: bool = False
) -> pa.Array:
    """Encode each list delimited by ``list_offsets`` as one binary value.

    If ``ascending`` is set, the lists are delta-encoded.
    """
    if ascending:
        starts = list_offsets[:-1][np.diff(list_offsets) > 0]
        deltas = np.diff(values, prepend=0)
        deltas[starts] = values[starts]
        values = deltas
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 128
        remaining = np.flatnonzero(values > 127)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 127
    buffers = [None, pa.py_buffer(byte_offsets[list_offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(list_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(
    packed: pa.Array | pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into flattened values and list offsets."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data, byte_offsets = encode_utf8(packed)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    byte_lengths = np.diff(ends, prepend=-1)
    for step in range(1, byte_lengths.max(initial=0)):
        remaining = np.flatnonzero(byte_lengths > step)
        values[remaining] = values[remaining] << 7 | data[ends[remaining] - step] & 127
    list_offsets = np.searchsorted(ends, byte_offsets)
    if ascending:
        prefix_sums = lengths_to_offsets(values)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
        )
    return values, list_offsets
