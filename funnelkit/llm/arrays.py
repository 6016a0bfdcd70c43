"""Numpy views of Arrow text columns, shared by the operators that work on bytes.

Texts are read as UTF-8 bytes straight from Arrow's buffers. Work is done on blocks
of about a megabyte, so memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
#: A random odd-spread 64-bit value for each byte, for rolling hashes.
BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
#: The same with A-Z mapped to a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Bytes between words: space and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 2**64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any substrings of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def each(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes one after another, and the n + 1 borders. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    if not len(column) or buffer is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, cut so that a block's texts have at most `limit` bytes or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            done = size[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(size, done + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words(data: np.ndarray, borders: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run of bytes that are not in `gaps`, by default white space) and its row."""
    space = gaps[data]
    edge = np.ones(len(data), bool)
    edge[1:] = space[:-1]
    edge[borders[:-1][borders[:-1] < len(data)]] = True
    start = np.flatnonzero(edge & ~space)
    last = np.ones(len(data), bool)
    last[:-1] = space[1:]
    inner = borders[1:][borders[1:] > 0] - 1
    last[inner] = True
    end = np.flatnonzero(last & ~space) + 1
    return start, end, np.searchsorted(borders, start, "right") - 1


def pair_ranks(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of pairs of numbers below 2**21, and their order, by one sort of packed integers.

    Takes fewer than 2**21 pairs; equal pairs get equal ranks.
    """
    packed = np.sort((first.astype(np.uint64) << np.uint64(43)) | (second.astype(np.uint64) << np.uint64(22))
                     | np.arange(len(first), dtype=np.uint64))
    order = (packed & np.uint64((1 << 22) - 1)).astype(np.int64)
    value = packed >> np.uint64(22)
    ranks = np.empty(len(first), np.int64)
    ranks[order] = np.cumsum(np.append(False, value[1:] != value[:-1])[:len(first)])
    return ranks, order
