"""Vectorised word splitting and hashing over the byte buffers of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# One fixed random 64-bit value per byte; the lower-casing table gives A-Z the value of a-z.
BYTE_VALUES = np.random.default_rng(20240331).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]

# Bytes that make words. UTF-8 bytes from 0x80 up always belong to a non-ASCII character.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``n``; kept per worker."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n).bit_length())
        have = np.full(size, base, U64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


class Prefixes:
    """Prefix sums of a byte buffer from which any substring's hash follows in O(1)."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values[data] * powers(_BASE, len(data) + 1)[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(_INVERSE, len(self.sums))[starts])


@dataclass
class Chunk:
    """Rows ``first`` to ``last`` of a batch; row i's bytes are data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(column: pa.Array | pa.ChunkedArray, most_bytes: int = 4 << 20) -> Iterator[Chunk]:
    """Cut a text column into runs of rows of about ``most_bytes``, NULL read as empty.

    Working memory follows the chunk, not the batch; a longer text is a chunk of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        last = min(last, n)
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_bounds(chunk: Chunk, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``kind`` bytes, and each row's first word.

    Runs never cross rows; row i has the words ``rows[i]`` to ``rows[i + 1]``.
    """
    inside = kind[chunk.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    opens[edges] = inside[edges]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, chunk.offsets)


def words(chunk: Chunk, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_bounds``, with the hash of each word, A-Z read as a-z."""
    starts, ends, rows = word_bounds(chunk, kind)
    return starts, ends, rows, Prefixes(chunk.data, LOWER_VALUES).hashes(starts, ends)
