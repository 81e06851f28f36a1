"""Splitting and hashing the words or lines of a text column with numpy.

Python tasks that look at every word of a corpus call these functions on Arrow
columns; nothing loops over single words.  Hashes are 64-bit rolling
polynomials over the UTF-8 bytes, finished with an avalanche step, so equal
words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
NEW_LINE = b"\x0a"
#: Text handled at once; temporary arrays take about 30 bytes for each byte of it.
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 18
_RADIX = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces(NamedTuple):
    """Words or lines of several texts: those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _BLOCK + 256), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[base] = table
    return table[:size]


_INVERSE = pow(_RADIX, -1, 1 << 64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from prefix sums of the powered values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_RADIX, len(values)), out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return _LOWER[data] if lower else data, offsets - offsets[0]


def split(column: pa.Array, breaks: bytes = WHITE_SPACE, lower: bool = False) -> Pieces:
    """Maximal runs without a break byte, with their byte ranges and hashes.

    ``lower`` folds the letters A-Z only.
    """
    return rehash(split_unhashed(column, breaks, lower))


def split_unhashed(column: pa.Array, breaks: bytes = WHITE_SPACE, lower: bool = False) -> Pieces:
    """As ``split``, for callers that change the byte ranges and call ``rehash`` after it."""
    data, offsets = text_bytes(column, lower)
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~is_break[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Pieces(data, np.searchsorted(starts, offsets), starts, ends, np.zeros(0, np.uint64))


def rehash(pieces: Pieces) -> Pieces:
    """The pieces with hashes of their present byte ranges."""
    data, _, starts, ends, _ = pieces
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK, "right")))
        base = starts[first]
        hashes[first:last] = range_hashes(_BYTE_VALUES[data[base : ends[last - 1]]], starts[first:last] - base, ends[first:last] - base)
        first = last
    return pieces._replace(hashes=hashes)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive values, also across texts."""
    count = max(0, len(hashes) - width + 1)
    out = np.empty(count, np.uint64)
    for first in range(0, count, _BLOCK):
        last = min(count, first + _BLOCK)
        at = np.arange(last - first)
        out[first:last] = range_hashes(hashes[first : last + width - 1], at, at + width)
    return out


def window_owner(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text index of the windows that lie within one text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[owner] + bounds[:-1][owner], owner


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def signed(hashes: np.ndarray) -> np.ndarray:
    """The hashes as Spark's bigint."""
    return hashes.view(np.int64)
