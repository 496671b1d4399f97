"""Vectorised text work on Arrow string columns.

Functions here see a whole Arrow batch as one byte array with row offsets, so
words and their hashes are found with a few array operations per batch instead
of a Python step per word. All of them work on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SALT = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
EXACT = _SALT
FOLDED = _SALT[_LOWER]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Bytes of text that are worked on at once, unless a single text is longer.
CHUNK_BYTES = 2 << 20
#: Bytes that are hashed at once, unless a single span is longer; hashing takes some 50 bytes of memory for each.
HASH_BYTES = 256 << 10


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


@cache
def _usual_power_tables() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, HASH_BYTES), _powers(_BASE_INVERSE, HASH_BYTES)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the powers 0..n of the hash base and of its inverse modulo 2**64.

    Tables for longer spans than usual are not kept.
    """
    return _usual_power_tables() if n <= HASH_BYTES else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: (first row, bytes, row offsets).

    A run holds at most ``max_bytes`` unless a single text is longer. NULL
    texts become empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words each row has."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.diff(np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, table: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hash of every byte span; ``table`` gives each byte's value (FOLDED ignores the case of A-Z).

    Spans ascend and do not overlap. A hash does not depend on the span's place.
    """
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(stops, begin + HASH_BYTES, "right")), first + 1)
        part, opens, closes = data[begin : stops[last - 1]], starts[first:last] - begin, stops[first:last] - begin
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(table[part] * up[: len(part)], out=sums[1:])
        hashes[first:last] = (sums[closes] - sums[opens]) * down[opens]
        first = last
    return mix(hashes)
