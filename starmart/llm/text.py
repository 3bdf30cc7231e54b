"""Vectorised text helpers for tasks: UTF-8 buffers, word boundaries and hashes of any span.

Every hash is a polynomial modulo 2**64 read from prefix sums, so the hash of a span costs the
same whatever its length and equal spans have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; arrays of eight bytes per text byte follow from it.
CHUNK_BYTES = 2 << 20

#: Stands for a missing document id: such rows come after all others.
NO_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


#: Powers of the base and of its inverse, as many as have been needed so far.
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n + 1, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64, out=steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class SpanHash:
    """Hashes of spans of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray) -> None:
        power, self._inverse = _powers_for(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[: len(codes)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def every(self, length: int) -> np.ndarray:
        """Hash of the span of this length at each start; one entry for each that fits."""
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._inverse[:n] if n > 0 else np.zeros(0, np.uint64)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of document ids as integers; null becomes NO_ID."""
    return np.asarray(column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy())


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about this many bytes each; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


def word_table(separators: bytes) -> np.ndarray:
    """Which bytes belong to words, given those that separate them."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words made of lower-case ASCII letters, digits and characters beyond ASCII.
TERM_BYTES = word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each row the index of its first word.

    A word never crosses a row. The last array has one entry more than there are rows.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit code for each word."""
    return mix(SpanHash(byte_codes(data)).spans(start, end) + (end - start).astype(np.uint64))


def pack(values: np.ndarray, width: int) -> bytes:
    """The low bytes of integers, byte plane by byte plane, which compresses well."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view(np.uint64).reshape(-1)
