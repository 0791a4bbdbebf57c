"""Vectorised word handling for Arrow batches of text.

Texts reach Python as UTF-8 bytes in Arrow buffers. The functions here find words
and hash them for a whole slice of documents at once, so no Python code runs per
word. A slice holds whole documents and about ``SLICE_BYTES`` of text, which bounds
a task's memory however many rows an Arrow batch has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# Running sums tell spans apart up to this many codes; regular longer ones, such as Thue-Morse words, could collide.
SUMMED = 128
U64 = np.uint64

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _rng.integers(1, 2**64 - 1, 256, dtype=U64, endpoint=True)
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(int(_BASE), -1, 2**64))
_powers = [np.ones(1, U64), np.ones(1, U64)]

# Space and the control characters \t \n \v \f \r separate words.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, a null as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a binary column into (first row, bytes, offsets of its rows in them)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    n = len(column)
    ends = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        stop = min(stop, n)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE):
    """Start and end byte of every word, and the first word of each document (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, U64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes; ``span_hash`` reads any span's hash from them."""
    power, _ = _power_tables(len(codes))
    sums = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * power[:len(codes)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end): equal for equal content wherever the span lies.

    Made for spans of a few hundred codes at most; ``hash_words`` takes bytes of any length.
    """
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, which may be of any length."""
    h = span_hash(byte_sums(data), starts, ends)
    for k in np.flatnonzero(ends - starts > SUMMED).tolist():
        h[k] = xxhash.xxh3_64_intdigest(data[starts[k]:ends[k]])
    return h


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_CODES[data])


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different values in order."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
