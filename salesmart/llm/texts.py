"""Vectorised work on UTF-8 texts: words, shingles and rolling hashes of whole batches.

A batch of texts is one byte buffer with offsets, as Arrow stores it, so every
step is a few numpy passes over the bytes and no Python loop over words.
Hashes are polynomials modulo 2**64, finished with a bit mixer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space separates, and of words of letters and digits.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def frugal(work: Callable) -> Callable:
    """Give the memory that a call has freed back to the system, so that Python workers stay small between calls."""

    @wraps(work)
    def run(*args):
        try:
            return work(*args)
        finally:
            pa.default_memory_pool().release_unused()
            system = ctypes.CDLL(None)
            if hasattr(system, "malloc_trim"):  # only the GNU library keeps freed memory for long
                system.malloc_trim(0)

    return run


def buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n + 1 offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for i in range(bits):
        out[1 << i : 2 << i] = out[: 1 << i] * np.uint64(pow(base, 1 << i, 1 << 64))
    return out


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2**64."""
    return _powers(int(base), max(16, int(n - 1).bit_length()))[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """H with H[i] = sum of (values[j] + 1) * BASE**j for j < i, from which any substring's hash follows."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end), equal for equal contents wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start])


def window_hashes(prefix: np.ndarray, length: int) -> np.ndarray:
    """The hash of every substring of this length, by start."""
    if len(prefix) <= length:
        return np.zeros(0, np.uint64)
    return mix((prefix[length:] - prefix[:-length]) * powers(INVERSE, len(prefix) - length))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in lower-cased data, and for n texts n + 1 offsets into the words."""
    held = np.zeros(len(data) + 1, bool)
    held[:-1] = inside[data]
    starts = held[:-1].copy()
    starts[1:] &= ~held[:-2]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = held[first]
    ends = held[:-1] & ~held[1:]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = held[last]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(column: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column's lower-cased texts, and the n + 1 offsets of its texts."""
    data, offsets = buffer(column)
    data = LOWER[data]
    start, end, texts = words(data, offsets, inside)
    return span_hashes(prefix_hashes(data), start, end), texts


def shingles(hashes: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `length` consecutive words of a text, and its text's number.

    A text of fewer words, but not none, has one: all its words.
    """
    counts = np.diff(offsets)
    own = np.where(counts >= length, counts - length + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), own)
    start = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own) + offsets[:-1][text]
    return span_hashes(prefix_hashes(hashes), start, np.minimum(start + length, offsets[1:][text])), text


def distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in rising order, and n + 1 offsets."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[keep], text[keep]
    return hashes, np.searchsorted(text, np.arange(n + 1))
