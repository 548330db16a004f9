"""Word and shingle hashes of many texts at once, straight from Arrow's UTF-8 buffers.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, with
A-Z lower-cased. Every word gets a 64-bit polynomial hash; shingles hash the
words they hold in order. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SEPARATORS = (0x20, *range(0x09, 0x0E))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(_SEPARATORS)] = False
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... (``n`` terms)."""
    values = np.full(n, base, dtype=U64)
    values[0] = 1
    return np.cumprod(values, dtype=U64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def text_chunks(column: pa.Array, chunk_bytes: int = 1 << 17) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about ``chunk_bytes`` of UTF-8.

    Yields (first row, row after the last, bytes, byte bounds of the rows); a
    null reads as empty text, and a single longer text is a run of its own.
    What is computed for a run can take over a hundred times its size, so runs
    are short.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield first, last, raw[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them."""
    if not len(data):
        return np.zeros(0, U64), np.zeros(len(bounds), np.int64)
    inside = np.concatenate(([False], _IS_WORD[data], [False]))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    running = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(_BYTE[data] * _powers(_BASE, len(data)), out=running[1:])
    hashes = (running[ends] - running[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def _in_order(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words that begins at an index in ``first``."""
    value = np.full(len(first), length, dtype=U64)
    for j in range(length):
        value = value * U64(0xC2B2AE3D27D4EB4F) + words[first + j]
    return mix(value)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted, and their bounds.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(bounds)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    into = np.concatenate(([0], np.cumsum(number)))
    out = np.empty(into[-1], dtype=U64)
    long = np.repeat(counts >= size, number)
    first = np.arange(into[-1]) - np.repeat(into[:-1] - bounds[:-1], number)
    out[long] = _in_order(words, first[long], size)
    for few in range(1, size):
        rows = np.flatnonzero(counts == few)
        out[into[rows]] = _in_order(words, bounds[rows], few)
    for a, b in zip(into[:-1].tolist(), into[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[into[:-1][number > 0]] = True
    return out[new], np.concatenate(([0], np.cumsum(new)))[into]
