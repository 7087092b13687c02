"""Word hashes of whole Arrow text columns, computed with NumPy on the raw UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
No Python object is made per word, so a task handles tens of megabytes a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPAN = 1 << 18  # bytes hashed at a time; a longer word is hashed alone
U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones, to bound the memory of what is computed from their texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (splitmix64 finaliser)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each row's first word (one more entry than rows).

    ``letters`` tells for each of the 256 byte values whether it belongs to words.
    """
    inside = letters[raw] if letters is not None else (raw != 32) & ((raw < 9) | (raw > 13))
    borders = offsets[:-1][np.diff(offsets) > 0]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[borders] = False
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[borders[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table over the 256 byte values that is true from the first to the last value of each span."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several slices, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _MULTIPLIER, U64), np.full(n, _INVERSE, U64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64) * U64(_MULTIPLIER))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; A-Z count as a-z if ``fold_case``."""
    out, values, at = np.empty(len(starts), U64), _byte_values(fold_case), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SPAN, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _powers(1 << max(SPAN, high - low).bit_length())
        sums = np.zeros(high - low + 1, U64)
        np.cumsum(values[raw[low:high]] * up[:high - low], out=sums[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[last] - sums[first]) * down[first] + (last - first).astype(U64)
        at = to
    return mix(out)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, also of runs that reach into the next row."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, size, U64)
    for j in range(size):
        out = out * U64(_MULTIPLIER) + words[j:j + count]
    return mix(out)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's ``size``-word shingles, row by row, and each row's first index.

    A row with fewer words gives its whole sequence as one shingle, a row without words none.
    """
    n = np.diff(rows)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    row = np.repeat(np.arange(len(n)), counts)
    first = np.arange(bounds[-1]) - bounds[row] + rows[row]
    length = np.minimum(n, size)[row]
    out = length.astype(U64)
    padded = np.concatenate((words, np.zeros(size, U64)))
    for j in range(size):
        out = out * U64(_MULTIPLIER) + np.where(j < length, padded[first + j], U64(0))
    return mix(out), bounds
