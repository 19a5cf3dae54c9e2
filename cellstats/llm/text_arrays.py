"""Words and shingles of Arrow text columns as numpy arrays, without a Python object per word.

Every hash is read off a running sum over the text's bytes: with
``S[i] = sum(value(byte j) * P**j, j < i)`` the hash of bytes a..b is
``(S[b] - S[a]) * P**-a`` modulo 2**64, so one pass over the bytes serves all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19  # text handled at once; a longer document is a block of its own

_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = _VALUES.copy()
_LOWER[65:91] = _LOWER[97:123]  # A-Z hash as a-z


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_P, BLOCK_BYTES), _powers(_P_INVERSE, BLOCK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; A-Z count as a-z if ``lower``."""
    up, down = (_UP, _DOWN) if len(data) <= BLOCK_BYTES else (_powers(_P, len(data)), _powers(_P_INVERSE, len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _VALUES)[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and each text's first word number."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[first] = False  # a word never runs on into the next text
    starts = np.flatnonzero(inside & ~before[:-1])
    after[:-1] = inside[1:]
    after[-1:] = False
    after[first[first > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(word: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and each text's first; a shorter text is one run of all its words."""
    count = np.diff(bounds)
    total = len(word)
    run = np.zeros(max(0, total - n + 1), np.uint64)
    for k in range(n):
        run += word[k:total - n + 1 + k] * np.uint64(2 * k + 3) if len(run) else run
        run = run * np.uint64(0xD6E8FEB86659FD93) if len(run) else run
    number = np.where(count >= n, count - n + 1, (count > 0).astype(np.int64))
    firsts = np.concatenate([[0], np.cumsum(number)])
    out = np.empty(firsts[-1], np.uint64)
    long = np.flatnonzero(count >= n)
    at = np.repeat(bounds[:-1][long] - firsts[:-1][long], number[long]) + _ranges(firsts[:-1][long], number[long])
    out[_ranges(firsts[:-1][long], number[long])] = run[at] if len(at) else 0
    for i in np.flatnonzero((count > 0) & (count < n)):
        h = np.uint64(count[i])
        with np.errstate(over="ignore"):
            for w in word[bounds[i]:bounds[i + 1]]:
                h = (h + w) * np.uint64(0xD6E8FEB86659FD93)
        out[firsts[i]] = h
    return mix(out), firsts


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start..start+length-1 of every range, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


ranges = _ranges
