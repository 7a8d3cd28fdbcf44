"""Vectorised hashing of words, shingles and byte windows in Arrow string columns.

Texts are handled as UTF-8 bytes.  A byte string b0..bn has the sum
``S = T[b0] * P**0 + T[b1] * P**1 + ...`` modulo 2**64; the hash of any
substring follows from two such running sums, so all words of a batch are
hashed by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 17
SPACES = [9, 10, 11, 12, 13, 32]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


IS_SPACE = np.isin(np.arange(256), SPACES)
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
POWERS = _powers(BASE, PIECE)
INVERSE_POWERS = _powers(BASE_INVERSE, PIECE)
WORD_FACTORS = mixed(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text begins (one more entry than texts); null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, one text at least."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, side="right")) - 1)
        yield i, j
        i = j


def sums_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The running sum S before each of the ascending ``positions``; memory is bounded however long the data."""
    out = np.empty(len(positions), np.uint64)
    before, scale, lo = 0, 1, 0
    for start in range(0, len(data) + 1, PIECE):
        part = data[start : start + PIECE]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * POWERS[: len(part)], out=sums[1:])
        hi = np.searchsorted(positions, start + PIECE)
        out[lo:hi] = sums[positions[lo:hi] - start] * np.uint64(scale) + np.uint64(before)
        before, scale, lo = (before + int(sums[-1]) * scale) & MASK, scale * pow(BASE, PIECE, 1 << 64) & MASK, hi
    return out


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [begin, end), both ascending."""
    pieces = np.array([pow(BASE_INVERSE, PIECE * k, 1 << 64) for k in range(len(data) // PIECE + 1)], np.uint64)
    total = sums_at(data, end) - sums_at(data, begin)
    total *= INVERSE_POWERS[begin % PIECE]
    total *= pieces[begin // PIECE]
    return mixed(total ^ ((end - begin).astype(np.uint64) << np.uint64(40)))


def window_sums(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``width`` bytes from each position on, at most as many as half a piece."""
    out = np.empty(max(0, len(data) - width + 1), np.uint64)
    step = PIECE - width
    for a in range(0, len(out), step):
        part = data[a : a + PIECE - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * POWERS[: len(part)], out=sums[1:])
        n = min(step, len(out) - a)
        np.multiply(sums[width : width + n] - sums[:n], INVERSE_POWERS[:n], out=out[a : a + n])
    return out


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word (a run without ASCII white space), and the number of words of each text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return begin, end, np.diff(np.searchsorted(begin, starts))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of words of each text."""
    begin, end, counts = word_spans(data, starts)
    return span_hashes(data, begin, end), counts


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text; a text with fewer words has its whole sequence as the only one."""
    n = len(words)
    first = np.cumsum(counts) - counts
    out = np.zeros(n, np.uint64)
    for j in range(min(width, n)):
        out[: n - j] += words[j:] * WORD_FACTORS[j]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        a, k = first[text], counts[text]
        out[a] = np.append(words[a : a + k] * WORD_FACTORS[:k], WORD_FACTORS[-k]).sum()
    have = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    keep = np.arange(n) - np.repeat(first, counts) < np.repeat(have, counts)
    return mixed(out[keep]), have


def distinct(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each text sorted, each once."""
    values = values.copy()
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[(ends - counts)[counts > 0]] = True
    total = np.concatenate([[0], np.cumsum(fresh)])
    return values[fresh], total[ends] - total[ends - counts]
