"""Words of whole texts as NumPy arrays, straight from Arrow string buffers.

A word is a run of characters other than space and the control characters 0x09 to 0x0D. All of these
are single bytes in UTF-8, so words are found on the bytes without decoding. Word hashes are 64-bit
polynomial sums over random byte values; the hash of several consecutive words comes from a running
sum in the same way, at the same cost for every length. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, _CHUNK + 1), _powers(_BASE_INVERSE, _CHUNK + 1)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= len(_POWERS):
        return _POWERS[:n], _INVERSES[:n]
    return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, in place."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of all spans, end to end."""
    to = np.cumsum(sizes)
    return np.repeat(starts - (to - sizes), sizes) + np.arange(to[-1] if len(to) else 0)


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial sum of ``values[start:end]``, independent of where the span lies."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit value of each byte span; the spans are in order and do not overlap."""
    table, out, i = _FOLDED if fold_case else _EXACT, np.empty(len(starts), dtype=np.uint64), 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + _CHUNK, side="right")))
        values = table[data[begin : ends[j - 1]]]
        out[i:j] = _span_sums(values, starts[i:j] - begin, ends[i:j] - begin)
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a run of texts: byte spans in ``data``, and where each text's bytes and words begin."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_at: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit value per word; ``fold_case`` reads A-Z as a-z."""
        return span_hashes(self.data, self.starts, self.ends, fold_case)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of every text; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def find_words(column: pa.Array, is_gap: np.ndarray = IS_SPACE) -> Words:
    """Words of all texts. ``is_gap`` tells of each byte value whether it stands between words."""
    data, at = texts_of(column)
    if not len(data):
        return Words(data, at, at[:0], at[:0], np.zeros(len(at), dtype=np.int64))
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[1:] = is_gap[data]
    solid = ~gap[1:]
    begins = solid & gap[:-1]
    cut = at[:-1][at[:-1] < len(data)]
    begins[cut] = solid[cut]
    stops = np.ones(len(data), dtype=bool)
    stops[:-1] = gap[2:]
    stops[cut[cut > 0] - 1] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(solid & stops) + 1
    return Words(data, at, starts, ends, np.searchsorted(starts, at))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Value of the ``length`` consecutive words from each position that has so many after it."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    for i in range(0, n, _CHUNK // 2):
        j = min(n, i + _CHUNK // 2)
        at = np.arange(j - i)
        out[i:j] = _span_sums(hashes[i : j + length - 1], at, at + length)
    return mix(out)


def slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a column whose texts hold about ``most_bytes``; a longer text stands alone."""
    _, at = texts_of(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, side="right")) - 1)
        yield i, min(j, len(column))
        i = j
