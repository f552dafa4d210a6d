"""Periodic runs of words in a text, found at sampled positions of string synchronising sets.

A run is a stretch of words that repeats with a smallest period ``q``, at least twice over, and that no
neighbouring word extends. All of a text's runs are found, whatever their periods:

1. Periods up to ``DIRECT`` words show by comparing each word with the one ``q`` places on. These stretches are
   also the highly periodic regions that sampling leaves out.
2. For longer periods, positions are sampled at scales 4, 8, 16, ... words. A position belongs to the set of scale
   ``t`` if the window of ``t`` words there, or ``t`` places on, has the smallest hash of all windows between them. That
   depends on the next ``2 t`` words alone, so a run samples the same places of every repetition. Two sampled positions
   with the same ``2 t`` words, from ``3 t - 1`` to ``6 t`` words apart, propose their distance as a period.
3. Windows inside regions of a period up to ``t / 3`` are not sampled. A run that holds nothing else where it should
   be sampled joins two such regions with one period, in which their repetitions are out of step. Where two such regions
   meet, the distances that bring them into step are proposed as periods.
4. Every proposal is extended as far as it holds. Words are compared by hashes of 64 bits.

Each text is examined by itself, so repeated rows and ids do not matter. A null text has no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.llm.passages import kept_text
from quitanda.llm.words import find_words, mix, slices, spread

#: Words that a run has at least.
SHORTEST = 12
DIRECT = 10
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Windows:
    """Hashes of the windows of 1, 2, 4, ... words from each position of texts that lie end to end."""

    def __init__(self, hashes: np.ndarray, text_at: np.ndarray):
        self.at = text_at
        self.text = np.repeat(np.arange(len(text_at) - 1), np.diff(text_at))
        self.end = text_at[1:][self.text]
        self.begin = text_at[:-1][self.text]
        self.levels, width, longest = [hashes], 1, int(np.diff(text_at).max(initial=0))
        while 4 * width <= longest:  # no repetition has windows longer than half its text
            last = self.levels[-1]
            wider = last * _FACTORS[0]
            wider[:-width] += mix(last[width:] * _FACTORS[1])
            self.levels.append(mix(wider))
            width *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on; ``a < b``, in one text."""
        n = np.zeros(len(a), dtype=np.int64)
        again = np.arange(len(a))
        while len(again):  # the widest window may fit more than once
            for k in range(len(self.levels) - 1, -1, -1):
                x, y, width = a[again] + n[again], b[again] + n[again], 1 << k
                fits = y + width <= self.end[b[again]]
                fits[fits] = self.levels[k][x[fits]] == self.levels[k][y[fits]]
                n[again[fits]] += width
                if k == len(self.levels) - 1:
                    more = again[fits]
            again = more
        return n

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; ``a < b``, in one text."""
        n = np.zeros(len(a), dtype=np.int64)
        again = np.arange(len(a))
        while len(again):
            for k in range(len(self.levels) - 1, -1, -1):
                width = 1 << k
                x, y = a[again] - n[again] - width, b[again] - n[again] - width
                fits = x >= self.begin[a[again]]
                fits[fits] = self.levels[k][x[fits]] == self.levels[k][y[fits]]
                n[again[fits]] += width
                if k == len(self.levels) - 1:
                    more = again[fits]
            again = more
        return n

    def extended(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Rows of start, end and period for places where a word equals the one ``period`` words on; only full repetitions."""
        key = np.unique(np.column_stack([at, period]), axis=0)
        at, period = key[:, 0], key[:, 1]
        start, end = at - self.behind(at, at + period), at + period + self.ahead(at, at + period)
        found = np.column_stack([start, end, period])[end - start >= 2 * period]
        return smallest_periods(found)


def smallest_periods(found: np.ndarray) -> np.ndarray:
    """Of rows with one start and end, the one with the smallest period; sorted."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]
    return found[new]


def _short_periods(w: _Windows) -> np.ndarray:
    """Stretches of at least two repetitions and four words with periods up to ``DIRECT``."""
    words, out = w.levels[0], [np.zeros((0, 3), dtype=np.int64)]
    for q in range(1, min(DIRECT, len(words) - 1) + 1):
        same = np.zeros(len(words) - q + 2, dtype=np.int8)
        same[1:-1] = (words[:-q] == words[q:]) & (w.text[:-q] == w.text[q:])
        turns = np.diff(same)
        start, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1) + q
        found = np.column_stack([start, end, np.full(len(start), q)])
        out.append(found[end - start >= max(4, 2 * q)])
    return smallest_periods(np.concatenate(out))


def _smallest_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of ``n`` values from each position on; places beyond the end do not count."""
    out, step = values.copy(), 1
    while step < n:
        width = min(step, n - step)
        out[:-width] = np.minimum(out[:-width], out[width:])
        step += width
    return out


def synchronising_set(w: _Windows, k: int, regions: np.ndarray) -> np.ndarray:
    """Sampled positions at scale ``2**k``, without windows inside ``regions`` of small periods."""
    t = 1 << k
    windows = w.levels[k].copy()
    inside = regions[(regions[:, 2] <= t // 3) & (regions[:, 1] - regions[:, 0] >= t)]
    windows[spread(inside[:, 0], inside[:, 1] - inside[:, 0] - t + 1)] = _NONE
    least = _smallest_of_next(windows, t + 1)
    chosen = windows == least
    chosen[:-t] |= windows[t:] == least[:-t]
    return np.flatnonzero(chosen & (least != _NONE) & (np.arange(len(windows)) + 2 * t <= w.end))


def _sampled_periods(w: _Windows, k: int, regions: np.ndarray) -> np.ndarray:
    """Runs with periods from ``3 * 2**k - 1`` to ``6 * 2**k - 2``."""
    t = 1 << k
    at = synchronising_set(w, k, regions)
    context = w.levels[k + 1][at]
    order = np.argsort(context, kind="stable")
    at, context, a, b, step = at[order], context[order], [], [], 1
    left = np.arange(len(at))
    while len(left):
        left = left[left + step < len(at)]
        apart = at[left + step] - at[left]
        left = left[(context[left] == context[left + step]) & (apart < 6 * t - 1)]
        pair = left[(at[left + step] - at[left] >= 3 * t - 1) & (w.text[at[left]] == w.text[at[left + step]])]
        a.append(at[pair])
        b.append(at[pair + step])
        step += 1
    a, b = (np.concatenate([*x, np.zeros(0, dtype=np.int64)]) for x in (a, b))
    return w.extended(a, b - a)


def _equal(w: _Windows, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether the ``n`` words from ``a`` and from ``b`` are equal."""
    out = np.zeros(len(a), dtype=bool)
    k = np.minimum(np.log2(n).astype(np.int64), len(w.levels) - 1)
    for level in np.unique(k):
        own = np.flatnonzero(k == level)
        x, y, last, h = a[own], b[own], n[own] - (1 << level), w.levels[level]
        out[own] = (h[x] == h[y]) & (h[x + last] == h[y + last])
    return out


def _across_regions(w: _Windows, regions: np.ndarray) -> np.ndarray:
    """Runs that join two regions of one small period, out of step where they meet."""
    regions = regions[regions[:, 1] - regions[:, 0] >= 3 * regions[:, 2]]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    left, right = regions[:-1], regions[1:]
    meet = (left[:, 2] == right[:, 2]) & (right[:, 0] <= left[:, 1]) & (w.text[left[:, 0]] == w.text[right[:, 0]])
    left, right = left[meet], right[meet]
    p = left[:, 2]
    last = left[:, 1] - p  # the left region's last repetition, and where in the right one it stands again
    pair, place = np.repeat(np.arange(len(p)), p), spread(right[:, 0], p)
    same = _equal(w, last[pair], place, p[pair])
    pair, shift = pair[same], (place - last[pair])[same]
    left, right, p = left[pair], right[pair], p[pair]
    most = np.minimum(np.minimum(left[:, 1] - left[:, 0], right[:, 1] - right[:, 0]), (right[:, 1] - left[:, 0]) // 2)
    shift = np.where(shift <= 0, shift + p, shift)
    n = np.maximum((most - shift) // p + 1, 0)
    pair = np.repeat(np.arange(len(p)), n)
    period = shift[pair] + p[pair] * spread(np.zeros(len(n), dtype=np.int64), n)
    at = np.maximum(left[pair, 0], right[pair, 0] - period)
    long = period > DIRECT
    return w.extended(at[long], period[long])


def find_runs(hashes: np.ndarray, text_at: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """Start, end and period of all runs in texts of hashed words, in order; positions count from the first text's start."""
    w = _Windows(hashes, text_at)
    found = _short_periods(w)
    for k in range(2, len(w.levels) - 1):
        found = np.concatenate([found, _sampled_periods(w, k, found)])
    found = smallest_periods(np.concatenate([found, _across_regions(w, found)]))
    return found[found[:, 1] - found[:, 0] >= np.maximum(shortest, 2 * found[:, 2])]


def _runs(batches: Iterator[pa.RecordBatch], shortest: int, one_space: bool) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i, j in slices(b.column("text")):
            words = find_words(b.column("text").slice(i, j - i))
            hashes, n = words.hashes(), words.counts()
            found = [np.zeros((0, 3), dtype=np.int64)]
            size = np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64)
            for s in np.unique(size[n >= shortest]):  # texts of like lengths have the same scales
                texts = np.flatnonzero((size == s) & (n >= shortest))
                at = np.append(0, np.cumsum(n[texts]))
                own = find_runs(hashes[spread(words.word_at[texts], n[texts])], at, shortest)
                text = np.searchsorted(at, own[:, 0], side="right") - 1
                own[:, :2] += (words.word_at[texts] - at[:-1])[text][:, None]
                found.append(own)
            runs = np.concatenate(found)
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            start, end, period = runs.T
            total = len(hashes) + 1
            cut = np.cumsum(np.bincount(start + period, minlength=total) - np.bincount(end, minlength=total))[:-1]
            text, _ = kept_text(words, cut == 0, one_space)
            row = np.searchsorted(words.word_at, start, side="right") - 1
            rows = pa.StructArray.from_arrays([pa.array(start - words.word_at[row]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(j - i + 1)), pa.int32()), rows)
            yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(i, j - i), lists, text], ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, one_space: bool = False) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words, by start and period) and ``text`` for every document.

    The text has lost every word that some run holds after its first repetition. ``one_space`` joins the words that are
    left by single spaces; otherwise each keeps the white space before it.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_runs, shortest=shortest, one_space=one_space), "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, its longest run, and digests of all runs and of the text without repetitions."""
    found = periodic_runs(docs, one_space=True)
    first = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return found.withColumn("first", first).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("first.start")).alias("start"),
        F.col("first.length"),
        (-F.col("first.period")).alias("period"),
        F.expr("1000 * first.length div -first.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
