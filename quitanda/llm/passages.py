"""Removal of passages that repeat an earlier passage, found by doubling the length of repeated windows.

1. Every window of ``length`` words has an anchor: the smallest hash among its windows of half that
   length. Equal windows have equal anchors, so anchors alone (about one position in six) are counted
   over the corpus.
2. Only windows whose anchor occurs more than once are extended to the full length and compared.
   Of equal windows, the one that starts first (smallest ``doc_id``, then position) stays; the words of
   all others are cut.

Keys that occur often within a batch are settled there and sent on once, so a passage that stands in a
third of all documents adds one entry per batch to its partition. Windows are compared by 64-bit hashes
of their words. A null or empty text, or one shorter than ``length`` words, comes back unchanged except
for its spacing. Rows with one ``doc_id`` or none are documents of their own: of a row given twice, one
keeps its text. Other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.postings import answers_and_documents, deal, exchange, gathered, owner_of, partitions, schema_of, with_answers
from quitanda.llm.rows import by_key, with_row_key
from quitanda.llm.words import Words, distinct_sorted, find_words, slices, spread, window_hashes

WINDOW = 20
_SLICE = 4 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours; shorter than ``values`` by ``width - 1``."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def _anchors(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, each window's anchor, and all half-window hashes."""
    half = window_hashes(hashes, length // 2)
    if len(hashes) < length:
        return np.zeros(0, dtype=np.int64), half[:0], half
    least = _sliding(half, length - length // 2 + 1, np.minimum)
    inside = np.ones(len(least), dtype=bool)
    ends = words.word_at[1:]
    for k in range(1, length):  # a window that starts less than ``length`` words before a text's end crosses it
        at = ends - k
        inside[at[(at >= 0) & (at < len(inside))]] = False
    # In a text shorter than the window, the positions marked above may belong to the text before, which they also cross.
    return np.flatnonzero(inside), least[inside], half


def _owner(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.word_at, at, side="right") - 1


def _ask_anchors(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids = b.column("doc_id").to_numpy(zero_copy_only=False)
        for i, j in slices(b.column("text"), _SLICE):
            words = find_words(b.column("text").slice(i, j - i))
            starts, anchors, half = _anchors(words, words.hashes(), length)
            if not len(starts):
                continue
            # A half window is an anchor if it equals the anchor of some window that holds it.
            span = length - length // 2 + 1
            of = np.zeros(len(half) + span - 1, dtype=np.uint64)
            of[starts + span - 1] = anchors
            at = np.flatnonzero(_sliding(of, span, np.maximum) == half)
            keys, asker = half[at], owner_of(ids[i:j], parts)[_owner(words, at)]
            first, again = first_and_repeated(keys)
            yield deal(owner_of(keys[first], parts), {"keys": keys[first], "askers": asker[first].astype(np.uint32), "known": again[first]}, parts)
            more = again & ~first  # already known to repeat: no need to ask
            if more.any():
                yield deal(asker[more], {"keys": keys[more], "askers": asker[more].astype(np.uint32), "known": again[more]}, parts)


def first_and_repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each entry is the first with its key, and whether its key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    single = new & np.append(new[1:], True)[: len(keys)]
    first, again = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    first[order], again[order] = new, ~single
    return first, again


def _repeated_anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    keys, askers, known = gathered(batches, {"keys": np.uint64, "askers": np.uint32, "known": bool})
    again = known | first_and_repeated(keys)[1]
    if again.any():
        yield deal(askers[again], {"anchors": keys[again]}, parts)


def _ask_windows(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    (repeated,), documents = answers_and_documents(batches, {"anchors": np.uint64})
    repeated = distinct_sorted(np.sort(repeated))
    for b in documents if len(repeated) else ():
        ids = b.column("doc_id").to_numpy(zero_copy_only=False)
        for i, j in slices(b.column("text"), _SLICE):
            words = find_words(b.column("text").slice(i, j - i))
            hashes = words.hashes()
            starts, anchors, _ = _anchors(words, hashes, length)
            found = np.searchsorted(repeated, anchors)
            found[found == len(repeated)] = 0
            starts = starts[repeated[found] == anchors]
            if not len(starts):
                continue
            keys, row = window_hashes(hashes, length)[starts], _owner(words, starts)
            docs, at = ids[i:j][row], (starts - words.word_at[row]).astype(np.int64)
            later = ~_earliest(keys, docs, at)
            columns = {"keys": keys, "docs": docs, "at": at.astype(np.uint32), "known": later}
            for rows, owner in ((~later, owner_of(keys, parts)), (later, owner_of(docs, parts))):
                if rows.any():
                    yield deal(owner[rows], {c: v[rows] for c, v in columns.items()}, parts)


def _earliest(keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each entry is the one with the smallest document id, then position, of its key."""
    order = np.lexsort((at, docs, keys))
    out = np.empty(len(keys), dtype=bool)
    out[order] = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    return out


def _later_windows(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    keys, docs, at, known = gathered(batches, {"keys": np.uint64, "docs": np.int64, "at": np.uint32, "known": bool})
    later = known.copy()
    later[~known] = ~_earliest(keys[~known], docs[~known], at[~known])
    if later.any():
        yield deal(owner_of(docs[later], parts), {"docs": docs[later], "at": at[later]}, parts)


def _without(batches: Iterator[pa.RecordBatch], length: int, one_space: bool) -> Iterator[pa.RecordBatch]:
    (docs, cuts), documents = answers_and_documents(batches, {"docs": np.int64, "at": np.uint32})
    order = np.argsort(docs, kind="stable")
    docs, cuts = docs[order], cuts[order]
    for b in documents:
        for i, j in slices(b.column("text"), _SLICE):
            words = find_words(b.column("text").slice(i, j - i))
            ids = b.column("doc_id").slice(i, j - i).to_numpy(zero_copy_only=False)
            first = np.searchsorted(docs, ids, side="left")
            per_text = np.searchsorted(docs, ids, side="right") - first
            at = cuts[spread(first, per_text)] + np.repeat(words.word_at[:-1], per_text)
            n = len(words.starts) + 1
            kept = np.cumsum(np.bincount(at, minlength=n) - np.bincount(at + length, minlength=n))[:-1] == 0
            texts, n_kept = kept_text(words, kept, one_space)
            counts = words.counts()
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").slice(i, j - i), texts, pa.array(counts, pa.int64()), pa.array(counts - n_kept, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )


def kept_text(words: Words, kept: np.ndarray, one_space: bool) -> tuple[pa.Array, np.ndarray]:
    """The kept words of every text, with the white space that stood before each or with single spaces; and their counts."""
    before = np.append(0, np.cumsum(kept))
    n_kept = before[words.word_at[1:]] - before[words.word_at[:-1]]
    ends = words.ends[kept]
    first = np.zeros(len(ends), dtype=bool)
    first[before[words.word_at[:-1]][n_kept > 0]] = True
    if one_space:
        begins = words.starts[kept] - ~first
    else:
        begins = np.append(0, words.ends[:-1])[kept] if len(words.ends) else ends
        begins = np.where(first, words.starts[kept], begins)
    sizes = ends - begins
    to = np.append(0, np.cumsum(sizes))
    data = words.data[spread(begins, sizes)]
    if one_space:
        data[to[:-1][~first]] = 0x20
    bounds = to[np.append(0, np.cumsum(n_kept))].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]), n_kept


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW, one_space: bool = False) -> DataFrame:
    """``doc_id``, ``text`` without the words of later copies, ``n_words`` and ``n_removed`` for every document.

    ``one_space`` joins the kept words by single spaces; otherwise each keeps the white space before it.
    """
    rows, key = with_row_key(docs.select("doc_id", "text"))
    parts, docs = partitions(docs.sparkSession), by_key(rows, key)
    asked = docs.mapInArrow(partial(_ask_anchors, length=length, parts=parts), schema_of(["keys", "askers", "known"]))
    anchors = exchange(asked, parts).mapInArrow(partial(_repeated_anchors, parts=parts), schema_of(["anchors"]))
    asked = with_answers(docs, anchors, parts).mapInArrow(
        partial(_ask_windows, length=length, parts=parts), schema_of(["keys", "docs", "at", "known"])
    )
    cuts = exchange(asked, parts).mapInArrow(partial(_later_windows, parts=parts), schema_of(["docs", "at"]))
    left = with_answers(docs, cuts, parts).mapInArrow(
        partial(_without, length=length, one_space=one_space), "doc_id long, text string, n_words long, n_removed long"
    )
    return left if key == "doc_id" else left.withColumnRenamed("doc_id", key).join(rows.select(key, "doc_id"), key).select(*left.columns)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that an earlier document or position holds are cut."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = remove_repeated_passages(docs, one_space=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
