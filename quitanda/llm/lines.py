"""Removal of lines that are nearly the same as an earlier line anywhere in the corpus.

An exact set-similarity join over the distinct words of lines. A line's words are ordered by rarity. Two lines
whose words overlap by at least ``SIMILAR`` percent of their union then share some of the first few words of
each (prefix filter), have similar numbers of words (length filter), and enough words around the shared ones
(positional filter). Lines that pass all of this with some other line are compared word for word, and a line that
matches an earlier one (smaller ``doc_id``, then line number) is removed.
Matches are judged on the input: a removed line still removes later ones.

Lines with equal words are settled without a comparison, and each batch sends such a line on once. Short lines
count like all others; lines without words stay. A group of more than ``BLOCK`` similar lines is
compared in pairs of blocks, so that memory stays bounded. A null text has no lines. Rows with one ``doc_id`` or
none are documents of their own: of a row given twice, one keeps its lines. Other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.candidates import ENTRY, candidate_groups, send, to_documents
from quitanda.llm.postings import answers_and_documents, deal, exchange, gathered, owner_of, partitions, schema_of, with_answers
from quitanda.llm.rarity import levels, slot_counts
from quitanda.llm.rows import by_key, with_row_key
from quitanda.llm.words import find_words, slices, spread

SIMILAR = 85
BLOCK = 5000
_SLOTS = 1 << 20


def _line_words(column: pa.Array, rarity: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each line that has any, by rarity or by hash; where each line's begin; its text; its number."""
    words = find_words(column)
    hashes = words.hashes()
    breaks = np.flatnonzero(words.data == 0x0A)
    text = np.repeat(np.arange(len(column)), words.counts())
    line = np.searchsorted(breaks, words.starts) + text
    order = hashes >> np.uint64(20)
    if rarity is not None:
        order = rarity[hashes % np.uint64(len(rarity))] << np.uint64(32) | hashes >> np.uint64(32)
    # Lines are in order already: their numbers lead the sort key as far as its bits allow, from a new start in each run.
    by = np.empty(len(hashes), dtype=np.int64)
    runs = np.searchsorted(line, np.arange(0, (line[-1] if len(line) else 0) + 1, 1 << 19))
    for i, j in zip(runs, np.append(runs[1:], len(line))):
        key = (line[i:j] - line[i]).astype(np.uint64) << np.uint64(44) | order[i:j]
        by[i:j] = i + np.argsort(key, kind="stable")
    hashes, line, text = hashes[by], line[by], text[by]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1]))[: len(hashes)]
    hashes, line, text = hashes[new], line[new], text[new]
    begins = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else line
    size = np.diff(np.append(begins, len(line)))
    text, line = text[begins], line[begins]
    number = line - text - np.searchsorted(breaks, words.text_at[text])
    return hashes, np.append(0, np.cumsum(size)), text, number.astype(np.uint32)


def _call(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids = b.column("doc_id").to_numpy(zero_copy_only=False)
        for i, j in slices(b.column("text")):
            words, at, text, number = _line_words(b.column("text").slice(i, j - i), rarity)
            yield from send(words, at, ids[i:j][text], number, SIMILAR, parts)


def _in_block_pairs(found: DataFrame) -> DataFrame:
    """Members of each group, in one group for each pair of blocks."""
    blocks = found.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    found = found.join(blocks, "component").select("id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return found.select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group"))


def _gather(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Send the words of called lines to their groups, and pass on the lines that go."""
    (docs, lines, groups), documents = answers_and_documents(batches, {"docs": np.int64, "lines": np.uint32, "groups": np.uint64})
    order = np.lexsort((groups, lines, docs))
    docs, lines, groups = docs[order], lines[order], groups[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (lines[1:] != lines[:-1]) | (groups[1:] != groups[:-1]))[: len(docs)]
    docs, lines, groups = docs[new], lines[new], groups[new]
    gone = groups == 0
    if gone.any():
        owner = owner_of(docs[gone], parts)
        sent = deal(owner, {"groups": groups[gone], "docs": docs[gone], "lines": lines[gone], "sizes": np.zeros(gone.sum(), np.int64)}, parts)
        yield pa.RecordBatch.from_arrays([*sent.columns, pa.array([b""] * sent.num_rows, pa.binary())], [*sent.schema.names, "words"])
    docs, lines, groups = docs[~gone], lines[~gone], groups[~gone]
    for b in documents if len(docs) else ():
        ids = b.column("doc_id").to_numpy(zero_copy_only=False)
        called = np.flatnonzero(np.isin(ids, docs))
        ids, column = ids[called], b.column("text").take(pa.array(called))
        for i, j in slices(column):
            words, at, text, number = _line_words(column.slice(i, j - i), None)
            # Requests of these documents, matched with their lines: both are in order of document and line.
            by_id = np.argsort(ids[i:j], kind="stable")
            rank = np.empty(j - i, dtype=np.int64)
            rank[by_id] = np.arange(j - i)
            first, last = np.searchsorted(docs, ids[i:j][by_id]), np.searchsorted(docs, ids[i:j][by_id], side="right")
            asked = spread(first, last - first)
            wanted = np.repeat(np.arange(j - i), last - first) << 32 | lines[asked].astype(np.int64)
            have = rank[text] << 32 | number.astype(np.int64)
            order = np.argsort(have, kind="stable")
            line = order[np.searchsorted(have[order], wanted)]
            to = groups[asked]
            order = np.argsort(owner_of(to, parts), kind="stable")
            line, to, asked = line[order], to[order], asked[order]
            size = np.diff(at)[line]
            sent = deal(owner_of(to, parts), {"groups": to, "docs": docs[asked], "lines": lines[asked], "sizes": size}, parts)
            sets = deal(np.repeat(owner_of(to, parts), size), {"words": words[spread(at[line], size)]}, parts)
            yield pa.RecordBatch.from_arrays([*sent.columns, sets.column("words")], [*sent.schema.names, "words"])


def match_earlier(sets: list[np.ndarray]) -> np.ndarray:
    """Whether each set of words is similar to an earlier one, by counting the words it shares with each."""
    size, words = np.array([len(x) for x in sets]), np.concatenate(sets)
    order = np.argsort(words, kind="stable")
    owner, ordered = np.repeat(np.arange(len(sets)), size)[order], words[order]
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    first = np.searchsorted(ordered, words)  # from here to its own place stand the earlier sets with this word
    at, out = np.append(0, np.cumsum(size)), np.zeros(len(sets), dtype=bool)
    for n in range(1, len(sets)):
        own = slice(at[n], at[n + 1])
        both = np.bincount(owner[spread(first[own], place[own] - first[own])], minlength=n)
        out[n] = (100 * both >= SIMILAR * (size[:n] + size[n] - both)).any()
    return out


def _matches(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    columns = {"groups": np.uint64, "docs": np.int64, "lines": np.uint32, "sizes": np.int64, "words": np.uint64}
    groups, docs, lines, sizes, words = gathered(batches, columns)
    at = np.append(0, np.cumsum(sizes))
    gone = sizes == 0
    order = np.lexsort((lines, docs, groups))
    order = order[~gone[order]]
    bounds = np.flatnonzero(np.append(True, groups[order][1:] != groups[order][:-1])) if len(order) else order
    for i, j in zip(bounds.tolist(), np.append(bounds[1:], len(order)).tolist()):
        members = order[i:j]
        gone[members] = match_earlier([words[at[k] : at[k + 1]] for k in members])
    if gone.any():
        yield deal(owner_of(docs[gone], parts), {"docs": docs[gone], "lines": lines[gone]}, parts)


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    docs, lines = gathered(batches, {"docs": np.int64, "lines": np.uint32})
    order = np.lexsort((lines, docs))
    docs, lines = docs[order], lines[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (lines[1:] != lines[:-1]))[: len(docs)]
    docs, lines = docs[new], lines[new]
    begins = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, dtype=np.int64)
    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(docs)), pa.int32()), pa.array(lines.astype(np.int32)))
    yield pa.RecordBatch.from_arrays([pa.array(docs[begins], pa.int64()), lists], ["doc_id", "removed"])


def _similar_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed`` for documents that have any such lines; here each ``doc_id`` stands for one row."""
    parts = partitions(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(levels(slot_counts(docs, lambda column: find_words(column).hashes(), _SLOTS)))
    called = docs.mapInArrow(lambda batches: _call(batches, shared.value, parts), schema_of(ENTRY))
    found, copies = candidate_groups(called, SIMILAR, parts)
    groups = to_documents(_in_block_pairs(found).union(copies.select("id", F.lit(0).cast("long"))), parts)  # group 0: the line goes
    sent = with_answers(docs, groups, parts).mapInArrow(partial(_gather, parts=parts), schema_of(["groups", "docs", "lines", "sizes", "words"]))
    found = exchange(sent, parts).mapInArrow(partial(_matches, parts=parts), schema_of(["docs", "lines"]))
    return exchange(found, parts).mapInArrow(_by_document, "doc_id long, removed array<int>")


def with_similar_lines(docs: DataFrame, name: str = "removed") -> DataFrame:
    """Adds a column with the numbers from 0 of each document's lines that match an earlier line, null where none does."""
    columns = docs.columns
    docs, key = with_row_key(docs)
    found = _similar_lines(by_key(docs, key)).select(F.col("doc_id").alias(key), F.col("removed").alias(name))
    return docs.join(found, key, "left").select(*columns, name)


def without_similar_lines(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without lines that match an earlier line."""
    hidden = "removed"
    while hidden in docs.columns:
        hidden += "_"
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(hidden, i))
    text = F.when(F.col(hidden).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return with_similar_lines(docs, hidden).withColumn("text", text).select(*docs.columns)


def lines_removed_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of lines and those that repeat an earlier line of the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("long")
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return with_similar_lines(docs.select("doc_id", "text", n_lines.alias("n_lines"))).select(
        "doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines")
    )
