"""Documents that share most of their word sequences, found by a token-group matrix.

A document's tokens are its distinct runs of five words, A-Z read as a-z. Two documents link when the tokens
they share are at least 75% of the tokens that either has.

1. Documents are partitioned into groups of possible copies: those that share enough of their rarest tokens, as
   any two linked documents do. A document that no other is close to has no group and no links.
2. Each group holds the union of its members' tokens. A document is bounded against a whole group first: if
   fewer of its tokens lie in the union than a link needs, no member can link. Only groups that qualify are
   opened and compared member by member.
3. Links join documents, and with them groups, to components.

Documents with equal tokens are one from the start, and each batch sends such a set once. A group of more than
``BLOCK`` different sets is split into blocks that share one set, which is enough to join most of them. Those
that remain apart are then dealt to blocks anew and compared in pairs of blocks, so memory stays bounded and no
link is lost. A document of one to four words has one token, all of it; one without words, empty or null, has none and links with nothing. Rows with one ``doc_id`` or none are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.candidates import ENTRY, candidate_groups, common_keys, first_keys, identities, needed, send, to_documents
from quitanda.llm.components import connected_components
from quitanda.llm.postings import PART, answers_and_documents, deal, exchange, gathered, owner_of, partitions, schema_of, with_answers
from quitanda.llm.rarity import levels, slot_counts
from quitanda.llm.rows import by_key, with_row_key
from quitanda.llm.words import distinct_sorted, find_words, mix, slices, spread, window_hashes

SHINGLE = 5
#: Percent of the union that linked documents share.
SHARED = 75
#: Sets that meet in one group.
BLOCK = 5000
_SLOTS = 1 << 20


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of every text in rising order, and where each text's begin."""
    words = find_words(column)
    hashes, n = words.hashes(fold_case=True), words.counts()
    text = np.repeat(np.arange(len(n)), n)
    runs = window_hashes(hashes, SHINGLE)
    inside = text[: len(runs)] == text[SHINGLE - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    tokens, owner = [runs[inside]], [text[: len(runs)][inside]]
    for size in range(1, SHINGLE):
        few = np.flatnonzero(n == size)
        if len(few):
            at = words.word_at[few]
            tokens.append(mix(np.sum([hashes[at + k] * np.uint64(2 * k + size * 16 + 1) for k in range(size)], axis=0, dtype=np.uint64)))
            owner.append(few)
    found, text = np.concatenate(tokens), np.concatenate(owner)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[: len(found)]
    return found[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def _ordered(column: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of every text by rarity, and where each text's begin."""
    tokens, at = _tokens(column)
    rank = rarity[tokens % np.uint64(len(rarity))] << np.uint64(52) | tokens >> np.uint64(12)
    return tokens[np.lexsort((rank, np.repeat(np.arange(len(column)), np.diff(at))))], at


def _sets(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Size and identity of every document's tokens; and, in rows without a ``doc_id``, the keys that documents will send."""
    for b in batches:
        for i, j in slices(b.column("text")):
            tokens, at = _ordered(b.column("text").slice(i, j - i), rarity)
            same, none = identities(tokens, at).view(np.int64), pa.nulls(j - i)
            yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(i, j - i), pa.array(np.diff(at)), pa.array(same), none.cast(pa.int32()), none.cast(pa.binary())], _SETS)
            keys = first_keys(tokens, at, SHARED, parts)
            none = pa.nulls(keys.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, *keys.columns], _SETS)


_SETS = ["doc_id", "n_shingles", "same", PART, "keys"]


def _call(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids = b.column("doc_id").to_numpy(zero_copy_only=False)
        for i, j in slices(b.column("text")):
            tokens, at = _ordered(b.column("text").slice(i, j - i), rarity)
            yield from send(tokens, at, ids[i:j], np.zeros(j - i, dtype=np.uint32), SHARED, parts, common)


def _in_blocks(found: DataFrame) -> DataFrame:
    """Members of each group with their block; a group's first member stands in every block."""
    blocks = found.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.explode(F.when(F.col("id") == F.col("component"), every).otherwise(own))
    return found.join(blocks, "component").select("id", F.col("component").alias("whole"), "blocks", block.alias("block"))


def _still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """Where to compare once more: groups of several blocks that hold several components.

    The largest component and all other members are dealt to blocks of their own. Every two blocks meet, save two of the
    largest component.
    """
    members = members.where("blocks > 1").select("id", "whole").distinct()
    members = members.join(found.withColumn("id", F.struct(F.col("id").alias("doc"), F.lit(0).alias("line"))), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id.doc"))
    sizes = members.groupBy("whole", "component").agg(F.count("*").alias("n"))
    groups = sizes.groupBy("whole").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    joined, apart = F.ceil(F.col("main.n") / BLOCK), F.ceil((F.col("n") - F.col("main.n")) / BLOCK)
    groups = groups.where("parts > 1").select("whole", F.col("main.component").alias("main"), joined.cast("int").alias("joined"), apart.cast("int").alias("apart"))
    members = members.join(groups, "whole").withColumn("is_main", F.col("component") == F.col("main"))
    number = F.xxhash64("id")
    own = F.when(F.col("is_main"), F.pmod(number, F.col("joined"))).otherwise(F.col("joined") + F.pmod(number, F.col("apart"))).cast("int")
    first = F.when(F.col("is_main"), F.col("joined")).otherwise(0)
    other = F.explode(F.sequence(first, F.col("joined") + F.col("apart") - 1))
    members = members.select("id", "whole", own.alias("own"), other.alias("other")).where("own != other")
    return members.select("id", "whole", F.struct(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("block"))


def _gather(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Send each document's tokens to its groups."""
    (docs, groups), documents = answers_and_documents(batches, {"docs": np.int64, "groups": np.uint64})
    order = np.lexsort((groups, docs))
    docs, groups = docs[order], groups[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (groups[1:] != groups[:-1]))[: len(docs)]
    docs, groups = docs[new], groups[new]
    for b in documents if len(docs) else ():
        ids = b.column("doc_id").to_numpy(zero_copy_only=False)
        called = np.flatnonzero(np.isin(ids, docs))
        ids, column = ids[called], b.column("text").take(pa.array(called))
        for i, j in slices(column):
            tokens, at = _tokens(column.slice(i, j - i))
            first = np.searchsorted(docs, ids[i:j])
            n = np.searchsorted(docs, ids[i:j], side="right") - first
            text, to = np.repeat(np.arange(j - i), n), groups[spread(first, n)]
            order = np.argsort(owner_of(to, parts), kind="stable")
            text, to = text[order], to[order]
            size = np.diff(at)[text]
            sent = deal(owner_of(to, parts), {"groups": to, "docs": ids[i:j][text], "sizes": size}, parts)
            sets = deal(np.repeat(owner_of(to, parts), size), {"tokens": tokens[spread(at[text], size)]}, parts)
            yield pa.RecordBatch.from_arrays([*sent.columns, sets.column("tokens")], [*sent.schema.names, "tokens"])


class _Group:
    """Linked documents, and the union of their tokens: one large part, and the sets that came since it was made."""

    def __init__(self, doc: int, tokens: np.ndarray):
        self.docs, self.sets, self._union, self._new = [doc], [tokens], tokens, []

    def add(self, docs: list[int], sets: list[np.ndarray]) -> None:
        self.docs += docs
        self.sets += sets
        self._new += sets
        if len(self._new) > 32:
            merged = np.sort(np.concatenate([self._union, *self._new]))
            self._union, self._new = distinct_sorted(merged), []

    def linked(self, tokens: np.ndarray) -> int | None:
        """A member that links with these tokens."""
        least, bound = needed(len(tokens), SHARED), 0
        for part in (self._union, *self._new):
            bound += overlap(tokens, part)
            if bound >= least:
                break
        else:
            return None
        for doc, other in zip(self.docs, self.sets):
            if 100 * min(len(tokens), len(other)) >= SHARED * max(len(tokens), len(other)):
                both = overlap(tokens, other)
                if 100 * both >= SHARED * (len(tokens) + len(other) - both):
                    return doc
        return None


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Values that two sorted arrays without repeats share."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, docs, sizes, tokens = gathered(batches, {"groups": np.uint64, "docs": np.int64, "sizes": np.int64, "tokens": np.uint64})
    at = np.append(0, np.cumsum(sizes))
    order = np.lexsort((docs, group))
    links: list[tuple[int, int]] = []
    bounds = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1])) if len(order) else order
    for i, j in zip(bounds, np.append(bounds[1:], len(order))):
        groups: list[_Group] = []
        for k in order[i:j]:
            own = tokens[at[k] : at[k + 1]]
            joined = [(g, doc) for g in groups if (doc := g.linked(own)) is not None]
            links += [(doc, int(docs[k])) for _, doc in joined]
            if not joined:
                groups.append(_Group(int(docs[k]), own))
                continue
            into = joined[0][0]
            for g, _ in joined[1:]:
                into.add(g.docs, g.sets)
                groups.remove(g)
            into.add([int(docs[k])], [own])
    found = np.array(links, dtype=np.int64).reshape(-1, 2)
    yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links, for every document."""
    docs, key = with_row_key(docs.select("doc_id", "text"))
    found = _near_copies(by_key(docs, key))
    if key == "doc_id":
        return found
    ids = docs.select(F.col(key).alias("component_id"), F.col("doc_id").alias("name"))
    found = found.join(ids, "component_id").select(F.col("doc_id").alias(key), "n_shingles", F.col("name").alias("component_id"))
    return found.join(docs.select(key, "doc_id"), key).select("doc_id", "n_shingles", "component_id")


def first_of_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that come first in their component."""
    columns = docs.columns
    docs, key = with_row_key(docs)
    first = _near_copies(by_key(docs, key)).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return docs.join(first, key, "left_semi").select(*columns)


def _near_copies(docs: DataFrame) -> DataFrame:
    """As ``near_copies``, where each ``doc_id`` stands for one row."""
    spark = docs.sparkSession
    parts = partitions(spark)
    shared = spark.sparkContext.broadcast(levels(slot_counts(docs, lambda column: _tokens(column)[0], _SLOTS)))
    sets = docs.mapInArrow(lambda batches: _sets(batches, shared.value, parts), f"doc_id long, n_shingles long, same long, {PART} int, keys binary").checkpoint()
    common = spark.sparkContext.broadcast(common_keys(sets.where("doc_id is null").select(PART, "keys"), parts))
    sets = sets.where("doc_id is not null").select("doc_id", "n_shingles", "same")
    called = docs.mapInArrow(lambda batches: _call(batches, shared.value, common.value, parts), schema_of(ENTRY))
    members = _in_blocks(candidate_groups(called, SHARED, parts, common)[0]).checkpoint()

    def links_within(members: DataFrame) -> DataFrame:
        groups = to_documents(members.select("id", F.xxhash64("whole", "block").alias("group")), parts).drop("lines")
        sent = with_answers(docs, groups, parts)
        sent = sent.mapInArrow(partial(_gather, parts=parts), schema_of(["groups", "docs", "sizes", "tokens"]))
        return exchange(sent, parts).mapInArrow(_compare, "a long, b long")

    # Equal sets are linked through the smallest id that has them.
    full = sets.where("n_shingles > 0")
    heads = full.groupBy("same", "n_shingles").agg(F.min("doc_id").alias("head"))
    copies = full.join(heads, ["same", "n_shingles"]).select(F.col("head").alias("a"), F.col("doc_id").alias("b")).where("a < b")
    found = connected_components(links_within(members).union(copies))
    apart = _still_apart(members, found).checkpoint()
    if not apart.isEmpty():
        found = connected_components(links_within(apart).union(found.select(F.col("component").alias("a"), F.col("id").alias("b"))))
    return sets.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def documents_by_near_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
