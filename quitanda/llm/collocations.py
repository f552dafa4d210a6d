"""Phrases whose words stand together more often than chance, counted by dynamic itemset counting.

The corpus is scanned in ``SHARDS`` parts, one after the other and round again. A phrase is counted from the shard on
after which both of its subphrases (all words but the last, all but the first) have been seen ``least`` times, and
until it has met every shard once. So longer phrases are counted in the scans that still count shorter ones, and
phrases with a rare part are never counted.

Which phrases have reached ``least`` is known in a table of ``SLOTS`` bytes by hash, each slot with the step at which its
first phrase did. Phrases that share a slot share that step. A phrase may then be counted without need, but always
over exactly one round. Counts travel as packed arrays; counts that are not final yet are carried to the next step.
Every language is counted by itself. A null text has no words and a null language counts as ``und``; ids and other
columns do not matter, and repeated rows count again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.llm.postings import PART, deal, exchange, owner_of, partitions, unpacked
from quitanda.llm.words import IS_SPACE, find_words, mix, slices, spread

SHARDS = 2
SLOTS = 1 << 24
#: Occurrences that a task sums up at once.
_AT_ONCE = 4 << 20

ENDS_PIECE = np.zeros(256, dtype=bool)
ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_COLUMNS = {"left": np.uint64, "right": np.uint64, "counts": np.uint32}


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Key of the phrase with these two subphrases. A word has only a left part, which is its key."""
    return np.where(right == 0, left, mix(left * _FACTORS[0] + mix(right * _FACTORS[1])))


@dataclass
class Progress:
    """The step in hand, and for each phrase length the step at which every slot's first phrase reached ``least``; 0 if none has."""

    least: int
    longest: int
    step: int = 1
    reached: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"reached": [zlib.compress(x, 1) for x in self.reached]}  # mostly zeros

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state | {"reached": [np.frombuffer(zlib.decompress(x), dtype=np.uint8) for x in state["reached"]]}

    def begun(self, length: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The step after which phrases are counted; -1 if that has not come."""
        if length == 1:
            return np.zeros(len(left), dtype=np.int16)
        table = self.reached[length - 2]
        a, b = (table[x % np.uint64(SLOTS)].astype(np.int16) for x in (left, right))
        return np.where((a > 0) & (b > 0), np.maximum(a, b), -1)


def _words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, object, np.ndarray]:
    """Key of every word, whether the next one follows in the same piece, the words, and each word's text."""
    words = find_words(texts, IS_SPACE | ENDS_PIECE)
    names = langs.fill_null("und").dictionary_encode()
    own = find_words(names.dictionary, np.zeros(256, dtype=bool))
    salt = np.zeros(len(names.dictionary), dtype=np.uint64)
    salt[own.counts() > 0] = mix(own.hashes() * _FACTORS[1])  # else a word named like another language would pass for its own
    text = np.repeat(np.arange(len(texts)), words.counts())
    keys = mix(words.hashes(fold_case=True) + salt[names.indices.to_numpy()][text]) | np.uint64(1)
    piece = np.cumsum(ENDS_PIECE[words.data])[words.starts] if len(words.data) else text
    follows = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[: len(text)]
    return keys, follows, words, text


def _summed(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """One entry for each phrase, in order of the left parts."""
    key = joined(left, right)
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])) if len(key) else order
    first = order[begins]
    counts = np.add.reduceat(counts[order], begins, dtype=np.uint32) if len(key) else counts
    return [left[first], right[first], counts]


def _count(batches: Iterator[pa.RecordBatch], now: Progress, shards: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Phrases of this shard that are being counted, with their numbers."""
    found: list[list[list[np.ndarray]]] = [[] for _ in range(now.longest)]

    def sent(length: int) -> Iterator[pa.RecordBatch]:
        left, right, counts = _summed(*(np.concatenate(x) for x in zip(*found[length - 1])))
        found[length - 1].clear()
        dealt = deal(owner_of(joined(left, right), parts), dict(zip(_COLUMNS, (left, right, counts))), parts)
        yield pa.RecordBatch.from_arrays([*dealt.columns, pa.array([length] * dealt.num_rows, pa.int32())], [*dealt.schema.names, "length"])

    for b in batches:
        for i, j in slices(b.column("text")):
            keys, follows, _, _ = _words(b.column("text").slice(i, j - i), b.column("lang").slice(i, j - i))
            left, right = keys, np.zeros(len(keys), dtype=np.uint64)
            for length in range(1, min(now.longest, len(now.reached) + 1) + 1):
                if length > 1:  # a phrase and the one that starts a word later
                    at = np.flatnonzero(follows[: len(keys) - 1])
                    follows, left, right = follows[at + 1] & (np.append(at[1:], 0) == at + 1), keys[at], keys[at + 1]
                begun = now.begun(length, left, right)
                counted = (begun >= 0) & (begun < now.step) & (now.step <= begun + shards)
                if counted.any():
                    found[length - 1].append(_summed(left[counted], right[counted], np.ones(counted.sum(), dtype=np.uint32)))
                    if sum(len(x[0]) for x in found[length - 1]) > _AT_ONCE:
                        yield from sent(length)
                keys = joined(left, right)
    for length in range(1, now.longest + 1):
        if found[length - 1]:
            yield from sent(length)


def _add_up(batches: Iterator[pa.RecordBatch], now: Progress, shards: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Counts up to now of one partition's phrases: those that are final and frequent, those still to be counted, and slots newly reached."""
    found: dict[int, list[list[np.ndarray]]] = {}
    for b in batches:
        for k, length in enumerate(b.column("length").to_pylist()):
            found.setdefault(length, []).append([unpacked(b.column(c).slice(k, 1), np.dtype(t)) for c, t in _COLUMNS.items()])
    for length in sorted(found):
        left, right, counts = _summed(*(np.concatenate(x) for x in zip(*found.pop(length))))
        final = now.begun(length, left, right) + shards == now.step
        frequent = counts >= now.least
        slots = np.unique(joined(left[frequent], right[frequent]) % np.uint64(SLOTS)).astype(np.uint32)
        key = joined(left[:1], right[:1])
        part = int(owner_of(key, parts)[0])
        for state, rows in (("final", final & frequent), ("open", ~final)):
            if rows.any():
                own = [x[rows].tobytes() for x in (left, right, counts)]
                yield pa.RecordBatch.from_pylist([{PART: part, "length": length, "state": state, **dict(zip(_COLUMNS, own))}], _STEP)
        yield pa.RecordBatch.from_pylist([{PART: part, "length": length, "state": "reached", "left": slots.tobytes()}], _STEP)


_STEP = pa.schema([(PART, pa.int32()), ("length", pa.int32()), ("state", pa.string()), *((c, pa.binary()) for c in _COLUMNS)])
_STEP_SQL = f"{PART} int, length int, state string, left binary, right binary, counts binary"


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sizes = [len(x) // 4 for x in b.column("counts").to_pylist()]
        left, right, counts = (unpacked(b.column(c), np.dtype(t)) for c, t in _COLUMNS.items())
        length = np.repeat(b.column("length").to_numpy(), sizes)
        keys = [x.view(np.int64) for x in (joined(left, right), left, right)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (length, *keys, counts.astype(np.int64))], ["length", "key", "left", "right", "n"])


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = SHARDS) -> tuple[DataFrame, Progress]:
    """``length``, ``key``, keys of the two subphrases ``left`` and ``right``, and ``n``, for phrases found ``least`` times; and the tables at the end."""
    spark, parts = docs.sparkSession, partitions(docs.sparkSession)
    now, done, state = Progress(least, longest), None, None
    while True:
        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == now.step % shards).select("text", "lang")
        shared = spark.sparkContext.broadcast(now)
        counted = own.mapInArrow(lambda batches: _count(batches, shared.value, shards, parts), f"{PART} int, left binary, right binary, counts binary, length int")
        if state is not None:
            counted = counted.unionByName(state)
        state = exchange(counted, parts).mapInArrow(lambda batches: _add_up(batches, shared.value, shards, parts), _STEP_SQL).checkpoint()
        final = state.where("state = 'final'")
        done = final if done is None else done.union(final)
        last, now = now, Progress(least, longest, now.step + 1, [x.copy() for x in now.reached])
        for r in state.where("state = 'reached'").select("length", "left").collect():  # slots: at most SLOTS for each length
            while len(now.reached) < r.length:
                now.reached.append(np.zeros(SLOTS, dtype=np.uint8))
            slots = np.frombuffer(r.left, dtype=np.uint32)
            table = now.reached[r.length - 1]
            table[slots[table[slots] == 0]] = last.step
        state = state.where("state = 'open'").drop("state")
        begins = [int(x.max(initial=0)) for x in now.reached[: longest - 1]]
        if now.step > max([0, *begins]) + shards:
            break
    rows = done.mapInArrow(_phrases, "length int, key long, left long, right long, n long").checkpoint()
    return rows, now


def _names(batches: Iterator[pa.RecordBatch], now: Progress) -> Iterator[pa.RecordBatch]:
    """Language and letters of frequent words, each once in a task; and how many words of each language there are."""
    known, totals = np.zeros(0, dtype=np.uint64), {}
    reached = now.reached[0] if now.reached else np.zeros(SLOTS, dtype=np.uint8)
    for b in batches:
        for i, j in slices(b.column("text")):
            langs = b.column("lang").slice(i, j - i).fill_null("und")
            keys, _, words, text = _words(b.column("text").slice(i, j - i), langs)
            names = langs.dictionary_encode()
            for k, n in enumerate(np.bincount(names.indices.to_numpy()[text], minlength=len(names.dictionary)).tolist()):
                totals[names.dictionary[k].as_py()] = totals.get(names.dictionary[k].as_py(), 0) + n
            distinct, first = np.unique(keys, return_index=True)
            first = first[(reached[distinct % np.uint64(SLOTS)] > 0) & ~np.isin(distinct, known, assume_unique=True)]
            known = np.union1d(known, keys[first])
            sizes = (words.ends - words.starts)[first]
            data = words.data[spread(words.starts[first], sizes)]
            data = np.where((data >= ord("A")) & (data <= ord("Z")), data | 32, data).astype(np.uint8)
            at = np.append(0, np.cumsum(sizes)).astype(np.int32)
            letters = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(at), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), langs.take(pa.array(text[first])), letters, pa.nulls(len(first), pa.int64())], ["key", "lang", "word", "n"])
    rows = [{"key": None, "lang": k, "word": None, "n": n} for k, n in totals.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]))


def score(a: str, left: str, right: str) -> F.Column:
    """``1000000 * a * a / (left * right)``, rounded down; exact for counts up to 15 digits."""
    a, left, right = (f"cast({x} as decimal(15,0))" for x in (a, left, right))
    return F.expr(f"{a} * {a} * cast(1000000 as decimal(7,0)) div ({left} * {right})")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, keep: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``keep`` phrases of 2 to ``longest`` words in each language that hold together best.

    A phrase found ``a`` times is cut where that makes its score lowest: a million times ``a * a`` over the counts ``l``
    and ``r`` of the two parts. It is left out if a longer phrase around it is found at least ``contained`` percent as
    often. ``n`` counts the words of the language.
    """
    docs = docs.select("text", "lang")
    found, now = frequent_phrases(docs, longest, least, shards)
    shared = docs.sparkSession.sparkContext.broadcast(now)
    names = docs.mapInArrow(lambda batches: _names(batches, shared.value), "key long, lang string, word string, n long").checkpoint()
    totals = names.where("key is null").groupBy("lang").agg(F.sum("n").alias("total"))
    words = names.where("key is not null").groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("last"))
    none = F.array().cast("array<long>")
    parts = found.where("length = 1").join(words, "key").select("key", "lang", "n", F.col("last").alias("phrase"), "last", none.alias("firsts"), none.alias("rests"))
    out = None
    for length in range(2, longest + 1):
        # Counts of the first k words and of the words after them, for every cut k.
        left = parts.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("begin"), F.concat("firsts", F.array("n")).alias("firsts"))
        right = parts.select(F.col("key").alias("right"), "last", F.concat(F.array("n"), "rests").alias("rests"))
        own = found.where(F.col("length") == length)
        parts = own.join(left, "left").join(right, "right").select(
            "key", "lang", "n", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "firsts", "rests", "left", "right"
        )
        parts = parts.checkpoint()
        around = found.where(F.col("length") == length + 1).select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("around"))
        around = around.groupBy("key").agg(F.max("around").alias("around"))
        alone = parts.join(around, "key", "left").where(F.expr(f"around is null or 100 * around < {contained} * n"))
        out = alone.drop("around") if out is None else out.union(alone.drop("around"))
    cuts = F.transform(F.arrays_zip("firsts", "rests"), lambda c, k: F.struct(c.firsts.alias("l"), c.rests.alias("r"), k.alias("k")))
    out = out.select("key", "lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("cut"))
    out = out.select("key", "lang", "phrase", "a", "cut", score("a", "cut.l", "cut.r").alias("score"))
    out = out.groupBy("key").agg(F.min(F.struct("score", "cut.k", "cut.l", "cut.r", "a", "lang", "phrase")).alias("x")).select("x.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    out = out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
    return out.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
