"""Token-id files compressed by pair replacement, with random access.

Documents are tokenized in ascending ``doc_id`` order and written in shards of about ``SHARD_TOKENS`` tokens.
Within a shard, the most frequent pairs of neighbouring symbols are replaced by new symbols (Re-Pair), again
and again, until no pair is frequent; a pair never crosses a document's border. A shard is one row of a
Parquet folder, so any store that Spark writes to can hold it:

| column | contents |
| --- | --- |
| ``part, shard`` | place in the order; ``before`` counts the tokens of the part's earlier shards |
| ``doc_ids`` | 64-bit ids of its documents |
| ``token_at, symbol_at`` | where each document's tokens, and its symbols, begin and end |
| ``symbols`` | the compressed documents |
| ``rules`` | two symbols for each new symbol, from ``first_rule`` on |
| ``lengths`` | tokens that each new symbol stands for |

All numbers are little-endian. A reader finds any token by adding up the lengths of symbols and expands only
the symbols that it needs. A null text is a document of its end token alone. ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.llm.tokens import library_encoder, tokenizer_path, with_end
from quitanda.llm.words import slices
from quitanda.sources.tables import checkpoint_dir

END = 1
SHARD_TOKENS = 1 << 21
#: Bytes of text to encode at once; the encoder needs many times as much memory.
TEXT_BYTES = 1 << 20
#: A pair is frequent if it makes up more than one such part of a shard's symbols. Once none is, the bound falls to
#: an eighth, again and again, down to so many occurrences.
FREQUENT_PART, LEAST = 4096, 8
_BLOCK, _NO_PAIR = 1 << 18, np.uint64(0xFFFFFFFFFFFFFFFF)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = (
    "part int, shard int, before long, n_tokens long, first_rule long, doc_ids binary, token_at binary, symbol_at binary, "
    "symbols binary, rules binary, lengths binary"
)


def _pairs(symbols: np.ndarray, crosses: np.ndarray) -> np.ndarray:
    """Every symbol and the next one as a number; ``_NO_PAIR`` where a document ends between them."""
    pairs = symbols[:-1].astype(np.uint64)
    pairs <<= np.uint64(32)
    pairs |= symbols[1:]
    pairs[crosses] = _NO_PAIR
    return pairs


def _frequent(pairs: np.ndarray, least: int) -> np.ndarray:
    """The pairs that occur more than ``least`` times, in ascending order."""
    pairs = np.sort(pairs)
    begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))[: len(pairs)]
    chosen = pairs[begins[np.diff(begins, append=len(pairs)) > least]]
    return chosen[chosen != _NO_PAIR]


def _with_new(symbols: np.ndarray, crosses: np.ndarray, new: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs with a symbol from ``new`` on stand, and the pairs."""
    recent = symbols >= new
    places = np.flatnonzero((recent[:-1] | recent[1:]) & ~crosses)
    return places, symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A number of 22 bits for each pair."""
    return (pairs * _SPREAD >> np.uint64(42)).astype(np.int64)


def _occurrences(symbols: np.ndarray, crosses: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen pairs stand, and which one stands there. Works in blocks to need little memory."""
    marked = np.zeros(1 << 22, dtype=bool)
    marked[_slots(chosen)] = True
    places, found = [], []
    for i in range(0, len(crosses), _BLOCK):
        pairs = _pairs(symbols[i : i + _BLOCK + 1], crosses[i : i + _BLOCK])
        hits = np.flatnonzero(marked[_slots(pairs)])  # few others share a slot with a chosen pair
        which = np.minimum(np.searchsorted(chosen, pairs[hits]), len(chosen) - 1)
        match = chosen[which] == pairs[hits]
        places.append(i + hits[match])
        found.append(which[match])
    return np.concatenate(places), np.concatenate(found)


def compress(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, where each document's begin, the rules, and the number of the first one."""
    symbols, first_rule = ids.astype(np.uint32), int(ids.max(initial=0)) + 1
    rules = np.zeros((0, 2), dtype=np.uint32)
    least, new = max(LEAST, len(symbols) // FREQUENT_PART), 0
    while len(symbols) > 1:
        border = at[1:-1]
        crosses = np.zeros(len(symbols) - 1, dtype=bool)
        crosses[border[(border > 0) & (border < len(symbols))] - 1] = True
        # Older pairs only get rarer, so those with new symbols are counted alone until none of them is frequent.
        if new:
            places, pairs = _with_new(symbols, crosses, new)
        chosen = _frequent(pairs if new else _pairs(symbols, crosses), least)
        if not len(chosen):
            if least == LEAST:
                break
            least, new = max(LEAST, least // 8), 0
            continue
        top = first_rule + len(rules)
        if new:
            which = np.minimum(np.searchsorted(chosen, pairs), len(chosen) - 1)
            match = chosen[which] == pairs
            hits, which = places[match], which[match]
        else:
            hits, which = _occurrences(symbols, crosses, chosen)
        new = top
        # Of pairs that overlap in a row, every other one is replaced.
        row = np.flatnonzero(np.append(True, hits[1:] != hits[:-1] + 1))
        even = (np.arange(len(hits)) - np.repeat(row, np.diff(np.append(row, len(hits))))) % 2 == 0
        hits, which = hits[even], which[even]
        rules = np.concatenate([rules, np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)])
        symbols[hits] = top + which
        kept = np.ones(len(symbols), dtype=bool)
        kept[hits + 1] = False
        at = at - np.searchsorted(hits, at)
        symbols = symbols[kept]
    return symbols, at, rules, first_rule


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Tokens that each rule's symbol stands for."""
    out = np.ones(first_rule + len(rules), dtype=np.int64)
    pending = np.ones(len(rules), dtype=bool)
    out[first_rule:] = 0
    while pending.any():  # one pass for each level of rules within rules
        out[first_rule:][pending] = np.where((out[rules[pending]] > 0).all(axis=1), out[rules[pending]].sum(axis=1), 0)
        pending = out[first_rule:] == 0
    return out[first_rule:]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The tokens behind symbols. Each level of rules within rules moves only the symbols that are no tokens yet."""
    lengths = np.append(np.ones(first_rule, dtype=np.int64), rule_lengths(rules, first_rule))
    ends = np.cumsum(lengths[symbols])
    out = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint32)
    at = ends - lengths[symbols]
    while len(symbols):
        out[at] = symbols  # places of new symbols are written again below
        new = symbols >= first_rule
        pair, at = rules[symbols[new] - first_rule], at[new]
        symbols, at = pair.ravel(), np.stack([at, at + lengths[pair[:, 0]]], axis=1).ravel()
    return out


def tokens_between(shard: dict, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a shard, a row of the files as a mapping, expanding only the symbols that hold them."""
    symbols, rules = np.frombuffer(shard["symbols"], "<u4"), np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    lengths = np.append(np.ones(shard["first_rule"], np.int64), np.frombuffer(shard["lengths"], "<i8"))
    ends = np.cumsum(lengths[symbols])
    i, j = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    begin = int(ends[i - 1]) if i else 0
    return expand(symbols[i:j], rules, shard["first_rule"])[start - begin : stop - begin]


def _shards(batches: Iterator[pa.RecordBatch], path: str, end: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    part, shard, before = TaskContext.get().partitionId(), 0, 0
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def row() -> pa.RecordBatch:
        doc_ids, ids = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
        at = np.append(0, np.cumsum(np.concatenate([np.diff(x[2]) for x in held])))
        held.clear()
        symbols, symbol_at, rules, first_rule = compress(ids, at)
        binary = [doc_ids, at, symbol_at, symbols, rules, rule_lengths(rules, first_rule)]
        values = [part, shard, before, len(ids), first_rule, *(x.astype(x.dtype.newbyteorder("<")).tobytes() for x in binary)]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * 6
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)

    for b in batches:
        doc_ids = b.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        for i, j in slices(b.column("text"), min(TEXT_BYTES, 2 * shard_tokens)):
            held.append((doc_ids[i:j], *with_end(*library_encoder(path, False)(b.column("text").slice(i, j - i)), end)))
            n = sum(len(x[1]) for x in held)
            if n >= shard_tokens:
                yield row()
                shard, before = shard + 1, before + n
    if held:
        yield row()


def write_token_files(docs: DataFrame, path: str, folder: str, end: int = END, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the tokens of all documents to a new ``folder``."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(partial(_shards, path=path, end=end, shard_tokens=shard_tokens), SCHEMA).write.parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for k in range(len(b)):
            # Arrays over the batch's own memory, as its shards are large.
            doc_ids, at, symbol_at = (np.frombuffer(b.column(c)[k].as_buffer(), "<i8") for c in ("doc_ids", "token_at", "symbol_at"))
            symbols, rules = (np.frombuffer(b.column(c)[k].as_buffer(), "<u4") for c in ("symbols", "rules"))
            tokens = expand(symbols[symbol_at[0] : symbol_at[-1]], rules.reshape(-1, 2), b.column("first_rule")[k].as_py())
            ids = pa.Array.from_buffers(
                pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(tokens, "<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(at[:-1] + b.column("start")[k].as_py()), pa.array(np.diff(at)), ids],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the tokens of all documents before it."""
    shards = spark.read.schema(SCHEMA).parquet(folder)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.join(parts.select("part", earlier.alias("earlier")), "part").withColumn("start", F.col("earlier") + F.col("before"))
    return shards.select("start", "first_rule", "doc_ids", "token_at", "symbol_at", "symbols", "rules").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def documents_from_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in the shared folder, read them back, and report each document's place and checksum."""
    to = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("word_bpe_49k.json"), to)
    return read_token_files(spark, to).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
