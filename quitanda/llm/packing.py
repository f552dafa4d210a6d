"""Hierarchical best-fit packing of documents into sequences of at most ``CAPACITY`` tokens.

Documents are tokenized and end with an end token. Only documents longer than a sequence are cut, from
their end, so that all pieces but the first fill a sequence. The other pieces are packed in rounds:

1. items are dealt to tasks, and each task puts its items, longest first, where the least room is left;
2. bins that are nearly full are done;
3. all other bins go on as items of the next round, which has fewer tasks.

The rounds end when one task has packed all that was left, or when a round joins hardly any bins. A null text is
a document of its end token alone. ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.tokens import library_encoder, tokenizer_path, with_end
from quitanda.llm.words import slices

CAPACITY = 1024
END = 2
#: Items that one task packs.
ITEMS = 20_000
#: A bin with less room than this part of its capacity is done.
ROOM = 0.01
#: A round that leaves more than this part of its items as separate bins is the last.
STALLED = 0.98


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end: int, capacity: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i, j in slices(b.column("text")):
            ids, at = with_end(*library_encoder(path, True)(b.column("text").slice(i, j - i)), end)
            total = np.diff(at)
            n = -(-total // capacity)
            row = np.repeat(np.arange(j - i), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            stop = total[row] - (n[row] - 1 - piece) * capacity
            start = np.where(piece == 0, 0, stop - capacity)
            raw = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * x : 4 * y]) for x, y in zip((at[row] + start).tolist(), (at[row] + stop).tolist())]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").slice(i, j - i).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item: the longest first, each into the bin with the least room that takes it. A bin is named by its first item."""
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r: some bin has room r
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, i
        out[i] = into
        bins[room - size].append(into)
        rooms |= 1 << (room - size)
    return out


def _pack(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One round in one task: the rows of each item get their new bin, their place in it, and how full it is."""
    items = rows.drop_duplicates("item")[["item", "filled"]].sort_values("item", ignore_index=True)
    items["bin"] = items["item"].to_numpy()[np.array(best_fit(items["filled"].tolist(), capacity), dtype=np.int64)]
    items = items.sort_values(["bin", "item"], kind="stable")
    items["before"] = items.groupby("bin")["filled"].cumsum() - items["filled"]
    items["total"] = items.groupby("bin")["filled"].transform("sum")
    to = items.set_index("item").loc[rows["item"]]
    return rows.assign(item=to["bin"].to_numpy(), offset=rows["offset"].to_numpy() + to["before"].to_numpy(), filled=to["total"].to_numpy())


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``."""
    columns = pieces.columns
    rows = pieces.select(
        "*", F.monotonically_increasing_id().alias("item"), F.lit(0).cast("long").alias("offset"), F.col("length").cast("long").alias("filled")
    ).checkpoint()
    least = int(capacity * (1 - ROOM))
    done, open_rows = rows.where(F.col("filled") > least), rows.where(F.col("filled") <= least)
    n = open_rows.count()
    while n:
        tasks = -(-n // ITEMS)
        packed = (
            open_rows.groupBy(F.pmod(F.xxhash64("item"), F.lit(tasks)).alias("task"))
            .applyInPandas(lambda rows: _pack(rows, capacity), open_rows.schema)
            .checkpoint()
        )
        left = packed.where(F.col("filled") <= least).agg(F.count_distinct("item")).first()[0]
        if tasks == 1 or left > STALLED * n:
            done, n = done.unionByName(packed), 0
        else:
            done, open_rows, n = done.unionByName(packed.where(F.col("filled") > least)), packed.where(F.col("filled") <= least), left
    return done.select(*columns, F.col("item").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, path: str, end: int = END, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=path, end=end, capacity=capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    return pack(pieces, capacity)


def documents_in_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
