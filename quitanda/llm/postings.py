"""Hashed keys dealt to shuffle partitions as packed arrays.

A corpus has more word windows than Spark should handle as rows. ``deal`` sorts the entries of a batch
by the partition that owns their key and packs each partition's share into one row of binary columns;
``exchange`` sends every row to its partition, where ``gathered`` reads all shares back as arrays.
Entries with one key always meet in one partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def schema_of(columns: Iterable[str]) -> str:
    return ", ".join([f"{PART} int", *(f"{c} binary" for c in columns)])


def packed(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Binary column whose rows are ``values[at[i]:at[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (at * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """All rows of a binary column, end to end."""
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=dtype)
    at = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]].view(np.uint8).copy().view(dtype)


def owner_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each key: a hash, or a document id."""
    return (keys % keys.dtype.type(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)


def deal(owner: np.ndarray, columns: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    """One row per partition that owns any entry. Within it, entries keep their order, so that runs of one document compress."""
    order = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=parts)
    used = np.flatnonzero(sizes)
    at = np.append(0, np.cumsum(sizes[used]))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(packed(v[order], at) for v in columns.values())], [PART, *columns])


def exchange(dealt: DataFrame, parts: int) -> DataFrame:
    return dealt.repartitionById(parts, PART)


def gathered(batches: Iterator[pa.RecordBatch], columns: dict[str, type]) -> list[np.ndarray]:
    """Every share of this partition, as one array per column."""
    found: list[list[np.ndarray]] = [[] for _ in columns]
    for b in batches:
        for out, (name, dtype) in zip(found, columns.items()):
            out.append(unpacked(b.column(name), np.dtype(dtype)))
    return [np.concatenate(x) if x else np.zeros(0, dtype=t) for x, t in zip(found, columns.values())]


def with_answers(docs: DataFrame, answers: DataFrame, parts: int) -> DataFrame:
    """Documents dealt by ``doc_id``, and in every partition, before them, the answers dealt to it."""
    extra = [c for c in answers.columns if c != PART]
    rows = docs.select(F.pmod("doc_id", F.lit(parts)).cast("int").alias(PART), "doc_id", "text")
    both = answers.unionByName(rows, allowMissingColumns=True).select(PART, "doc_id", "text", *extra)
    return both.repartitionById(parts, PART).sortWithinPartitions(F.col("doc_id").isNotNull())


def answers_and_documents(
    batches: Iterator[pa.RecordBatch], columns: dict[str, type]
) -> tuple[list[np.ndarray], Iterator[pa.RecordBatch]]:
    """The partition's answers as arrays, and its documents as batches still to come."""
    answers, documents = [], iter(())
    for b in batches:
        is_document = pc.is_valid(b.column("doc_id"))
        n = b.num_rows - pc.sum(is_document).as_py() if b.num_rows else 0
        answers.append(b.slice(0, n))
        if n < b.num_rows:
            documents = chain([b.slice(n)], batches)
            break
    return gathered(iter(answers), columns), documents
