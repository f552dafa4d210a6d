"""How common tokens are in a corpus, in a table of fixed size.

Every token adds to the slot of its hash. A slot's total is an upper bound of the counts of all its tokens, and
tokens that stand out do so in their slots. The table orders tokens by rarity in the same way everywhere, which
is all that prefix filters need; results do not depend on how good the order is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quitanda.llm.postings import PART, exchange, packed, unpacked
from quitanda.llm.words import slices

#: Slots travel in so many blocks, each summed up in one task.
BLOCKS = 16


def _count(batches: Iterator[pa.RecordBatch], tokens: Callable[[pa.Array], np.ndarray], slots: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(slots, dtype=np.uint32)
    for b in batches:
        for i, j in slices(b.column("text")):
            found = (tokens(b.column("text").slice(i, j - i)) % np.uint64(slots)).astype(np.int64)
            totals += np.bincount(found, minlength=slots).astype(np.uint32)
    at = np.arange(BLOCKS + 1) * (slots // BLOCKS)
    yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), packed(totals, at)], [PART, "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for b in batches:
        for k, part in enumerate(b.column(PART).to_pylist()):
            counts = unpacked(b.column("counts").slice(k, 1), np.dtype(np.uint32)).astype(np.uint64)
            totals[part] = totals[part] + counts if part in totals else counts
    yield pa.RecordBatch.from_arrays([pa.array([*totals], pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], [PART, "counts"])


def slot_counts(docs: DataFrame, tokens: Callable[[pa.Array], np.ndarray], slots: int) -> np.ndarray:
    """Tokens of all texts by ``hash % slots``; ``tokens`` gives the hashes of a column's tokens. The result has ``slots`` numbers at any scale."""
    counted = docs.select("text").mapInArrow(partial(_count, tokens=tokens, slots=slots), f"{PART} int, counts binary")
    rows = exchange(counted, BLOCKS).mapInArrow(_add, f"{PART} int, counts binary").collect()
    out = np.zeros(slots, dtype=np.uint64)
    for r in rows:
        out[r[PART] * (slots // BLOCKS) :][: slots // BLOCKS] += np.frombuffer(r.counts, np.uint64)
    return out


def levels(counts: np.ndarray) -> np.ndarray:
    """Slots by rising count, as numbers of 12 bits: sixteen steps for each doubling."""
    return np.minimum(np.log2(counts + 1.0) * 16, 4095).astype(np.uint64)
