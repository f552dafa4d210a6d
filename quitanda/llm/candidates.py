"""Groups of token sets that may be similar, for exact set-similarity joins.

Two sets are similar when the tokens they share are at least ``similar`` percent of the tokens that either has.
With tokens in one order everywhere, such sets share a token among the first ``size - needed + 1`` of each, and
``k + 1`` tokens among the first ``size - needed + 1 + k``. Each set sends its first tokens, with ``k`` growing with
its size, to the tasks that own them. A set so small that only an equal one is similar sends its identity instead.
Sets that meet at enough of them, and whose sizes, places and bit maps leave
room for a match, are candidates; their connected components are the groups. Each set then has one group to go
to, and similar sets always have the same.

At a token that more than ``FEW`` sets send, possible matches are joined to stars instead of being sent as pairs, so
a group of similar sets adds links in proportion to its size. Where more than ``CROWD`` meet, sets that are already
joined are not tested against each other either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.llm.components import connected_components
from quitanda.llm.postings import PART, deal, exchange, gathered, owner_of, packed
from quitanda.llm.words import distinct_sorted, mix, spread

FEW = 64
CROWD = 512
#: Sets that may send a token before bit maps are sent along, and bits in the table of tokens with more.
UNMAPPED = 4
_TABLE = 1 << 26
#: What a set sends: a token's hash; the set's document and line; its identity and size; the token's place in it; and, once to each task, its bit map.
ENTRY = {"keys": np.uint32, "docs": np.int64, "lines": np.uint32, "same": np.uint64, "sizes": np.uint32, "places": np.uint32, "maps": np.uint64}


def needed(size: np.ndarray, similar: int) -> np.ndarray:
    """Tokens that a set of this size shares with any similar set, at least."""
    return -(-size * similar // 100)


def _more(size: np.ndarray, similar: int, mapped: bool) -> np.ndarray:
    """``k`` for a set of this size; 0 if all sets come with bit maps, which tell enough."""
    return np.minimum(1 + size // 30, needed(size, similar) - 1) * (not mapped)


def _widths(size: np.ndarray) -> np.ndarray:
    """Words of 64 bits in the bit map of a set of this size, a power of 2.

    Unrelated sets then differ in about half the bits, which are more than similar sets may differ in.
    """
    return 1 << np.ceil(np.log2(np.maximum(size / 64, 1))).astype(np.int64)


def identities(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One value for each set of tokens, whatever their order."""
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens * np.uint64(0x9FB21C651E98DF25))))
    return mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64))


def _bit_maps(tokens: np.ndarray, at: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The parity of each set's tokens in each of its ``64 * width`` classes: two sets differ in at least as many tokens as their maps in bits."""
    kind, n, begins = mix(tokens.copy()), np.diff(at), np.cumsum(widths) - widths
    bits, out = np.uint64(1) << (kind >> np.uint64(58)), np.zeros(widths.sum(), dtype=np.uint64)
    full, wide = np.flatnonzero(n), np.repeat(widths > 1, n)
    if len(full):
        out[begins[full]] = np.where(widths[full] == 1, np.bitwise_xor.reduceat(bits, at[full]), np.uint64(0))
    place = kind[wide] % np.repeat(widths, n)[wide].astype(np.uint64) + np.repeat(begins, n)[wide].astype(np.uint64)
    np.bitwise_xor.at(out, place, bits[wide])
    return out


def _added(dealt: pa.RecordBatch, maps: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*dealt.columns, maps], [*dealt.schema.names, "maps"])


def send(
    tokens: np.ndarray, at: np.ndarray, docs: np.ndarray, lines: np.ndarray, similar: int, parts: int, common: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """First tokens of each set; the sets are ``tokens[at[i]:at[i + 1]]``, in the common order. Of equal sets only the first is sent.

    A task gets a set's bit map along with any of its tokens that is ``common``, or always if that is not given.
    """
    size, same = np.diff(at), identities(tokens, at)
    order = np.lexsort((lines, docs, same))
    later = np.empty(len(size), dtype=bool)
    later[order] = np.append(False, same[order][1:] == same[order][:-1])[: len(size)]
    first = np.flatnonzero(~later & (size > 0))
    if len(first):
        which, place, keys = _first_tokens(tokens, at, same, first, similar, common is None)
        entries = dict(zip(ENTRY, (keys >> np.uint64(32), docs[which], lines[which], same[which], size[which], place)))
        owner = owner_of(keys, parts)
        order = np.argsort(owner, kind="stable")
        to, of = owner[order], which[order]
        new = np.append(True, (to[1:] != to[:-1]) | (of[1:] != of[:-1]))
        widths = _widths(size)
        wide = widths[of[new]] * _any_common(entries["keys"][order], new, common)
        maps = _bit_maps(tokens, at, widths)
        maps = maps[spread((np.cumsum(widths) - widths)[of[new]], wide)]
        ends = np.cumsum(np.bincount(to[new], wide, parts)[np.unique(to)]).astype(np.int64)  # a task may get none
        yield _added(deal(owner, {c: v.astype(ENTRY[c]) for c, v in entries.items()}, parts), packed(maps, np.append(0, ends)))
    if later.any():  # a size of 0 marks a set that equals an earlier one
        none = np.zeros(later.sum(), dtype=np.uint64)
        entries = dict(zip(ENTRY, (none, docs[later], lines[later], none, none, none)))
        dealt = deal(owner_of(docs[later], parts), {c: v.astype(ENTRY[c]) for c, v in entries.items()}, parts)
        yield _added(dealt, pa.array([b""] * dealt.num_rows, pa.binary()))


def _first_tokens(tokens: np.ndarray, at: np.ndarray, same: np.ndarray, sets: np.ndarray, similar: int, mapped: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What these sets send: the set, the token's place in it, and the token, or the set's identity where only equal sets are similar."""
    size = np.diff(at)
    alone = 100 * size < similar * (size + 1)
    n = np.where(alone, 1, size - needed(size, similar) + 1 + _more(size, similar, mapped))[sets]
    which, place = np.repeat(sets, n), spread(np.zeros(len(sets), dtype=np.int64), n)
    return which, place, np.where(alone[which], same[which], tokens[at[which] + place])


def _any_common(keys: np.ndarray, new: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    """For each stretch of keys that begins where ``new`` says: whether any of them is in the table."""
    begins = np.flatnonzero(new)
    if common is None or not len(begins):
        return np.ones(len(begins), dtype=bool)
    slot = keys.astype(np.uint32) >> np.uint32(6)
    return np.logical_or.reduceat(common[slot >> np.uint32(3)] >> (slot & np.uint32(7)).astype(np.uint8) & 1, begins)


def first_keys(tokens: np.ndarray, at: np.ndarray, similar: int, parts: int) -> pa.RecordBatch:
    """Only the keys that ``send`` would send, for ``common_keys``."""
    same, size = identities(tokens, at), np.diff(at)
    first = np.unique(same, return_index=True)[1]
    _, _, keys = _first_tokens(tokens, at, same, first[size[first] > 0], similar, False)
    return deal(owner_of(keys, parts), {"keys": (keys >> np.uint64(32)).astype(np.uint32)}, parts)


def _slots_of_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    (keys,) = gathered(batches, {"keys": np.uint32})
    keys, n = np.unique(keys, return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array([np.unique(keys[n > UNMAPPED] >> np.uint32(6)).tobytes()], pa.binary())], ["slots"])


def common_keys(keys: DataFrame, parts: int) -> np.ndarray:
    """Table of the keys that more than ``UNMAPPED`` sets send, by hash. It has one size; where it fills up, more bit maps are sent than needed."""
    table = np.zeros(_TABLE // 8, dtype=np.uint8)
    for r in exchange(keys, parts).mapInArrow(_slots_of_common, "slots binary").toLocalIterator(prefetchPartitions=True):
        slots = np.frombuffer(r.slots, dtype=np.uint32)
        np.bitwise_or.at(table, slots >> np.uint32(3), np.uint8(1) << (slots & np.uint32(7)).astype(np.uint8))
    return table


class _BitMaps:
    """Bit maps of different widths. Half a map's words added to the other half give the map of half the width.

    A set without a map, of width 0, may equal any other.
    """

    def __init__(self, maps: np.ndarray, widths: np.ndarray):
        self.widths, self.tables, begins = widths, {}, np.cumsum(widths) - widths
        for width in np.unique(widths[widths > 0]).tolist():
            own = np.flatnonzero(widths == width)
            table = maps[spread(begins[own], widths[own])].reshape(-1, width)
            self._add(width, own, table)
            if width > 1:
                self._add(width // 2, own, table[:, : width // 2] ^ table[:, width // 2 :])

    def _add(self, width: int, sets: np.ndarray, table: np.ndarray) -> None:
        row, tables = self.tables.setdefault(width, (np.zeros(len(self.widths), dtype=np.int32), []))
        row[sets] = np.arange(len(sets)) + sum(map(len, tables))
        tables[:] = [np.concatenate([*tables, table])]

    def differ(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which the maps of two sets differ; one set has less than twice the size of the other."""
        out, width = np.zeros(len(a), dtype=np.int64), np.minimum(self.widths[a], self.widths[b])
        w, widest = max(1, int(width.min(initial=1 << 40))), int(width.max(initial=0))
        while w <= widest:
            own = np.flatnonzero(width == w)
            row, (table,) = self.tables.get(w, (None, (None,)))
            step = max(1, (1 << 19) // w)
            for i in range(0, len(own), step):
                part = own[i : i + step]
                out[part] = np.bitwise_count(table[row[a[part]]] ^ table[row[b[part]]]).sum(axis=1)
            w *= 2
        return out


class _Entries:
    """Entries of one task, by token and then by size of their sets."""

    def __init__(self, sizes: np.ndarray, places: np.ndarray, sets: np.ndarray, maps: _BitMaps, similar: int):
        self.sizes, self.places, self.sets, self.maps, self.similar = sizes, places, sets, maps, similar

    def may_match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of entries have places and bit maps that leave room for a match."""
        total = self.sizes[a] + self.sizes[b]
        least = -(-self.similar * total // (100 + self.similar))
        most = np.minimum(self.places[a], self.places[b]) + np.minimum(self.sizes[a] - self.places[a], self.sizes[b] - self.places[b])
        left = np.flatnonzero(most >= least)
        differ = self.maps.differ(self.sets[a[left]], self.sets[b[left]])
        return left[differ <= (total - 2 * least)[left]]

    def star_links(self, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Links that join the entries of one token as all possible matches among them would: each is reached once."""
        left, reached, links = np.arange(begin, end), [], []
        while len(left):
            if reached:
                own = reached.pop()
            else:
                own, left = left[0], left[1:]
            size = self.sizes[own]
            low, high = np.searchsorted(self.sizes[left], [-(-size * self.similar // 100), size * 100 // self.similar + 1])
            found = low + self.may_match(np.full(high - low, own), left[low:high])
            if len(found):
                links.append((np.full(len(found), own), left[found]))
                reached += left[found].tolist()
                left = np.delete(left, found)
        none = np.zeros(0, dtype=np.int64)
        a, b = zip((none, none), *links)
        return np.concatenate(a), np.concatenate(b)


def _pairs(batches: Iterator[pa.RecordBatch], similar: int, common: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Sets that may match, and at how many tokens they have to meet; 0 stands for a set that equals an earlier one."""
    keys, docs, lines, same, sizes, places, maps = gathered(batches, ENTRY)
    copy = sizes == 0
    out = [(docs[copy], lines[copy], docs[copy], lines[copy], np.zeros(copy.sum(), dtype=np.int64))]
    keys, docs, lines, same, sizes, places = (v[~copy] for v in (keys, docs, lines, same, sizes, places))
    new = np.append(True, (docs[1:] != docs[:-1]) | (lines[1:] != lines[:-1]))[: len(docs)]  # a set's entries come together
    sets, set_docs, set_lines = np.cumsum(new) - 1, docs[new], lines[new]
    maps = _BitMaps(maps, _widths(sizes[new].astype(np.int64)) * _any_common(keys, new, common))
    order = np.lexsort((lines, docs, same, sizes, keys))
    later = np.append(False, (same[order][1:] == same[order][:-1]) & (keys[order][1:] == keys[order][:-1]))[: len(keys)]
    copy = order[later]
    copy = copy[places[copy] == 0]  # equal sets meet at all their first tokens; one is enough to tell
    out.append((docs[copy], lines[copy], docs[copy], lines[copy], np.zeros(len(copy), dtype=np.int64)))
    order = order[~later]
    keys, sets = keys[order], sets[order]
    sizes, places = sizes[order].astype(np.int64), places[order].astype(np.int64)
    entries = _Entries(sizes, places, sets, maps, similar)
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    meeting = np.diff(np.append(begins, len(keys)))
    stars = [entries.star_links(i, i + n) for i, n in zip(begins[meeting > CROWD].tolist(), meeting[meeting > CROWD].tolist())]
    many = np.repeat(meeting > FEW, meeting)
    more, joined = _more(sizes, similar, common is None), np.arange(len(keys))  # joined: an entry that this one is known to go with
    left, step = np.flatnonzero(np.repeat(meeting <= CROWD, meeting)), 1
    while len(left):
        left = left[left + step < len(keys)]
        fits = (keys[left] == keys[left + step]) & (100 * sizes[left] >= similar * sizes[left + step])
        left = left[fits]
        a = left[entries.may_match(left, left + step)]
        b, crowd = a + step, many[a]
        if crowd.any():
            # Where many meet, a pair is sent as a link between those its two sets are joined to, if they differ.
            x, y = joined[a[crowd]], joined[b[crowd]]
            np.minimum.at(joined, np.concatenate([a[crowd], b[crowd], x, y]), np.tile(np.minimum(x, y), 4))
            joined = joined[joined]
            stars.append((x[x != y], y[x != y]))
            a, b = a[~crowd], b[~crowd]
        out.append((set_docs[sets[a]], set_lines[sets[a]], set_docs[sets[b]], set_lines[sets[b]], np.minimum(more[a], more[b]) + 1))
        step += 1
    if stars:
        a, b = (sets[np.concatenate(x)] for x in zip(*stars))
        links = distinct_sorted(np.sort(np.minimum(a, b) * len(set_docs) + np.maximum(a, b)))
        a, b = links // len(set_docs), links % len(set_docs)
        out.append((set_docs[a], set_lines[a], set_docs[b], set_lines[b], np.ones(len(a), dtype=np.int64)))
    columns = [np.concatenate(x) for x in zip(*out)]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]
    yield pa.RecordBatch.from_arrays([pa.array(v.astype(t.to_pandas_dtype())) for v, t in zip(columns, kinds)], ["doc_a", "line_a", "doc_b", "line_b", "meet"])


def candidate_groups(sent: DataFrame, similar: int, parts: int, common: Broadcast | None = None) -> tuple[DataFrame, DataFrame]:
    """``id`` (document and line) and ``component`` of all candidates; and the ``id`` of every set that equals an earlier one."""
    pairs = exchange(sent, parts).mapInArrow(lambda batches: _pairs(batches, similar, common and common.value), "doc_a long, line_a int, doc_b long, line_b int, meet int")
    pairs = pairs.select(F.struct(F.col("doc_a").alias("doc"), F.col("line_a").alias("line")).alias("a"), F.struct(F.col("doc_b").alias("doc"), F.col("line_b").alias("line")).alias("b"), "meet")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "meet")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("meet").alias("meet")).where("n >= meet").select("a", "b").checkpoint()
    return connected_components(pairs.where("a != b")), pairs.where("a = b").select(F.col("a").alias("id"))


def _to_documents(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        docs, lines, groups = (b.column(c).to_numpy() for c in ("doc", "line", "group"))
        if len(docs):
            yield deal(owner_of(docs, parts), {"docs": docs, "lines": lines.astype(np.uint32), "groups": groups.view(np.uint64)}, parts)


def to_documents(members: DataFrame, parts: int) -> DataFrame:
    """Rows of ``id`` and ``group`` (a number), packed for the partitions of their documents."""
    return members.select("id.doc", "id.line", "group").mapInArrow(partial(_to_documents, parts=parts), f"{PART} int, docs binary, lines binary, groups binary")
