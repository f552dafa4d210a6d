"""Token ids of whole texts, with every distinct word encoded once per worker.

Byte-pair tokenizers cut a text at white space before they merge anything, so a text's ids are those of its
words end to end. Words repeat far more than texts do: ``WordEncoder`` keeps the ids of the words it has
seen, keyed by a 64-bit hash, and puts texts together from them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quitanda.llm.words import distinct_sorted, find_words, span_hashes, spread

#: Places for the words that a worker remembers, and ids kept for them; beyond that it starts afresh.
SLOTS = 1 << 22
REMEMBERED = 16_000_000
_LONGEST_REMEMBERED = 64
_WORDS_AT_ONCE = 4096
#: Words given to the library as one text, and the character between them.
_JOINED, _BETWEEN = 1024, "\x01"

#: White space beyond ASCII and control characters, which some tokenizers join with neighbouring spaces, and
#: special tokens: a text with any of them is encoded in one piece where spaces carry meaning.
ODD_SPACES = "[\x1c-\x1f\u0085  ᠎ -     　﻿]|<\\|"


class WordEncoder:
    """Encodes string columns. ``encode`` turns distinct words into ids; with ``spaces``, a word comes with the white space before it."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], spaces: bool):
        self._encode, self._spaces = encode, spaces
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(SLOTS, np.uint64)
        self._starts, self._sizes = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each word, and whether the word is there; every word has two slots where it may be."""
        slots = (keys % SLOTS).astype(np.int64)
        absent = np.flatnonzero(self._keys[slots] != keys)
        slots[absent] = (keys[absent] >> np.uint64(32)) % SLOTS
        known = np.ones(len(keys), dtype=bool)
        known[absent] = self._keys[slots[absent]] == keys[absent]
        return slots, known

    def _learn(self, keys: np.ndarray, texts: list[str], short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words and remember the short ones; where each one's ids begin, and how many there are."""
        found = list(self._encode(texts))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self._ids) + np.cumsum(sizes) - sizes
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))
        slots = (keys % SLOTS).astype(np.int64)
        slots = np.where(self._keys[slots] == 0, slots, (keys >> np.uint64(32)) % SLOTS).astype(np.int64)[short]
        self._keys[slots], self._starts[slots], self._sizes[slots] = keys[short], starts[short], sizes[short]
        return starts, sizes

    def _spans(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = find_words(column)
        if not self._spaces:
            return words.data, words.starts, words.ends, words.word_at
        ends = words.ends
        odd = pc.match_substring_regex(column.fill_null(""), ODD_SPACES).to_numpy(zero_copy_only=False)
        if odd.any():
            ends = ends[~np.repeat(odd, words.counts())]
        cuts = distinct_sorted(np.sort(np.append(ends, words.text_at), kind="stable"))
        return words.data, cuts[:-1], cuts[1:], np.searchsorted(cuts, words.text_at)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin; null counts as empty."""
        data, starts, ends, at = self._spans(column)
        if len(self._ids) > REMEMBERED:
            self._forget()
        keys = span_hashes(data, starts, ends)
        slots, known = self._find(keys)
        begins, sizes = self._starts[slots].astype(np.int64), self._sizes[slots].astype(np.int64)
        if not known.all():
            new = np.flatnonzero(~known)
            distinct, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            i, j = starts[new[first]], ends[new[first]]
            texts = [data[a:b].tobytes().decode() for a, b in zip(i.tolist(), j.tolist())]
            new_begins, new_sizes = self._learn(distinct, texts, j - i <= _LONGEST_REMEMBERED)
            begins[new], sizes[new] = new_begins[which], new_sizes[which]
        return self._ids[spread(begins, sizes)], np.append(0, np.cumsum(sizes))[at]


@lru_cache(maxsize=4)
def library_encoder(path: str, spaces: bool) -> WordEncoder:
    """Encoder of a ``tokenizers`` file, kept by the worker. ``spaces``: the tokenizer's tokens hold white space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    between = tokenizer.encode(_BETWEEN, add_special_tokens=False).ids

    def encode(words: list[str]) -> Iterator[list[int]]:
        # The library's results take far more memory than the ids in them.
        for i in range(0, len(words), _WORDS_AT_ONCE):
            some = words[i : i + _WORDS_AT_ONCE]
            if spaces or len(between) != 1 or any(_BETWEEN in w for w in some):
                yield from (e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False))
                continue
            for j in range(0, len(some), _JOINED):
                text, begin = f" {_BETWEEN} ".join([*some[j : j + _JOINED], ""]), 0
                ids = tokenizer.encode(text, add_special_tokens=False).ids
                for _ in some[j : j + _JOINED]:
                    end = ids.index(between[0], begin)
                    yield ids[begin:end]
                    begin = end + 1

    return WordEncoder(encode, spaces)


def with_end(ids: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's ids followed by ``end``."""
    return np.insert(ids, at[1:], np.uint32(end)), at + np.arange(len(at))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
