"""Exact byte-pair encoding without running merges, and decoding from an offset table.

The encoder walks a word from left to right and takes the longest token that starts at each position. Two
neighbours may stand side by side only if no merge across their border would have come before the merges
that made them; if the longest token does not fit its predecessor, a shorter one is tried, and if none fits,
the predecessor is taken back. A position given up is never entered again, so time grows with the word's
length. All tokens that start at each position come from one pass of an Aho-Corasick automaton over the
reversed word, longest first.

Works with ``tokenizers`` files whose model marks the end of a word and whose text is put in NFC, lower-cased
and split into letters, single digits and other signs. Such a tokenizer drops white space. A null text counts as empty.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quitanda.llm.postings import packed, unpacked
from quitanda.llm.tokens import WordEncoder, tokenizer_path
from quitanda.llm.words import slices, spread

_END = "\n"
_LATIN_END = "\u0250"
#: How the tokenizer splits a normalised text.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """A printable character for every byte: itself where it is printable in Latin-1, else the next code point from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BacktrackingEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, self._suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self._library = Tokenizer.from_file(path)
        self._letters = {i: c for i, c in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        #: Rank of the merge that joins two tokens; of the merge that makes a token; and the two it joins.
        self._joins, self._rank, self._halves = {}, {}, {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self._joins[left, right] = rank
            if whole not in self._rank:
                self._rank[whole], self._halves[whole] = rank, (left, right)
        self._fits: dict[tuple[int, int], bool] = {}
        self._starting = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.special:
                word = token.removesuffix(self._suffix) + _END if token.endswith(self._suffix) else token
                self._starting.add_word(word[::-1], (len(word), i))
        self._starting.make_automaton()

    def fits(self, left: int, right: int) -> bool:
        """Whether merging would leave these two tokens side by side."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._fits[left, right] = self._side_by_side(left, right)
        return known

    def _side_by_side(self, left: int, right: int) -> bool:
        before = len(self._joins)  # merges from this rank on come too late
        while True:
            if self._joins.get((left, right), before) < before:
                return False
            made_left, made_right = self._rank.get(left, -1), self._rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:  # undo the later merge; of equal merges the left one comes first
                before, left = made_left, self._halves[left][1]
            else:
                before, right = made_right + 1, self._halves[right][0]

    def piece(self, letters: str) -> list[int]:
        """Tokens of one piece, given in byte letters."""
        word = letters + _END
        n = len(word)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, token in self._starting.iter(word[::-1]):
            starting[n - 1 - end].append(token)
        taken: list[tuple[int, int, int]] = []  # position, token, and which of the tokens there
        closed, at, choice = [False] * n, 0, 0
        while at < n:
            last = taken[-1][1] if taken else -1
            for k in range(choice, len(starting[at])):
                size, token = starting[at][k]
                if (at + size == n or not closed[at + size]) and (last < 0 or self.fits(last, token)):
                    taken.append((at, token, k))
                    at, choice = at + size, 0
                    break
            else:
                closed[at] = True
                at, _, choice = taken.pop()
                choice += 1
        return [token for _, token, _ in taken]

    def word(self, text: str) -> list[int]:
        if text.isascii() and text.isalpha():
            return self.piece(text.lower())
        out: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if max(part, default="") < _LATIN_END:
                pieces = _PIECES.findall(unicodedata.normalize("NFC", part).lower())
                pieces = ["".join(map(self._letters.__getitem__, piece.encode())) for piece in pieces]
            else:  # classes of other scripts' characters differ between versions of Unicode; the file's library has the last word
                normal = self._library.normalizer.normalize_str(part)
                pieces = [piece for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]
            for piece in pieces:
                out += self.piece(piece)
        return out


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(partial(map, BacktrackingEncoder(path).word), spaces=False)


@lru_cache(maxsize=2)
def _offset_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens, each followed by a space, and where each begins."""
    raw = [(t + " ").encode() for t in BacktrackingEncoder(path).tokens]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.append(0, np.cumsum([len(t) for t in raw]))


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i, j in slices(b.column("text")):
            ids, at = _encoder(path)(b.column("text").slice(i, j - i))
            yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(i, j - i), packed(ids, at)], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    data, begins = _offset_table(path)
    for b in batches:
        for i, j in slices(b.column("ids")):
            column = b.column("ids").slice(i, j - i)
            ids = unpacked(column, np.dtype(np.uint32))
            sizes = begins[ids + 1] - begins[ids]
            text = data[spread(begins[ids], sizes)]
            n = np.diff(np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]) // 4
            ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(n))]
            keep = np.ones(len(text), dtype=bool)
            keep[ends[1:][n > 0] - 1] = False  # the space after a text's last token
            at = (ends - np.append(0, np.cumsum(n > 0))).astype(np.int32)
            texts = pa.Array.from_buffers(pa.string(), j - i, [None, pa.py_buffer(at), pa.py_buffer(text[keep])])
            yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(i, j - i), column, texts], ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's tokens as little-endian unsigned 32-bit integers."""
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, path=path), "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Adds ``decoded``: the tokens' texts with single spaces between them."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decode, path=path), "doc_id long, ids binary, decoded string")


def documents_as_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path("word_bpe_49k.json")
    coded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
