"""Language of every word and text, by a linear-chain conditional random field.

Each line is a chain of words. A word's score for a language adds up learned weights of its beginnings, its
endings, its letter n-grams and the word itself (a lexicon entry); learned transitions tell how likely a
writer is to change the language between two words. Forward-backward sums over all labellings give each
word's probabilities, so that text which switches between languages is labelled word by word. A text's
language is the one with the most expected words; its score is that language's share of them. Longer words, and lines
written without spaces, count as consecutive words of at most ``LETTERS`` characters, so that every letter is read.

The model is trained on about ``TRAINING_TEXTS`` labelled texts, and on at most four times as many chains of them.
Both are drawn by language, so that rare languages are learned too. As corpora label whole texts, the texts'
lines also serve as building blocks of mixed lines, from which the transitions are learned. Words without a
letter say nothing. A text without letters, empty or null, is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.tokens import SLOTS
from quitanda.llm.words import Words, distinct_sorted, find_words, mix, slices, spread

TRAINING_TEXTS = 2000
UNKNOWN = "und"
_BUCKETS = 1 << 18
_CHAIN = 64
LETTERS = 12


def in_parts(words: Words) -> Words:
    """The words, with those of more than ``LETTERS`` characters cut into consecutive parts."""
    long = np.flatnonzero(words.ends - words.starts > LETTERS)
    size = (words.ends - words.starts)[long]
    at = spread(words.starts[long], size)
    begins = (words.data[at] & 0xC0) != 0x80  # first byte of a character
    before = np.append(0, np.cumsum(begins))
    place = before[:-1] - np.repeat(before[np.cumsum(size) - size], size)
    cuts = at[begins & (place > 0) & (place % LETTERS == 0)]
    starts, ends = np.sort(np.append(words.starts, cuts)), np.sort(np.append(words.ends, cuts))
    return Words(words.data, words.text_at, starts, ends, np.searchsorted(starts, words.text_at))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words of at most ``LETTERS`` characters, one row each, and which of them count. Words without letters have none."""
    words = [w.lower().replace("i\u0307", "i") for w in words]  # one letter for each, also for a capital dotted I
    letters = np.array(words, dtype=f"U{LETTERS}").reshape(-1, 1).view(np.uint32).reshape(len(words), LETTERS)
    letters = np.where(_is_letter(letters), letters, 0).astype(np.uint64)
    # Letters move to the left, over the signs between them.
    letters = np.take_along_axis(letters, np.argsort(letters == 0, axis=1, kind="stable"), axis=1)
    size = (letters > 0).sum(axis=1)
    found, used = [], []

    def add(kind: int, columns: list[np.ndarray], there: np.ndarray) -> None:
        h = np.full(len(words), kind, dtype=np.uint64)
        for c in columns:
            h = h * np.uint64(0x100000001B3) ^ c
        found.append(mix(h) % np.uint64(_BUCKETS))
        used.append(there)

    at = np.arange(len(words))
    for n in (1, 2, 3):
        add(n, [letters[:, k] for k in range(n)], size >= n)
        add(3 + n, [letters[at, np.maximum(size - 1 - k, 0)] for k in range(n)], size >= n)
    for n in (2, 3):
        for i in range(LETTERS - n + 1):
            add(5 + n, [letters[:, i + k] for k in range(n)], size >= i + n)
    add(9, list(letters.T), size > 0)
    return np.stack(found, axis=1).astype(np.int64), np.stack(used, axis=1)


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _is_letter(code: np.ndarray) -> np.ndarray:
    return _letter_table()[code]


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected moves, for chains of equal length: ``scores`` is length x chains x labels."""
    potential = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(potential), np.ones_like(potential)
    ahead[0] = potential[0] / potential[0].sum(axis=1, keepdims=True)
    for t in range(1, len(scores)):
        ahead[t] = (ahead[t - 1] @ step) * potential[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(len(scores) - 2, -1, -1):
        after = back[t + 1] * potential[t + 1]
        back[t] = after @ step.T
        weight = 1 / np.einsum("nk,nk->n", ahead[t], back[t])
        expected += step * ((ahead[t] * weight[:, None]).T @ after)
        back[t] /= back[t].sum(axis=1, keepdims=True)
    found = ahead * back
    return found / found.sum(axis=2, keepdims=True), expected


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray  # features x labels
    moves: np.ndarray  # labels x labels
    _keys: np.ndarray | None = field(default=None, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"labels": self.labels, "weights": self.weights, "moves": self.moves, "_keys": None, "_scores": None}

    def score(self, words: list[str]) -> np.ndarray:
        """Scores of distinct words for each label, and last whether the word has a letter."""
        out = np.empty((len(words), len(self.labels) + 1), dtype=np.float32)
        for i in range(0, len(words), 1 << 14):
            which, used = features(words[i : i + (1 << 14)])
            out[i : i + len(which), :-1] = np.einsum("nfk,nf->nk", self.weights[which], used.astype(np.float32))
            out[i : i + len(which), -1] = [any(map(str.isalpha, w)) for w in words[i : i + (1 << 14)]]
        return out

    def score_hashed(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Scores of all words of a text column; those seen before come from memory."""
        if self._keys is None:
            self._keys, self._scores = np.zeros(SLOTS // 4, np.uint64), np.zeros((SLOTS // 4, len(self.labels) + 1), np.float32)
        slots = (keys % np.uint64(len(self._keys))).astype(np.int64)
        new = np.flatnonzero(self._keys[slots] != keys)
        out = self._scores[slots]
        if len(new):
            distinct, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            spans = zip(starts[new[first]].tolist(), ends[new[first]].tolist())
            scores = self.score([data[i:j].tobytes().decode() for i, j in spans])
            out[new] = scores[which]
            slots = (distinct % np.uint64(len(self._keys))).astype(np.int64)
            self._keys[slots], self._scores[slots] = distinct, scores
        return out


def shares(counts: dict[str, int], most: int) -> dict[str, float]:
    """How many items of each language to draw, ``most`` in all: half of them in equal parts, the others by what is left."""
    total = sum(counts.values())
    if total <= most:
        return dict(counts)
    equal = {lang: min(n, most / (2 * len(counts))) for lang, n in counts.items()}
    rest = (most - sum(equal.values())) / (total - sum(equal.values()))
    return {lang: equal[lang] + rest * (n - equal[lang]) for lang, n in counts.items()}


def train(texts: list[str], langs: list[str], passes: int = 6, seed: int = 3) -> Model:
    """Fit weights and transitions by stochastic gradient steps on the likelihood of labelled chains."""
    labels = sorted(set(langs)) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    vocabulary: dict[str, int] = {}
    chains: list[tuple[list[int], list[int]]] = []
    for text, lang in zip(texts, langs):
        words = [vocabulary.setdefault(w, len(vocabulary)) for x in text.split() for w in (x[i : i + LETTERS] for i in range(0, len(x), LETTERS))]
        chains += [(words[i : i + _CHAIN], [labels.index(lang)] * len(words[i : i + _CHAIN])) for i in range(0, len(words), _CHAIN)]
    by_label: dict[int, list[int]] = {}
    for i in rng.permutation(len(chains)).tolist():
        by_label.setdefault(chains[i][1][0], []).append(i)
    share = shares({label: len(found) for label, found in by_label.items()}, 4 * TRAINING_TEXTS)
    chosen = [i for label, found in by_label.items() for i in found[: max(1, int(share[label]))]]
    chains = [chains[i] for i in rng.permutation(chosen)] if chosen else []
    # Lines that change the language once: half of one chain and half of another.
    order = rng.permutation(len(chains))[: len(chains) // 4]
    for i, j in zip(order, np.roll(order, 1)):
        (a, la), (b, lb) = chains[i], chains[j]
        chains.append((a[: len(a) // 2] + b[len(b) // 2 :], la[: len(a) // 2] + lb[len(b) // 2 :]))
    chains = [c for c in chains if len(c[0]) > 1]

    k = len(labels)
    model = Model(labels, np.zeros((_BUCKETS, k), np.float32), np.zeros((k, k)))
    words = list(vocabulary)
    parts = [features(words[i : i + (1 << 14)]) for i in range(0, len(words), 1 << 14)]
    if not chains or k < 2:
        return model
    which, used = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.float32)
    squares, move_squares = np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1.0)
    by_size: dict[int, list[int]] = {}
    for i, (w, _) in enumerate(chains):
        by_size.setdefault(len(w), []).append(i)
    groups = [g[i : i + 64] for g in by_size.values() for i in range(0, len(g), 64)]
    for _ in range(passes):
        for g in rng.permutation(len(groups)):
            w = np.array([chains[i][0] for i in groups[g]]).T
            y = np.eye(k)[np.array([chains[i][1] for i in groups[g]]).T]
            scores = np.einsum("nfk,nf->nk", model.weights[which[w.ravel()]], used[w.ravel()]).reshape(*w.shape, k)
            found, moves = forward_backward(scores.astype(np.float64), model.moves)
            slope = ((y - found) / len(groups[g])).reshape(-1, k).astype(np.float32)
            at = which[w.ravel()][used[w.ravel()] > 0]
            rows = np.repeat(np.arange(len(slope)), (used[w.ravel()] > 0).sum(axis=1))
            touched, into = np.unique(at, return_inverse=True)
            step = np.stack([np.bincount(into, weights=slope[rows, c], minlength=len(touched)) for c in range(k)], axis=1).astype(np.float32)
            squares[touched] += step**2
            model.weights[touched] += 0.1 * step / np.sqrt(squares[touched])
            move_step = (np.einsum("tni,tnj->ij", y[:-1], y[1:]) - moves) / len(groups[g])
            move_squares += move_step**2
            model.moves += 0.1 * move_step / np.sqrt(move_squares)
    return model


def _label_words(model: Model, scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probabilities of every word; chains begin at ``at``. Chains run side by side, longest first."""
    out = np.empty(scores.shape)
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    i = 0
    while i < len(order) and sizes[order[i]]:
        # Chains of nearly one length share a block; a shorter chain is filled up with words that say nothing.
        longest = sizes[order[i]]
        j = i + int(np.searchsorted(-sizes[order[i:]], -(longest * 3 // 4), side="right"))
        j = min(j, i + max(1, (1 << 19) // longest))
        chosen = order[i:j]
        t = np.arange(longest)[:, None]
        inside = t < sizes[chosen]
        where = np.where(inside, at[chosen] + t, 0)
        block = np.where(inside[:, :, None], scores[where], 0.0)
        found, _ = forward_backward(block, model.moves)
        out[where[inside]] = found[inside]
        i = j
    return out


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    names = pa.array([*model.labels, UNKNOWN])
    for b in batches:
        for i, j in slices(b.column("text"), 2 << 20):
            words = in_parts(find_words(b.column("text").slice(i, j - i)))
            scores = model.score_hashed(words.data, words.starts, words.ends, words.hashes())
            scores, says = scores[:, :-1], scores[:, -1] > 0
            breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))
            at = distinct_sorted(np.sort(np.append(words.word_at, breaks)))
            found = _label_words(model, scores, at) * says[:, None]
            totals = np.concatenate([np.zeros((1, len(model.labels))), np.cumsum(found, axis=0)])
            counts = totals[words.word_at[1:]] - totals[words.word_at[:-1]]
            n = np.diff(np.append(0, np.cumsum(says))[words.word_at])
            best = np.where(n > 0, counts.argmax(axis=1), len(model.labels))
            score = np.where(n > 0, np.clip(counts.max(axis=1) / np.maximum(n, 1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(i, j - i), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])


def fit(labelled: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """Train on a sample of about ``most`` rows with ``text`` and ``lang``, drawn by language."""
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = shares(counts, most)
    sample = known.sampleBy("lang", {lang: min(1.0, share[lang] / n) for lang, n in counts.items()}, seed=11).collect()
    return train([r.text for r in sample], [r.lang for r in sample])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _predict(batches, shared.value), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the fifth of them that is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = predict(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
