"""Quality rules in a short-circuit cascade.

A document stays if no rule rejects it. The rules run one after another on whole texts, and each sees only
the documents that the rules before it left. Their order decides the work, not the result: on a sample, every
rule's running time and the share of documents it rejects are measured, and the rules with the most
rejections per second go first.

A null or empty text has no words and is rejected. ``doc_id`` must be unique and not null.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.words import Words, distinct_sorted, find_words, slices, span_hashes, window_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Documents on which costs and rejections are measured, about.
SAMPLE_ROWS = 2000


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in characters]] = True
    return out


_IS_SYMBOL, _IS_CAPITAL = _table(SYMBOLS), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_SMALL = _table("abcdefghijklmnopqrstuvwxyz")


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[at])


def _seen_before(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an entry equals an earlier one of its text, and whether it equals any other one."""
    keys = keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, any_other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return earlier, any_other


def word_chars(words: Words) -> np.ndarray:
    """Code points within words."""
    starts_one = (words.data & 0xC0) != 0x80
    blank = np.isin(words.data, np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8))
    return _per_text(starts_one & ~blank, words.text_at)


def lines(words: Words) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(words.data == 0x0A), words.text_at)) + 1


def symbols(words: Words) -> np.ndarray:
    return _per_text(_IS_SYMBOL[words.data], words.text_at)


def duplicate_lines(words: Words) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the text."""
    ends = np.flatnonzero(words.data == 0x0A)
    cuts = distinct_sorted(np.sort(np.concatenate([words.text_at, ends + 1]), kind="stable"))
    starts, stops = cuts[:-1], cuts[1:].copy()
    stops -= words.data[stops - 1] == 0x0A if len(stops) else 0
    full = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops = starts[full], stops[full]
    text = np.searchsorted(words.text_at, starts, side="right") - 1
    earlier, _ = _seen_before(span_hashes(words.data, starts, stops), text)
    return np.bincount(text[earlier], minlength=len(words.text_at) - 1)


def repeated_words(words: Words, length: int = 3) -> np.ndarray:
    """Words that lie in a run of ``length`` words which the text holds more than once."""
    hashes = words.hashes()
    runs = window_hashes(hashes, length)
    text = np.repeat(np.arange(len(words.word_at) - 1), words.counts())
    at = np.flatnonzero(text[: len(runs)] == text[length - 1 :]) if len(runs) else np.zeros(0, dtype=np.int64)
    _, again = _seen_before(runs[at], text[at])
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(length):
        covered[at[again] + k] = True
    return _per_text(covered, words.word_at)


def shouted_words(words: Words) -> np.ndarray:
    """Words of two or more capitals without a small letter."""
    capitals = np.append(0, np.cumsum(_IS_CAPITAL[words.data]))
    small = np.append(0, np.cumsum(_IS_SMALL[words.data]))
    loud = (capitals[words.ends] - capitals[words.starts] > 1) & (small[words.ends] == small[words.starts])
    return _per_text(loud, words.word_at)


Rule = Callable[[Words], np.ndarray]

#: Each rule tells which texts to reject.
RULES: dict[str, Rule] = {
    "few_words": lambda w: w.counts() < MIN_WORDS,
    "repeated_words": lambda w: 100 * repeated_words(w) > 50 * w.counts(),
    "duplicate_lines": lambda w: 100 * duplicate_lines(w) > 50 * lines(w),
    "symbols": lambda w: 100 * symbols(w) > 10 * w.counts(),
    "shouting": lambda w: 100 * shouted_words(w) > 30 * w.counts(),
}


def _costs(batches: Iterator[pa.RecordBatch], rules: dict[str, Rule]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i, j in slices(b.column("text")):
            words = find_words(b.column("text").slice(i, j - i))
            for name, rule in rules.items():
                began = time.thread_time()
                rejected = int(rule(words).sum())
                yield pa.RecordBatch.from_pylist([{"rule": name, "seconds": time.thread_time() - began, "rejected": rejected}])


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by falling number of rejections per second on a sample of the documents."""
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_rows / max(1, rows)), seed=7)
    measured = sample.mapInArrow(partial(_costs, rules=rules), "rule string, seconds double, rejected long")
    rate = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in measured.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


def _cascade(column: pa.Array, rules: list[Rule]) -> np.ndarray:
    """Which rule rejects each text, -1 if none does. A rule sees only the texts that the rules before it left."""
    by = np.full(len(column), -1)
    left = np.arange(len(column))
    for k, rule in enumerate(rules):
        if not len(left):
            break
        rejected = rule(find_words(column.take(pa.array(left))))
        by[left[rejected]] = k
        left = left[~rejected]
    return by


def _judged(
    batches: Iterator[pa.RecordBatch], rules: dict[str, Rule], measures: dict[str, Callable[[Words], np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    names = pa.array([*rules, None], pa.string())
    for b in batches:
        for i, j in slices(b.column("text")):
            column = b.column("text").slice(i, j - i)
            by = _cascade(column, list(rules.values()))
            words = find_words(column) if measures else None
            found = [pa.array(m(words).astype(np.int64)) for m in measures.values()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id").slice(i, j - i), pa.array(by < 0), names.take(pa.array(by % len(names))), *found],
                ["doc_id", "kept", "rejected_by", *measures],
            )


def judge(
    docs: DataFrame, rules: dict[str, Rule] = RULES, measures: dict[str, Callable[[Words], np.ndarray]] | None = None
) -> DataFrame:
    """``doc_id``, ``kept``, ``rejected_by`` (the rule that rejected it first), and ``measures`` of every text, rejected or not."""
    ordered = {name: rules[name] for name in order_rules(docs, rules)}
    measures = measures or {}
    schema = ", ".join(["doc_id long, kept boolean, rejected_by string", *(f"{m} long" for m in measures)])
    return docs.select("doc_id", "text").mapInArrow(partial(_judged, rules=ordered, measures=measures), schema)


def _kept(batches: Iterator[pa.RecordBatch], rules: list[Rule]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i, j in slices(b.column("text")):
            rows = b.slice(i, j - i)
            yield rows.filter(pa.array(_cascade(rows.column("text"), rules) < 0))


def without_poor_documents(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The documents, with all their columns, that no rule rejects."""
    ordered = [rules[name] for name in order_rules(docs, rules)]
    return docs.mapInArrow(partial(_kept, rules=ordered), docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document, with the counts behind the basic rules."""
    measures = {
        "n_words": Words.counts,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": duplicate_lines,
        "n_repeat_words": repeated_words,
    }
    found = judge(spark.read.parquet(f"{folder}/documents.parquet"), measures=measures)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *measures, base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"))
