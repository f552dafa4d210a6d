"""Periodic runs against a search of every period."""

import random

import numpy as np

from quitanda.llm.runs import find_runs, periodic_runs
from quitanda.llm.words import mix


def every_run(words, shortest=12):
    """Maximal stretches for every period; of equal stretches the one with the smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(shortest, 2 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e, q) for (s, e), q in found.items())


def made_up_texts(rng):
    """Texts of few words with repetitions inside repetitions."""
    kinds, size, out = rng.choice([1, 2, 2, 3, 50]), rng.choice([0, 5, 40, 150, 500]), []
    while len(out) < size:
        part = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 5, 11, 30, 60]))]
        if out and rng.random() < 0.3:
            at = rng.randrange(len(out))
            part = out[at : at + rng.randrange(1, 150)]
        if rng.random() < 0.4:
            part = (part[:3] * rng.randrange(1, 40))[:-1] or part
        out += part * rng.choice([1, 1, 2, 3, 7])
    return out[:size]


def test_all_runs_are_found():
    fibonacci, before = [0, 1], [0]
    while len(fibonacci) < 700:
        before, fibonacci = fibonacci, fibonacci + before
    thue_morse = [i.bit_count() % 2 for i in range(1024)]
    out_of_step = ([0, 1] * 40 + [0]) * 6
    rng = random.Random(3)
    cases = [[fibonacci, thue_morse, [1] * 500, out_of_step], *([made_up_texts(rng) for _ in range(4)] for _ in range(60))]
    n = 0
    for texts in cases:
        at = np.append(0, np.cumsum([len(x) for x in texts]))
        hashes = mix(np.array(sum(texts, []), dtype=np.uint64) + np.uint64(1))
        want = sorted((s + o, e + o, q) for x, o in zip(texts, at.tolist()) for s, e, q in every_run(x))
        assert sorted(map(tuple, find_runs(hashes, at).tolist())) == want
        n += len(want)
    assert n > 500


def test_texts_lose_their_repetitions(spark):
    once, line = "a b  c\td", "x " * 13
    rows = [(1, "start " + " ".join(["p q r s"] * 4) + " end"), (1, line + "y"), (2, None), (3, ""), (4, once), (None, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect()), key=repr)
    assert got == sorted([(1, "start p q r s end", [(1, 16, 4)]), (1, "x y", [(0, 13, 1)]), (2, "", []), (3, "", []), (4, once, []), (None, "", [])], key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0
