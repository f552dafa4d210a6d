"""Phrase scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quitanda.llm.collocations import collocations


def expected(rows, longest, least, keep):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in found.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * n[q := p[i : i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:keep], 1)]
    return sorted(out)


def made_up_texts():
    """Texts of few words, so that many phrases repeat; languages share words and one is named like a word."""
    rng, rows = random.Random(8), [(None, "en"), ("", None), ("A a a A", "en"), (" \t ", "xx"), ("!?", None)]
    for k in range(400):
        lang = rng.choice(["en", "de", None, ""])
        words = [rng.choice(["en", "de", "The", "ÉTÉ", "été", "new york", "c,", "d\n", f"w{rng.randrange(30)}"]) for _ in range(rng.randrange(40))]
        rows.append((" ".join(words), lang))
    return rows + [("hot phrase of many copies", "en")] * 200


@pytest.mark.parametrize("longest, shards", [(3, 2), (4, 3)])
def test_scores_match_plain_counts(spark, longest, shards):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "text string, lang string, n long")
    got = sorted(map(tuple, collocations(docs, longest=longest, keep=60, shards=shards).collect()))
    assert got == expected(rows, longest, 10, 60)
    assert len(got) > 100


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
