"""Pair replacement within a shard, on made-up token ids."""

import numpy as np

from quitanda.llm import grammar


def _pairs_left(symbols, at):
    """Occurrences of each pair of neighbours inside a document, those that overlap counted once."""
    counts, last = {}, {}
    ends = set(at.tolist())
    for i in range(len(symbols) - 1):
        pair = (int(symbols[i]), int(symbols[i + 1]))
        if i + 1 not in ends and last.get(pair) != i - 1:
            counts[pair], last[pair] = counts.get(pair, 0) + 1, i
    return counts


def test_passages_that_repeat_a_few_times_are_replaced():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 1 << 20, 40)
    documents = [np.append(rng.integers(0, 1 << 20, 4000), passage) for _ in range(20)]
    ids, at = np.concatenate(documents), np.cumsum([0] + [len(d) for d in documents])
    symbols, symbol_at, rules, first_rule = grammar.compress(ids, at)
    assert (grammar.expand(symbols, rules, first_rule) == ids).all()
    assert len(symbols) == len(ids) - 20 * 39
    assert max(_pairs_left(symbols, symbol_at).values()) <= grammar.LEAST


def test_one_repeated_token_and_empty_shards():
    for n in (0, 1, 2, 5000):
        ids = np.full(n, 7)
        symbols, _, rules, first_rule = grammar.compress(ids, np.array([0, n]))
        assert (grammar.expand(symbols, rules, first_rule) == ids).all()
        assert len(symbols) <= 2 * grammar.LEAST + 2
