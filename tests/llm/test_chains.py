"""Label probabilities of short chains against all labellings, on made-up scores."""

from itertools import product

import numpy as np

from quitanda.llm.languages import forward_backward


def test_forward_backward_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    for length, labels in ((1, 3), (2, 2), (5, 3)):
        scores, moves = rng.normal(0, 2, (length, 4, labels)), rng.normal(0, 1, (labels, labels))
        found, expected = forward_backward(scores, moves)
        of_words, of_moves = np.zeros_like(scores), np.zeros_like(moves)
        for chain in range(4):
            paths = list(product(range(labels), repeat=length))
            weights = np.exp([sum(scores[t, chain, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
            for path, share in zip(paths, weights / weights.sum()):
                for t, y in enumerate(path):
                    of_words[t, chain, y] += share
                for a, b in zip(path, path[1:]):
                    of_moves[a, b] += share
        assert np.allclose(found, of_words) and np.allclose(expected, of_moves)
