"""Models over sequences, worked through in blocks, against plain passes over whole texts with made-up scores."""

from __future__ import annotations

import numpy as np
import pytest

from rmaledger.llm.language import _label_words
from rmaledger.llm.quality import _carried, _marginals

OFFSETS = np.array([0, 3000, 3001, 3001, 3050, 9000])


def _best_path(scores: np.ndarray, price: float) -> list[int]:
    value, back = np.zeros(scores.shape[1]), []
    for row in scores:
        moved = value[:, None] - price * (1 - np.eye(len(value)))
        back.append(moved.argmax(axis=0))
        value = moved.max(axis=0) + row
    path = [int(value.argmax())]
    for step in back[:0:-1]:
        path.append(int(step[path[-1]]))
    return path[::-1]


@pytest.mark.parametrize("price, block", [(2.0, 1024), (12.0, 1024), (500.0, 64), (12.0, 1)])
def test_languages_follow_the_best_path_through_whole_texts(price, block):
    pick = np.random.default_rng(1)
    scores, index = pick.normal(size=(500, 4)), pick.integers(0, 500, OFFSETS[-1])
    want = [x for a, b in zip(OFFSETS[:-1], OFFSETS[1:]) if a < b for x in _best_path(scores[index[a:b]], price)]
    assert _label_words(scores, index, OFFSETS, price, block).tolist() == want


@pytest.mark.parametrize("stay", [0.5, 3.0, 12.0])
def test_lines_weigh_all_lines_of_whole_texts(stay):
    offsets = OFFSETS[OFFSETS != 3001].tolist()
    offsets = np.array(sorted({*offsets, 3001}))
    scores, moves = np.random.default_rng(2).normal(size=offsets[-1]), np.array([[stay, 0.0], [-0.3, stay]])
    good, expected = _marginals(scores, moves, offsets)
    sums = np.zeros((2, 2))
    for a, b in zip(offsets[:-1], offsets[1:]):
        ahead, behind = np.zeros((b - a, 2)), np.zeros((b - a, 2))
        own = np.stack([np.zeros(b - a), scores[a:b]], axis=1)
        ahead[0] = own[0]
        for k in range(1, b - a):
            ahead[k] = own[k] + np.logaddexp(ahead[k - 1, 0] + moves[0], ahead[k - 1, 1] + moves[1])
        for k in range(b - a - 2, -1, -1):
            after = own[k + 1] + behind[k + 1]
            behind[k] = np.logaddexp(moves[:, 0] + after[0], moves[:, 1] + after[1])
            joint = ahead[k][:, None] + moves + after
            sums += np.exp(joint - np.logaddexp.reduce(joint, axis=None))
        both = ahead + behind
        assert np.allclose(good[a:b], np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1])), atol=1e-7)
    assert np.allclose(sums, expected, rtol=1e-6)
    assert np.allclose(_carried(scores, moves, offsets, 7), _carried(scores, moves, offsets, 10_000), atol=1e-6)
