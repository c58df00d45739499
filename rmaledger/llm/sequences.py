"""Many sequences of different lengths, worked through step by step at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Sequences:
    """Sequences that lie one after another in an array, `lengths[k]` items each.

    They are ordered by length, so those still running at a step come first.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = starts[self.order], lengths[self.order]
        self.steps = int(lengths.max()) if len(lengths) else 0
        self.running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(self.steps), side="right")

    def forward(self) -> Iterator[tuple[int, np.ndarray]]:
        """(number of running sequences, positions of their items) of each step."""
        for step in range(self.steps):
            n = self.running[step]
            yield n, self.starts[:n] + step

    def backward(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """As forward, from the last step to the first; and which sequences have a next item."""
        for step in range(self.steps - 1, -1, -1):
            n = self.running[step]
            yield n, self.starts[:n] + step, self.lengths[:n] > step + 1


def blocks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences into blocks of at most `size` items: their starts, lengths, and whether each continues the one before it."""
    parts = -(-np.diff(offsets) // size)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(offsets[:-1], parts) + number * size
    return start, np.minimum(size, np.repeat(offsets[1:], parts) - start), number > 0
