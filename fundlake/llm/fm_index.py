"""A word-level FM-index over one shard of text, searched for many phrases at once.

The text is a sequence of positive word ids cut into runs by zeros. Suffixes are
sorted, their preceding symbols form the Burrows-Wheeler transform, and a wavelet
tree over that transform answers "how many times does symbol c occur before row i".
Every run start and every ``sample``-th position is stored; other positions are found
by walking back to a stored one. All phrases move through the search together as
NumPy arrays.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in suffix order, by doubling the compared length.

    Each zero counts as a symbol of its own, so no comparison runs past a run's end.
    """
    n = len(text)
    ends = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    span = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-span or None] = rank[span:] + 1 if span < n else 0
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.diff(key[order]) != 0])
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == n - 1:
            return order
        span *= 2


class WaveletTree:
    """Rank queries over a symbol sequence, one bit level at a time from the highest."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        self.symbols = symbols
        current = symbols
        for shift in range(bits - 1, -1, -1):
            ones = (current >> shift) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32)
            zeros = len(current) - int(before[-1])
            self.levels.append((shift, before, zeros))
            current = np.concatenate([current[ones == 0], current[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs in the rows before ``row``, element by element."""
        low = np.zeros_like(row)
        high = row
        for shift, before, zeros in self.levels:
            bit = (symbol >> shift) & 1 == 1
            low = np.where(bit, zeros + before[low], low - before[low])
            high = np.where(bit, zeros + before[high], high - before[high])
        return high - low


class FMIndex:
    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        """``text``: word ids 1..symbols in runs, each run closed by a zero."""
        order = suffix_order(text)
        before = text[order - 1]  # the first position sees the closing zero of the last run
        self.size = len(text)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        self.tree = WaveletTree(before, max(1, int(symbols).bit_length()))
        self.stored = np.where((before == 0) | (order % sample == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of phrases, given as rows of ids padded with zeros on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[live, column]
            live = live[symbol > 0]
            symbol = symbol[symbol > 0]
            low[live] = self.starts[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.starts[symbol] + self.tree.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        found = self.stored[rows]
        rows = rows.copy()
        back = 0
        open_ = np.flatnonzero(found < 0)
        while len(open_):
            back += 1
            symbol = self.tree.symbols[rows[open_]]
            rows[open_] = self.starts[symbol] + self.tree.rank(symbol, rows[open_])
            stored = self.stored[rows[open_]]
            found[open_] = np.where(stored >= 0, stored + back, -1)
            open_ = open_[stored < 0]
        return found
