"""An index of a shard's words in which phrases are found from their last word backwards."""

from __future__ import annotations

import numpy as np

#: Every so many suffix positions are stored.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by ranks of prefixes whose length doubles; no two may be equal."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(rank, kind="stable"), 1
    while n and rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[: n - step if step < n else 0] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        step *= 2
    return order


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones: list[np.ndarray] = []  # ones before each place
        self.zeros: list[int] = []
        for level in range(self.bits - 1, -1, -1):
            bit = symbols >> level & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.first = np.searchsorted(self._reordered(symbols), self._reordered(np.arange(1 << self.bits)))

    def _reordered(self, symbols: np.ndarray) -> np.ndarray:
        """The order in which the last level holds the symbols: by their bits from the last."""
        out = np.zeros_like(symbols)
        for level in range(self.bits):
            out = out << 1 | symbols >> level & 1
        return out

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            up = ones[place]
            place = np.where(symbol >> (self.bits - 1 - k) & 1, zeros + up, place - up)
        return place - self.first[symbol]

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it stands before it."""
        symbol = np.zeros_like(place)
        for ones, zeros in zip(self.ones, self.zeros):
            up = ones[place]
            bit = ones[place + 1] - up
            symbol = symbol << 1 | bit
            place = np.where(bit, zeros + up, place - up)
        return symbol, place - self.first[symbol]


class PhraseIndex:
    """FM-index of runs of words. ``words`` are positive numbers, 0 parts the runs and
    stands at the end."""

    def __init__(self, words: np.ndarray):
        parts = np.flatnonzero(words == 0)
        symbols = words + len(parts)
        symbols[parts] = np.arange(len(parts))  # each its own, so no phrase spans two runs
        order = suffix_order(symbols)
        before = words[order - 1]
        self.tree = WaveletMatrix(before)
        self.below = np.searchsorted(np.sort(words), np.arange(1 << self.tree.bits))
        starts = np.concatenate([[True], words[:-1] == 0])
        self.stored = (order % SAMPLE == 0) | starts[order]
        self.position = order[self.stored]
        self.stored_before = np.cumsum(self.stored) - self.stored
        self.size = len(words)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's row and where it starts. Each row of ``phrases``
        ends with its ``lengths`` words."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        known = 1 << self.tree.bits
        for k in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((high > low) & (lengths >= k))
            word = phrases[live, -k]
            high[live[word >= known]] = 0
            live, word = live[word < known], word[word < known]
            low[live] = self.below[word] + self.tree.rank(word, low[live])
            high[live] = self.below[word] + self.tree.rank(word, high[live])
        count = np.maximum(high - low, 0)
        row = np.repeat(np.arange(len(phrases)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        steps = np.zeros(len(row), np.int64)
        while len(walk := np.flatnonzero(~self.stored[place])):
            word, earlier = self.tree.at(place[walk])
            place[walk] = self.below[word] + earlier
            steps[walk] += 1
        return row, self.position[self.stored_before[place]] + steps
