"""An FM-index over a sequence of symbols: search phrases from their last symbol, then locate them."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by prefix doubling. Symbol 0 separates passages:
    each occurrence sorts as a symbol of its own, so comparisons end there."""
    apart = symbols == 0
    rank = symbols.astype(np.int64) + int(apart.sum())
    rank[apart] = np.arange(int(apart.sum()))
    n, step = len(symbols), 0
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order] if not step else key[order]
        fresh = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        step = max(1, 2 * step)
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")


class WaveletMatrix:
    """Ranks of symbols in a sequence, one level of counted bits for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            counts = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each pair, how often the symbol occurs before the end."""
        begins = np.zeros_like(ends)
        for bit, counts, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            ends = np.where(one, zeros + counts[ends], ends - counts[ends])
            begins = np.where(one, zeros + counts[begins], begins - counts[begins])
        return ends - begins


class FmIndex:
    """Index of a non-empty sequence of symbols from 1 up, where 0 separates passages."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        # a walk towards the front of a passage always meets a sampled suffix before the separator
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.position = sampled, np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end row of the suffixes that begin with each phrase.

        ``phrases`` holds a phrase per row, aligned at the right end.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[on, -back]
            known = (symbol > 0) & (symbol < len(self.before) - 1)
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on] = self.before[symbol] + self.ranks.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.ranks.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix at each row."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[on]]
            rows[on] = self.before[symbol] + self.ranks.rank(symbol, rows[on])
            steps[on] += 1
        return self.position[rows] + steps
