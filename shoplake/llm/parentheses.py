"""A tree as balanced parentheses: each node opens where it is first met and closes after its last descendant."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class BalancedParentheses:
    """``opens`` is true for an opening parenthesis, false for a closing one.

    The excess (opened minus closed so far) is kept as its least value in each block,
    in each pair of blocks, in each pair of pairs and so on.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = -(-len(opens) // BLOCK)
        padded = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        padded[: len(opens)] = self.excess
        self.least = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            self.least.append(np.minimum(below, np.append(below[1:], below[-1]))[::2])
        leaves = opens & ~np.append(opens[1:], True)
        self.leaves = np.concatenate(([0], np.cumsum(leaves)))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``at`` are closed: the next place with less excess than there."""
        wanted = self.excess[at] - 1
        found = np.full(len(at), -1)
        place, left = at.copy(), np.arange(len(at))
        # the rest of the own block
        while len(left):
            place[left] += 1
            left = left[place[left] % BLOCK != 0]
            hit = self.excess[np.minimum(place[left], len(self.excess) - 1)] == wanted[left]
            found[left[hit]] = place[left[hit]]
            left = left[~hit]
        left = np.flatnonzero(found < 0)
        block, level = place[left] // BLOCK, np.zeros(len(left), np.int64)
        # up to the first range that falls so low, and down to its first block that does
        rising = np.ones(len(left), bool)
        while rising.any():
            for k in np.unique(level[rising]):
                own = rising & (level == k)
                low = self.least[k][block[own]] <= wanted[left[own]]
                done = np.flatnonzero(own)[low]
                rising[done] = False
                on = np.flatnonzero(own)[~low]
                block[on] += 1
                even = on[(block[on] % 2 == 0) & (k + 1 < len(self.least))]
                block[even] //= 2
                level[even] += 1
        for k in range(len(self.least) - 1, 0, -1):
            own = level == k
            block[own] *= 2
            block[own] += self.least[k - 1][block[own]] > wanted[left[own]]
            level[own] -= 1
        start = block * BLOCK
        for step in range(BLOCK):
            place = np.minimum(start + step, len(self.excess) - 1)
            hit = (found[left] < 0) & (self.excess[place] == wanted[left])
            found[left[hit]] = place[hit]
        return found

    def leaves_within(self, at: np.ndarray, close: np.ndarray) -> np.ndarray:
        """How many nodes without children lie in each subtree: the pairs () from its opening to its closing."""
        return self.leaves[close] - self.leaves[at]
