"""Which fixed-length strings of a text occur twice, from its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


WORD = 8
SORTED = 32


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Positions of ``text`` sorted by at least ``depth`` bytes from there (zeros follow the end).

    Also, for 8, 16, 32, ... bytes, whether each position differs in them from the one before.
    """
    n, step = len(text), WORD
    padded = np.concatenate((text, np.zeros(WORD, np.uint8))).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(WORD):
        key = (key << np.uint64(8)) | padded[k: k + n]
    borders = []
    while True:
        order = np.argsort(key)
        ordered = key[order]
        differs = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        borders.append((step, differs))
        if step >= depth or differs.all():
            return order, borders
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(differs) - 1
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        step *= 2


def occurs_twice(text: np.ndarray, length: int) -> np.ndarray:
    """For each position, whether the ``length`` bytes (16 or more) from there also start at another one.

    Byte 0 ends a passage: answers hold for strings without it. Neighbours in suffix
    order are told apart by common prefixes of increasing length: each border found at
    one length is extended backwards by every byte, which gives the borders of the
    next. Borders up to ``SORTED`` bytes are already known from sorting. The search
    stops at ``length``; neighbours without a border by then agree on that many bytes.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, bool)
    order, borders = suffix_order(text, length)
    known = [x for x in borders if x[0] <= min(SORTED, length)]
    step, border = known[-1]
    # only the longest common prefixes so far can lead to longer ones
    fresh = np.flatnonzero(border & ~known[-2][1]) if len(known) > 1 else np.flatnonzero(border)
    border = np.append(border, True)
    last = text[order - 1]
    sizes = np.bincount(text, minlength=256)
    first = np.cumsum(sizes) - sizes
    letters = np.flatnonzero(sizes[1:]) + 1
    # the row reached from each row by each byte in front
    reached = np.zeros((len(letters), n + 1), np.int32)
    for rows, letter in zip(reached, letters, strict=True):
        np.cumsum(last == letter, out=rows[1:])
        rows += first[letter]
    for _ in range(length - step):
        if not len(fresh):
            break
        rows = reached[:, fresh].ravel()
        fresh = np.unique(rows[~border[rows]])
        border[fresh] = True
    twice = np.zeros(n, bool)
    twice[order] = ~border[:-1] | ~border[1:]
    return twice
