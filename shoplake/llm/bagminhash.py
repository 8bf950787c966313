"""BagMinHash signatures: equal places of two signatures estimate the weighted Jaccard similarity.

Every element sends points, at exponential distances, to random places of the
signature; a place keeps its nearest point. An element of weight w takes part with
one Poisson process for each of the weight intervals (0, 1], (1, 2], (2, 4], ...
that it reaches into. Points of the last interval carry a weight of their own and
only count up to w. A process ends once it is past every place's nearest point,
so most elements send a single point.
"""

from __future__ import annotations

import numpy as np

from shoplake.llm.words import mix

STEP = np.uint64(0x9E3779B97F4A7C15)
UNIT = 2.0**-53


POINTS = 1 << 14  # about how many points are sent at a time


def signatures(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, texts: int, places: int) -> np.ndarray:
    """Signatures of many texts, one row each; a text without elements has only infinite places.

    ``elements`` are the distinct 64-bit elements of each text, with whole
    ``weights`` from 1 up and the number of their ``text``. A signature depends on
    its own text alone, to the last bit.
    """
    nearest = np.full(texts * places, np.inf)
    # one process for each element and weight interval
    intervals = np.ceil(np.log2(weights)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(elements)), intervals)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    length = np.maximum(low, 1)
    reach, text = (weights[owner] - low).astype(np.uint64), text[owner]
    process = mix(elements[owner] + level.astype(np.uint64) * STEP)
    arrived, sent = np.zeros(len(owner)), 0
    while len(process):
        count = min(places, POINTS // len(process) + 1)
        points = mix(process[:, None] + np.arange(sent + 1, sent + count + 1, dtype=np.uint64) * STEP)
        at = -np.log1p(-(points >> np.uint64(11)).astype(np.float64) * UNIT) / length[:, None]
        at[:, 0] += arrived
        np.cumsum(at, axis=1, out=at)
        points = mix(points ^ STEP)
        place = ((points & np.uint64(0xFFFFFFFF)) * np.uint64(places)) >> np.uint64(32)
        weight = ((points >> np.uint64(32)) * length[:, None].astype(np.uint64)) >> np.uint64(32)
        counts = weight < reach[:, None]
        place = place.astype(np.int64) + text[:, None] * places
        np.minimum.at(nearest, place[counts], at[counts])
        arrived, sent = at[:, -1], sent + count
        on = arrived < nearest.reshape(texts, places).max(axis=1)[text]
        process, length, reach, text, arrived = process[on], length[on], reach[on], text[on], arrived[on]
    return nearest.reshape(texts, places)
