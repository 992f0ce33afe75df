"""BagMinHash signatures: the chance that two agree in a component is the weighted Jaccard similarity.

The weights are how often an element occurs. An element's weight axis is cut into dyadic ranges
``[0,1), [1,2), [2,4), ...``, each with a Poisson process of its own whose points carry a time, a place in
the range and a component. A bag sees the points that lie below its weight; a component keeps its first
point. Times are made in order and an element stops as soon as its next point is later than all that the
bag has kept, so a bag costs about as much as its signature, however heavy its elements are.
"""

from __future__ import annotations

import numpy as np

from tarmac.llm.perfect_hash import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, bags: int, size: int) -> np.ndarray:
    """``(bags, size)`` 32-bit values for the distinct ``elements`` of each owner, owners ascending.
    An empty bag has zeros."""
    levels = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    row = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    limit, bag = weights[row].astype(float), owner[row]
    with np.errstate(over="ignore"):
        state = mix(elements[row] + (level.astype(np.uint64) + np.uint64(1)) * _STEP)
        first = np.full(bags * size, np.inf)
        kept = np.zeros(bags * size, np.uint32)
        time = np.zeros(len(row))
        while len(state):
            state = state + _STEP
            draw = mix(state)
            time = time - np.log(_uniform(draw)) / width
            other = mix(draw ^ _STEP)
            seen = low + _uniform(other) * width < limit
            at = bag * size + (mix(other) % np.uint64(size)).astype(np.int64)
            new = np.flatnonzero(seen & (time < first[at]))
            new = new[np.argsort(-time[new], kind="stable")]  # the earliest is written last
            first[at[new]] = time[new]
            kept[at[new]] = (draw[new] >> np.uint64(32)).astype(np.uint32)
            latest = first.reshape(bags, size).max(axis=1)
            live = time < latest[bag]
            state, time, low, width, limit, bag = (x[live] for x in (state, time, low, width, limit, bag))
    return kept.reshape(bags, size)
