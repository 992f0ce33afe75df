"""Positions of points along a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of ``cells`` (integers below ``2**bits``); near places are
    near cells. ``bits`` times the number of columns is at most 63."""
    x = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    # From the coarsest grid to the finest, turn each cell's axes so that the curve stays in one piece.
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for k in range(len(x)):
            upper = (x[k] & q) != 0
            swapped = np.where(upper, 0, (x[0] ^ x[k]) & (q - 1))
            x[0] = np.where(upper, x[0] ^ (q - 1), x[0] ^ swapped)
            x[k] = x[k] ^ swapped if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for b in range(bits - 1, -1, -1):
        for part in x:
            key = key << 1 | ((part ^ turn) >> b & 1)
    return key
