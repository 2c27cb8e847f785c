"""Positions on a Hilbert curve through a grid of any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of every grid cell (row of ``bits``-bit coordinates) on the curve; columns x bits may reach 63.

    Level by level, from the coarsest, each coordinate's bit tells how the finer bits are mirrored or swapped;
    undoing that and Gray-decoding the bits leaves the position.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            x[i] ^= swapped if i else 0
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= parity
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> level & 1
    return key
