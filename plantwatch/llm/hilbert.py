"""Positions of points along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (coordinates of ``bits`` bits) along the curve.

    Points next to each other on the curve are next to each other in space.  The
    coordinates are turned step by step into the curve's own, highest bit first
    (Skilling's transform), and their bits are then interleaved.  Coordinates
    times ``bits`` must not exceed 63.
    """
    x = cells.astype(np.int64).T.copy()
    count = len(x)
    for bit in range(bits - 1, 0, -1):
        one = np.int64(1 << bit)
        for k in range(count):
            set_here = (x[k] & one) != 0
            swap = np.where(set_here, 0, (x[0] ^ x[k]) & (one - 1))
            x[0] ^= np.where(set_here, one - 1, swap)
            x[k] ^= swap
    for k in range(1, count):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for k in range(count):
            keys = (keys << 1) | ((x[k] >> bit) & 1)
    return keys
