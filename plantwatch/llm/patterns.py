"""Packing patterns for a cutting-stock problem, by column generation.

A pattern says how many pieces of each size share one sequence.  The linear
program covers the demand for every size with as few sequences as possible.  It
starts with patterns of one size each.  A knapsack over the sizes' dual prices
finds the pattern that helps most, until none does.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern, by dynamic programming over the filled capacity."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for filled in range(1, capacity + 1):
        fits = np.searchsorted(sizes, filled, side="right")
        value[filled] = value[filled - 1]
        if fits:
            gains = value[filled - sizes[:fits]] + prices[:fits]
            k = int(gains.argmax())
            if gains[k] > value[filled] + 1e-12:
                value[filled], last[filled] = gains[k], k
    pattern, filled = np.zeros(len(sizes)), capacity
    while filled > 0:
        if last[filled] < 0:
            filled -= 1
        else:
            pattern[last[filled]] += 1
            filled -= sizes[last[filled]]
    return float(value[capacity]), pattern


def solve(demand: np.ndarray, sizes: np.ndarray, capacity: int, steps: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """(patterns as columns, fractional number of sequences of each), by the revised
    simplex method.  Stopping after ``steps`` leaves a valid cover that is a little worse."""
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    amounts = inverse @ demand
    for _ in range(steps):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, capacity)
        if worth <= 1 + 1e-7:
            break
        change = inverse @ pattern
        usable = change > 1e-9
        ratios = np.full(len(sizes), np.inf)
        ratios[usable] = np.maximum(amounts[usable], 0) / change[usable]
        out = int(ratios.argmin())
        amounts = amounts - ratios[out] * change
        amounts[out] = ratios[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
        columns[:, out] = pattern
    return columns, np.maximum(amounts, 0)


def whole_patterns(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pattern, number of sequences) pairs that use up ``demand`` (pieces of each size) exactly.

    Amounts of the linear program are rounded down.  What remains is less than
    one sequence for each size; it is packed largest first."""
    columns, amounts = solve(demand.astype(float), sizes, capacity)
    left, out = demand.astype(np.int64).copy(), []
    for k in np.argsort(-amounts):
        pattern = columns[:, k].astype(np.int64)
        used = pattern > 0
        times = min(int(amounts[k] + 1e-6), int((left[used] // pattern[used]).min())) if used.any() else 0
        if times > 0:
            out.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        out.append((pattern, times))
        left -= times * pattern
    return out
