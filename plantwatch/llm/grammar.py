"""Exact common extensions within a sequence, by recompression.

Two steps alternate until one symbol is left.  Block compression replaces each
stretch of one repeated symbol by a new symbol.  Pair compression deals all symbols
at random into left and right ones and replaces each left symbol and the right
one after it by a new symbol.  Both depend on the symbols alone, so equal
stretches are cut alike but for their ends.  Two positions are therefore
compared by one symbol or two at each level: up the grammar while they agree, and
down again to the first difference.
"""

from __future__ import annotations

import numpy as np

from plantwatch.llm.words import mix

QUERIES_AT_ONCE = 1 << 20


class Level:
    """One sequence of symbols and the groups that the next level replaces."""

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, blocks: bool):
        self.symbols, self.blocks = symbols, blocks
        self.group = np.cumsum(begins, dtype=np.int32) - 1
        self.first = np.append(np.flatnonzero(begins), len(symbols))

    def left_in_group(self, at: np.ndarray) -> np.ndarray:
        """How many symbols of the group stand from ``at`` on."""
        return self.first[self.group[at] + 1] - at


class Grammar:
    """The levels of a sequence of 64-bit symbols, whose last symbol must occur once only.

    New symbols are 64-bit hashes of what they replace."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        while len(symbols) > 1:
            differs = np.append(True, symbols[1:] != symbols[:-1])
            if not differs.all():
                symbols = self._compress(symbols, differs, blocks=True)
            right = (mix(symbols ^ np.uint64(len(self.levels) + 1)) & np.uint64(1)).astype(bool)
            begins = np.append(True, right[:-1] | ~right[1:])
            if not begins.all():
                symbols = self._compress(symbols, begins, blocks=False)
            else:
                symbols = mix(symbols)  # deals the sides anew

    def _compress(self, symbols: np.ndarray, begins: np.ndarray, blocks: bool) -> np.ndarray:
        level = Level(symbols, begins, blocks)
        self.levels.append(level)
        first, size = level.first[:-1], np.diff(level.first)
        new = symbols[first]
        longer = np.flatnonzero(size > 1)
        other = size[longer].astype(np.uint64) if blocks else symbols[first[longer] + 1]
        new[longer] = mix(mix(new[longer] + np.uint64(blocks)) * np.uint64(3) + other)
        return new

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from positions ``a`` on equal those from ``b`` on, for each pair a < b."""
        parts = [self._common(a[k:k + QUERIES_AT_ONCE], b[k:k + QUERIES_AT_ONCE]) for k in range(0, len(a), QUERIES_AT_ONCE)]
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        begin, a, b = a, a.copy(), b.copy()
        height = np.zeros(len(a), dtype=np.int64)  # the level at which a pair differs
        rising = np.arange(len(a))
        for h, level in enumerate(self.levels):
            if not len(rising):
                break
            x, y = a[rising], b[rising]
            left_x, left_y = level.left_in_group(x), level.left_in_group(y)
            group_x, group_y = level.group[x], level.group[y]
            whole = (level.first[group_x] == x) & (level.first[group_y] == y)
            same = level.symbols[x] == level.symbols[y]
            # Equal symbols within groups: these groups end together, or one goes on and the pair differs.
            step = np.where(whole | ~same, 0, np.minimum(left_x, left_y))
            x, y = x + step, y + step
            differ = ~whole & (~same | (left_x != left_y))
            a[rising], b[rising] = np.where(differ, x, level.group[x]), np.where(differ, y, level.group[y])
            height[rising[differ]] = h
            rising = rising[~differ]
        for h in range(int(height.max(initial=0)) - 1, -1, -1):
            level, down = self.levels[h], np.flatnonzero(height > h)
            x, y = level.first[a[down]], level.first[b[down]]
            same = level.symbols[x] == level.symbols[y]
            step = np.minimum(level.left_in_group(x), level.left_in_group(y)) if level.blocks else 1
            a[down], b[down] = x + same * step, y + same * step
        return a - begin
