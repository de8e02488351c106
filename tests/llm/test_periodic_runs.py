"""Periodic runs against a search of every period, over sequences made up for these tests."""

from __future__ import annotations

import random

import numpy as np

from plantwatch.llm.grammar import Grammar
from plantwatch.llm.periodic_runs import collapse_runs, find_runs, run_summary
from plantwatch.llm.words import mix


def _codes(numbers: list[int]) -> np.ndarray:
    return mix(np.array(numbers, dtype=np.uint64) + np.uint64(1))


def _every_period(w: list[int]) -> list[tuple]:
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            begin = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - begin >= max(6, 4 * q):
                found.setdefault((begin, i + q - begin), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_repetitions():
    rng = random.Random(5)
    for _ in range(150):
        sequences = []
        for _ in range(rng.randrange(1, 10)):
            w = []
            for _ in range(rng.randrange(8)):
                part = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randrange(1, 12))]
                w += part * rng.randrange(1, 9) + part[:rng.randrange(len(part))]
            sequences.append(w)
        found = find_runs([_codes(w) for w in sequences])
        assert [list(map(tuple, f.tolist())) for f in found] == [_every_period(w) for w in sequences]


def test_common_extensions():
    rng = random.Random(6)
    for size in (2, 3, 40, 700):
        w = [*(rng.randrange(2) for _ in range(size)), 9]
        pairs = [(a, b) for a in range(0, size, 1 + size // 30) for b in range(a + 1, size + 1, 1 + size // 30)]
        found = Grammar(_codes(w)).common(*np.array(pairs).T)
        for (a, b), n in zip(pairs, found.tolist()):
            assert w[a:a + n] == w[b:b + n] and w[a + n] != w[b + n]


def test_documents(spark):
    rows = [
        (1, "a b c " * 4 + "end"), (2, None), (3, ""), (4, " \n "), (5, "x x x x x"), (6, "x\tx x x x\nx"),
        (6, "x\tx x x x\nx"), (None, "é " * 8 + "y y y y y y y"), (7, " one  two "), (8, "long " * 50_000 + "text"),
    ]
    docs = spark.createDataFrame([(*r, "z", 1) for r in rows], "doc_id long, text string, runs string, id int")
    found = run_summary(collapse_runs(docs))
    got = sorted(((r.doc_id, r.n_runs, r.best and tuple(r.best), r.collapsed) for r in found.collect()), key=str)
    assert got == sorted(
        [
            (1, 1, (0, 12, 3), "a b c end"), (2, 0, None, ""), (3, 0, None, ""), (4, 0, None, ""), (5, 0, None, "x x x x x"),
            (6, 1, (0, 6, 1), "x"), (6, 1, (0, 6, 1), "x"), (None, 2, (0, 8, 1), "é y"), (7, 0, None, "one two"),
            (8, 1, (0, 50_000, 1), "long text"),
        ],
        key=str,
    )
    assert collapse_runs(docs.limit(0)).count() == 0
