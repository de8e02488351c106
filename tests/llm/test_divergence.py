"""Source divergence against plain Python over documents made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from plantwatch.llm import divergence
from plantwatch.llm.divergence import source_divergence
from plantwatch.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {k: k + 32 for k in range(65, 91)}


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    docs = [((lang or ""), (source or ""), TERM.findall((text or "").translate(ASCII_LOWER))) for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        seen, counts = Counter(), defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            seen.update(set(terms))
            counts[source].update(terms)
        kept = sorted((t for t in seen if seen[t] >= least), key=str.encode)
        whole = sum(counts.values(), Counter())

        def shares(found):
            total = sum(found[t] for t in kept)
            return [1 + 10**9 * (found[t] + 2) // (total + 2 * len(kept)) for t in kept]

        p, q = {s: shares(counts[s]) for s in counts}, shares(whole)
        for s in counts:
            pairs = [(-sum((x - y) ** 2 // (x + y) for x, y in zip(p[s], p[o])), o.encode(), o) for o in counts if o != s]
            terms = [(-((x - y) ** 2 // (x + y)), t.encode(), t) for t, x, y in zip(kept, p[s], q) if counts[s][t] and x > y]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeÉéß漢", k=rng.randrange(1, 6))) for _ in range(300)] + ["The", "the", "X1y"]
    rows = []
    for k in range(400):
        source = rng.choice(["a", "b", "b", "b", "é", None, "Z"])
        first = 0 if source == "b" else 100
        text = " ".join(rng.choices(words[first:first + 203], k=rng.randrange(40)))
        rows.append((text, rng.choice(["en", "de", None]), source))
    return rows + rows[:5] + [(None, "en", "silent"), ("", "fr", "x"), ("only once", "fr", "y"), ("1 2 3", "it", "z"), ("long " * 90_000, "en", "a")]


@pytest.mark.parametrize("small", [False, True])
def test_every_source(spark, rows, monkeypatch, small):
    if small:  # many ranges and several passes over the texts
        for name, value in (("TERMS_IN_RANGE", 20), ("RANGES_AT_ONCE", 4), ("TERMS_IN_CHUNK", 16)):
            monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "text string, lang string, source string, item string, value int")
    found = source_divergence(docs.repartition(3), least=10, top=10)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10, 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_transducer_ranks():
    rng = random.Random(3)
    for size in (0, 1, 2, 500):
        terms = sorted({"".join(rng.choices("abcé", k=rng.randrange(1, 7))).encode() for _ in range(size)})
        vocabulary = Transducer.from_columns(Transducer.build(terms).to_columns())
        assert [vocabulary.rank(t) for t in terms] == list(range(len(terms)))
        for _ in range(300):
            word = "".join(rng.choices("abcé", k=rng.randrange(7))).encode()
            assert (vocabulary.rank(word) >= 0) == (word in terms)
