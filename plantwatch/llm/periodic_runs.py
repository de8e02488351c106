"""Words that repeat with a period, and texts without the repetitions.

A run is a stretch of words with a smallest period q and at least four times as
long (and six words), which no neighbouring word extends.  Every run holds points
of a grid whose steps follow the period, so comparing each grid point with the word
q places on finds all runs; the number of comparisons grows as n log n.  The few
candidates are extended both ways exactly, by common extensions in a grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.frames import record_batch, texts
from plantwatch.llm.grammar import Grammar
from plantwatch.llm.words import mix, sequence_hashes, word_hashes
from plantwatch.session import ship_package

SHORTEST = 6
TIMES = 4
SEED = 4  # so many words are compared at once
WORDS_AT_ONCE = 400_000
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _joined(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences in one, each before a symbol that occurs once, and their first places."""
    ends = mix(np.arange(1, len(sequences) + 2, dtype=np.uint64) << np.uint64(40))
    parts = [ends[-1:]]
    for sequence, end in zip(sequences, ends):
        parts += [sequence, [end]]
    return np.concatenate(parts).astype(np.uint64), np.cumsum([1, *(len(s) + 1 for s in sequences)])


def _candidates(joined: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where ``SEED`` words stand again one period on.

    A run has that at every place but those less than a period and a seed before
    its end, and the grid's step is so small that one of them is on it."""
    seeds, places, periods = sequence_hashes(joined, SEED), [], []
    for q in range(1, longest // TIMES + 1):
        step = min(2 * q, max(SHORTEST, TIMES * q) - q - SEED + 1)
        count = max(len(seeds) - q, 0)
        found = np.flatnonzero(seeds[:count:step] == seeds[q::step][:-(-count // step)]) * step
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), q))
    if not places:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(sequences: list[np.ndarray]) -> list[np.ndarray]:
    """For each sequence of 64-bit word codes its runs, as rows (start, length, period) in order."""
    none = np.empty((0, 3), dtype=np.int64)
    out = [none] * len(sequences)
    longest = max(map(len, sequences), default=0)
    joined, firsts = _joined(sequences)
    at, _ = _candidates(joined, longest)
    # Most sequences have no candidate; the grammar is built over the others only.
    some = np.unique(np.searchsorted(firsts, at, side="right") - 1)
    some = some[some >= 0]
    if not len(some):
        return out
    joined, firsts = _joined([sequences[k] for k in some])
    at, period = _candidates(joined, longest)
    after = Grammar(joined).common(at, at + period)
    last = len(joined) - 1
    before = Grammar(joined[::-1]).common(last - (at + period - 1), last - (at - 1))
    start, length = at - before, before + after + period
    whole = length >= np.maximum(SHORTEST, TIMES * period)
    # A run is found at several places, and with multiples of its period too.
    runs = np.unique(np.stack([start[whole], length[whole], period[whole]], axis=1), axis=0)
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[new]
    owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    runs[:, 0] -= firsts[owner]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], owner))]
    bounds = np.searchsorted(np.sort(owner), np.arange(len(some) + 1))
    for k, begin, end in zip(some, bounds, bounds[1:]):
        out[k] = runs[begin:end]
    return out


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats: each run keeps its first period, unless another run repeats that."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _groups(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts in groups of bounded size, but for single longer ones."""
    group, size = [], 0
    for text in texts(column):
        if group and size + len(text) > 5 * WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield group


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for group in _groups(batch.column("text")):
            runs = find_runs([word_hashes(text) for text in group])
            counts = np.cumsum([0, *map(len, runs)])
            rows = np.concatenate([*runs, np.empty((0, 3), dtype=np.int64)])
            structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
            yield record_batch(
                kept=batch.column("kept").slice(done, len(group)),
                runs=pa.ListArray.from_arrays(pa.array(counts, pa.int32()), structs),
                collapsed=pa.array([_collapsed(t.split(), r) for t, r in zip(group, runs)], pa.binary()).cast(pa.string()),
            )
            done += len(group)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for each row of ``docs``.

    ``runs`` lists every run by its first word (from 0), length and period;
    ``collapsed`` holds the other words and the first period of each run, joined by
    single spaces.  Words are runs of characters other than ASCII white space.  Null
    and empty texts have no runs and an empty rest.  Each row is judged by itself,
    so repeated rows and rows without an id give one row each.  Words are compared by
    64-bit hashes.
    """
    ship_package(docs.sparkSession)
    given = docs.select(F.struct(F.col(id_col).alias("id")).alias("kept"), F.col(text_col).alias("text"))
    kept = given.schema["kept"].dataType.simpleString()
    found = given.mapInArrow(_collapse, f"kept {kept}, runs array<{RUN}>, collapsed string")
    return found.select(F.col("kept.id").alias(id_col), "runs", "collapsed")


def run_summary(found: DataFrame) -> DataFrame:
    """``found`` by :func:`collapse_runs`, with n_runs and the run of the greatest exponent.

    The exponent is length / period; of equal ones the first run counts, then the one with the shorter period."""
    better = "r.length * best.period > best.length * r.period"  # runs stand in order, so ties keep the first
    best = F.expr(f"aggregate(runs, cast(null as {RUN}), (best, r) -> if(best is null or {better}, r, best))")
    return found.select("*", F.size("runs").cast("long").alias("n_runs"), best.alias("best"))
