"""Removal of word sequences that also occur earlier in the corpus.

A window is ``length`` consecutive words.  Each window selects one seed: its
word k-gram with the smallest hash (winnowing).  Equal windows select equal
seeds at equal places, so a repeat of ``length`` words or more always shares
one.  A seed extended both ways over all windows that selected it is a run;
texts are thus compared by a seventh as many runs as they have words.

Equal runs are repeats in full, and only the first stays.  Where a seed occurs
in several different runs, as at the edges of a copied passage, the first of
each is compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantwatch.llm.frames import other_columns, record_batch, texts, with_text, written
from plantwatch.llm.words import mix, sequence_hashes, word_hashes, word_starts
from plantwatch.session import ship_package

SEED_WORDS = 8
COLUMNS = ("seed", "run", "id", "row", "begin", "count")
PLACE = ("seed", "run", "id", "row", "begin")
RUNS = "slot long, seed long, run long, id long, row long, begin int, count int, state int"
# States of a run: not yet compared, known to be a repeat, first of its kind
# beside other runs with the same seed.
NEW, REPEATED, EDGE = 0, 1, 2


def text_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Seed hash, run hash, first window and number of windows of each run."""
    words = word_hashes(text)
    whole = sequence_hashes(words, length)
    if not len(whole):
        none = np.empty(0, dtype=np.uint64)
        return none, none, none.astype(np.int32), none.astype(np.int32)
    width = min(SEED_WORDS, length)
    grams = sequence_hashes(words, width)
    views = np.lib.stride_tricks.sliding_window_view(grams, length - width + 1)
    seeds = np.concatenate([
        views[k:k + 65536].argmin(axis=1) + np.arange(k, min(k + 65536, len(views))) for k in range(0, len(views), 65536)
    ])
    begin = np.flatnonzero(np.diff(seeds, prepend=-1))
    count = np.diff(begin, append=len(seeds))
    # The first and the last window overlap, so they cover every word of the run.
    ends = mix(whole[begin] * np.uint64(3) + whole[begin + count - 1]) + count.astype(np.uint64)
    return grams[seeds[begin]], mix(ends), begin.astype(np.int32), count.astype(np.int32)


def _as_before(columns: dict[str, np.ndarray], names: tuple[str, ...], last: dict | None) -> np.ndarray:
    """Whether each row has the values of the row before it; ``last`` precedes the first."""
    same = np.ones(len(columns["seed"]), dtype=bool)
    for x in names:
        same[1:] &= columns[x][1:] == columns[x][:-1]
        same[:1] &= last is not None and columns[x][:1] == last[x]
    return same


def _run_batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Runs of one batch of texts.  Repeats within the batch are settled here, so
    of a passage that many texts share one run for each batch is left to compare."""
    order = np.lexsort([columns[x] for x in ("begin", "row", "id", "run", "seed")])
    columns = {k: v[order] for k, v in columns.items()}
    fresh = ~_as_before(columns, PLACE, None)  # not from a repeated row of the table
    columns = {k: v[fresh] for k, v in columns.items()}
    repeated = _as_before(columns, ("seed", "run"), None)
    slot = np.where(repeated, columns["row"] ^ columns["begin"], columns["seed"])
    return record_batch(slot=slot, **columns, state=np.where(repeated, REPEATED, NEW).astype(np.int32))


def _find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 4000):
            part = batch.slice(begin, 4000)
            found = [text_runs(x, length) for x in texts(part.column(2))]
            sizes = [len(x[0]) for x in found]
            seed, run, first, count = (np.concatenate([x[k] for x in found]) for k in range(4))
            yield _run_batch({
                "seed": seed.view(np.int64), "run": run.view(np.int64),
                "id": np.repeat(part.column(0).to_numpy(), sizes), "row": np.repeat(part.column(1).to_numpy(), sizes),
                "begin": first, "count": count,
            })


def _find_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the edge runs, as a run of its own.  Columns: id, row, text, edges."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            out: dict[str, list] = {x: [] for x in COLUMNS}
            for k, text in enumerate(texts(part.column(2))):
                edges = np.array(part.column(3)[k].as_py(), dtype=np.int64)
                begin, count = edges >> 32, edges & 0xFFFFFFFF
                place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                whole = sequence_hashes(word_hashes(text), length)[place].view(np.int64)
                for name, value in zip(COLUMNS, (
                    whole, whole, np.full(len(place), part.column(0)[k].as_py()),
                    np.full(len(place), part.column(1)[k].as_py()), place.astype(np.int32), np.ones(len(place), np.int32),
                ), strict=True):
                    out[name].append(value)
            if out["seed"]:
                yield _run_batch({k: np.concatenate(v) for k, v in out.items()})


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles runs that arrive sorted by seed, run and place.

    Yields repeats and edges.  From one batch to the next only the last row and
    the seed's first run are kept, so a seed may have any number of runs."""
    last = waiting = None  # waiting: the first run of the last seed while that seed has no other
    for batch in batches:
        c = {x: batch.column(x).to_numpy(zero_copy_only=False) for x in (*COLUMNS, "state")}
        new = c["state"] == NEW
        parts = [{k: v[~new] for k, v in c.items()}]
        c = {k: v[new] for k, v in c.items()}
        fresh = ~_as_before(c, PLACE, last)
        c = {k: v[fresh] for k, v in c.items()}
        if len(c["seed"]):
            first = ~_as_before(c, ("seed", "run"), last)
            seeds = np.cumsum(~_as_before(c, ("seed",), last))  # 0: the seed of the batch before
            runs = np.bincount(seeds, weights=first).astype(int)
            if last is not None:
                runs[0] += 1 if waiting else 2
            if waiting and runs[0] > 1:
                parts.append(waiting)
            if runs[0] > 1 or seeds[-1]:
                waiting = None
            edge = first & (runs[seeds] > 1)
            if seeds[-1] and runs[-1] == 1:
                k = np.flatnonzero(seeds == seeds[-1])[0]
                waiting = {x: v[k:k + 1] for x, v in c.items()} | {"state": np.array([EDGE], dtype=np.int32)}
            last = {x: v[-1] for x, v in c.items()}
            c["state"] = np.where(first, EDGE, REPEATED).astype(np.int32)
            parts.append({k: v[edge | ~first] for k, v in c.items()})
        yield record_batch(**{k: np.concatenate([x[k] for x in parts]) for k in ("id", "row", "begin", "count", "state")})


def _settled(runs: DataFrame) -> DataFrame:
    """The repeats and edges among ``runs``."""
    in_order = runs.repartition("slot").sortWithinPartitions(*PLACE)
    return in_order.mapInArrow(_compare_runs, "id long, row long, begin int, count int, state int")


def cut_words(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the marked words and the white space that follows each."""
    starts = np.append(word_starts(np.frombuffer(text, dtype=np.uint8)), len(text))
    change = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0))
    parts, kept = [], 0
    for first, last in zip(change[::2], change[1::2], strict=True):
        parts.append(text[kept:starts[first]])
        kept = starts[last]
    return b"".join([*parts, text[kept:]])


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Columns: kept, text, ranges."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            cut, n_words, n_removed, digests = [], [], [], []
            for text, missing, edges in zip(
                texts(part.column(1)), part.column(1).is_null().to_pylist(), part.column(2).to_pylist(), strict=True
            ):
                count, removed = len(text.split()), 0
                if edges:
                    edges = np.array(edges, dtype=np.int64)
                    first, windows = edges >> 32, edges & 0xFFFFFFFF
                    cover = np.zeros(count + 1, dtype=np.int64)
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + windows + length - 1, -1)
                    marked = np.cumsum(cover)[:-1] > 0
                    removed = int(marked.sum())
                    text = cut_words(text, marked)
                cut.append(None if missing else text)
                n_words.append(count)
                n_removed.append(removed)
                digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
            yield record_batch(
                kept=part.column(0), text=pa.array(cut, pa.binary()).cast(pa.string()), n_words=pa.array(n_words, pa.int64()),
                n_removed=pa.array(n_removed, pa.int64()), kept_sha256=pa.array(digests, pa.string()),
            )


def _cut(docs: DataFrame, length: int, id_col: str, text_col: str) -> DataFrame:
    """kept (the other columns), text (what is left), n_words, n_removed and kept_sha256."""
    ship_package(docs.sparkSession)
    texts_of = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row"),
        F.col(text_col).alias("text"),
        other_columns(docs, text_col),
    )
    keyed = texts_of.select("id", "row", "text")
    runs = written(_settled(keyed.mapInArrow(partial(_find_runs, length=length), RUNS)), "runs")
    place = F.expr("shiftleft(cast(begin as bigint), 32) + count")
    edges = runs.where(f"state = {EDGE}").groupBy("id", "row").agg(F.collect_set(place).alias("edges"))
    # Both joins below take the same columns of the texts, so Spark shuffles them once.
    near = texts_of.join(edges, ["id", "row"]).select("id", "row", "text", "edges", "kept")
    windows = _settled(near.mapInArrow(partial(_find_windows, length=length), RUNS))
    repeats = runs.union(windows).where(f"state = {REPEATED}").groupBy("id", "row").agg(F.collect_set(place).alias("ranges"))
    rows = texts_of.join(repeats, ["id", "row"], "left").select("kept", "text", "ranges")
    counted = StructType().add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return rows.mapInArrow(partial(_cut_batches, length=length), StructType([*rows.schema.fields[:2], *counted.fields]))


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes each word that lies in a window whose words also start earlier.

    Earlier means a smaller id, or the same id and an earlier place.  Windows are
    judged on the given texts, not on what is left of them.  Returns a row for
    each row of ``docs``: the id, text (what is left, with its own white space),
    n_words and n_removed, kept_sha256 (of the kept words, joined by one space).

    Rows with the same id and text are one document and get the same result.
    Rows with one id and other texts are ordered by a hash of the text, and rows
    without an id come first.  A null text has no words and stays null.
    """
    cut = _cut(docs.select(id_col, text_col), length, id_col, text_col)
    return cut.select(F.col("kept")[id_col].alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed", "kept_sha256")


def cut_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the texts that :func:`remove_repeats` leaves, and all other columns."""
    return with_text(_cut(docs, length, id_col, text_col), docs.columns, text_col)
