"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve runs through another random projection of the vectors, with another
shift of its grid, so two neighbours that one curve separates are close on the
next.  The vectors of a curve are cut into ranges of equally many rows.  A query
is compared with its own range and those beside it, and the best of all curves
are ranked by their exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.frames import written
from plantwatch.llm.hilbert import hilbert_keys
from plantwatch.llm.vectors import best_rows, candidates, dealt, matrix, ranked, usable
from plantwatch.session import ship_package

CURVES = 8
RANGES = 16
LEAST_IN_RANGE = 500  # vectors; small tables have fewer ranges
BESIDE = 1  # ranges on either side of a query's own
AXES = 8
BITS = 7


def curve_keys(vectors: np.ndarray, spread: float, curves: int) -> np.ndarray:
    """The place of each vector on each curve.  ``spread`` is a usual component's size."""
    random, keys = np.random.default_rng(11), []
    for _ in range(curves):
        axes = random.normal(size=(vectors.shape[1], AXES)) / max(spread, 1e-300) / np.sqrt(vectors.shape[1])
        shift = random.uniform(-0.5, 0.5, AXES)
        even = 1 / (1 + np.exp(-np.clip(1.7 * (vectors @ axes + shift), -500, 500)))
        keys.append(hilbert_keys(np.minimum(even * (1 << BITS), (1 << BITS) - 1), BITS))
    return np.stack(keys, axis=1)


def _key_batches(batches: Iterator[pa.RecordBatch], spread: float, curves: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column(2).to_numpy()
        for size in np.unique(sizes):
            part = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
            keys = curve_keys(matrix(part, "vector"), spread, curves)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, curves, dtype=np.int32), keys.reshape(-1))
            yield from part.append_column("keys", lists).combine_chunks().to_batches()


def _compare(key: tuple, rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of the group for each of its queries."""
    if not rows.num_rows or not queries.num_rows:
        return candidates([], np.float64)
    ids, x = rows.column("id").to_numpy(), matrix(rows, "vector")
    query_ids, q = queries.column("id").to_numpy(), matrix(queries, "vector")
    lengths, found = (x**2).sum(axis=1), []
    wanted = min(len(ids), k + len(ids) - len(np.unique(ids)))
    for begin in range(0, len(q), 128):
        part = q[begin:begin + 128]
        squares = lengths - 2 * part @ x.T + (part**2).sum(axis=1)[:, None]
        squares[query_ids[begin:begin + 128, None] == ids] = np.inf
        limits = np.partition(squares, wanted - 1, axis=1)[:, wanted - 1]
        for k_query, limit in enumerate(limits):
            # A little more than the limit, as these squares are rounded.
            slack = 1e-9 * (lengths.max() + (part[k_query] ** 2).sum())
            near = np.flatnonzero((squares[k_query] <= limit + slack) & np.isfinite(squares[k_query]))
            exact = np.sqrt(((x[near] - part[k_query]) ** 2).sum(axis=1))
            best = best_rows(exact, ids[near], k)
            found.append((query_ids[begin + k_query], ids[near][best], exact[best]))
    return candidates(found, np.float64)


def nearest_vectors(
    vectors: DataFrame, every: int = 100, k: int = 10, curves: int = CURVES, ranges: int = RANGES, beside: int = BESIDE,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found to each vector whose id
    ``every`` divides, by Euclidean distance.

    Fewer ``ranges``, more ``curves`` or more ranges ``beside`` find more.  A table too
    small for two ranges is searched as a whole, so that every candidate is found.  Vectors
    that are null, zero or hold null or non-finite components take no part.
    Vectors are compared with those of equal length only.  Of rows with one id the
    nearest counts, and a query never finds its own id.  Ranges with very many
    equal vectors are split over several groups.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(vector_col, zero=False) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("width"),
    )
    square = F.expr("aggregate(vector, 0D, (s, x) -> s + x * x) / width")
    count, spread = rows.agg(F.count("*"), F.sqrt(F.avg(square))).first()
    spread = spread or 1.0
    ranges = max(min(ranges, count // LEAST_IN_RANGE), 1)
    keyed = written(
        rows.mapInArrow(partial(_key_batches, spread=spread, curves=curves), "id long, vector array<double>, width int, keys array<long>"),
        "curves",
    )
    placed = keyed.select("id", "vector", "width", F.posexplode("keys").alias("curve", "key"))
    # One row of range limits for each curve; a single range has none.
    shares = F.array(*(F.lit(k / ranges) for k in range(1, ranges + 1)))
    limits = placed.groupBy("width", "curve").agg(F.percentile_approx("key", shares, F.lit(10_000)).alias("limits"))
    placed = placed.join(written(limits, "limits"), ["width", "curve"]).select(
        "id", "vector", "width", "curve", F.expr(f"size(filter(slice(limits, 1, {ranges - 1}), x -> x < key))").alias("range")
    )
    around = F.explode(F.sequence(F.greatest(F.col("range") - beside, F.lit(0)), F.least(F.col("range") + beside, F.lit(ranges - 1))))
    queries = placed.where(F.col("id") % every == 0).select("id", "vector", "width", "curve", around.alias("range"))
    group = ["width", "curve", "range"]
    rows, queries = dealt(placed, queries, group)
    keys = [*group, "part", "turn"]
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        partial(_compare, k=k), "query_id long, vec_id long, score double"
    )
    return ranked(found, k, largest=False)
