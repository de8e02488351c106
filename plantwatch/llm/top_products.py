"""Exact search for the largest inner products, with bounds from segment statistics.

A vector is cut into segments, each described by its mean and its deviation.
Over a segment, the inner product of two vectors is at most length x (product of
the means + product of the deviations).  The sum over all segments bounds the
whole product.  Bounds of few segments are cheap and reject most vectors that
are clearly too small; the others get finer bounds, and those that remain get
exact products.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.vectors import best_rows, candidates, dealt, matrix, ranked, usable
from plantwatch.session import ship_package

LEVELS = (1, 4, 16)  # segments, coarse to fine
BLOCK = 2048


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the product of two rows is the bound."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(cuts)
    means = np.add.reduceat(vectors, cuts[:-1], axis=1) / lengths
    squares = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, cuts[:-1], axis=1)
    return np.concatenate([means * np.sqrt(lengths), np.sqrt(squares)], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles serve while every sum stays below 2^53."""
    if not len(a) or not len(b):
        return np.empty((len(a), len(b)), dtype=np.int64)
    largest = float(np.abs(a.astype(np.float64)).max()) * float(np.abs(b.astype(np.float64)).max()) * a.shape[1]
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if largest < 2**53 else a @ b.T


def _search(key: tuple, rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` largest products of the group for each of its queries."""
    if not rows.num_rows or not queries.num_rows:
        return candidates([], np.int64)
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    ids, x = rows.column("id").to_numpy()[order], matrix(rows, "vector")[order]
    query_ids, found = queries.column("id").to_numpy(), []
    all_queries = matrix(queries, "vector")
    for begin in range(0, len(all_queries), 256):
        q, own = all_queries[begin:begin + 256], query_ids[begin:begin + 256]
        levels = [segment_statistics(q.astype(np.float64), n) for n in LEVELS]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in own]
        least = np.full(len(q), -np.inf)  # the k-th best product so far
        for start in range(0, len(x), BLOCK):
            block, block_ids = x[start:start + BLOCK], ids[start:start + BLOCK]
            alive = block_ids[None, :] != own[:, None]
            columns = np.arange(len(block))
            if np.isfinite(least).any():
                for statistics, n in zip(levels, LEVELS, strict=True):
                    bound = statistics @ segment_statistics(block[columns].astype(np.float64), n).T
                    alive &= bound + 1 + 1e-9 * np.abs(bound) >= least[:, None]
                    some = alive.any(axis=0)
                    columns, alive = columns[some], alive[:, some]
                    if not len(columns):
                        break
            products = _products(q, block[columns])
            alive &= products >= least[:, None]
            for row in np.flatnonzero(alive.any(axis=1)):
                scores = np.concatenate([best[row][1], products[row, alive[row]]])
                its_ids = np.concatenate([best[row][0], block_ids[columns[alive[row]]]])
                kept = best_rows(-scores, its_ids, k)
                best[row] = its_ids[kept], scores[kept]
                if len(kept) == k:
                    least[row] = scores[kept[-1]]
        found += [(own[row], *best[row]) for row in range(len(own))]
    return candidates(found, np.int64)


def largest_products(
    vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vector whose id ``every`` divides, the ``k``
    others with the largest inner products.

    Components count as floor(``scale`` x component), so scores are exact integers.
    Vectors that are null or hold null or non-finite components take no part.
    Vectors are compared with those of equal length only.  Of rows with one id the
    best counts, and a query never finds its own id.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(vector_col, zero=True) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("width"),
        F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
    )
    rows, queries = dealt(rows, rows.where(F.col("id") % every == 0), ["width"])
    keys = ["width", "part", "turn"]
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        partial(_search, k=k), "query_id long, vec_id long, score long"
    )
    return ranked(found, k, largest=True)
