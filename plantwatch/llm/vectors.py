"""Helpers to compare a set of query vectors with all vectors, group by group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.frames import written

VECTORS_PER_GROUP = 20_000
QUERIES_PER_GROUP = 4_000


def usable(vector: str, zero: bool) -> Column:
    """Whether a vector has components and all are finite (and, unless ``zero``, not all 0)."""
    finite = F.expr(f"size({vector}) > 0 and forall({vector}, x -> abs(x) < double('infinity'))")
    return F.coalesce(finite if zero else finite & F.expr(f"exists({vector}, x -> x <> 0)"), F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    values = table.column(column).combine_chunks()
    values = values.flatten() if isinstance(values, pa.ListArray) else pa.concat_arrays([x.flatten() for x in values.chunks])
    return values.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def dealt(rows: DataFrame, queries: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deals the rows and queries of each combination of ``keys`` to groups of bounded size.

    Every query meets every row of its ``keys`` in exactly one group (part, turn).
    Rows are repeated for each few thousand queries, and queries for each few
    thousand rows.  Both have an id."""
    parts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / VECTORS_PER_GROUP).alias("parts"))
    turns = queries.groupBy(*keys).agg(F.ceil(F.count("*") / QUERIES_PER_GROUP).alias("turns"))
    # Written, so that Spark knows how small it is and leaves the rows where they are.
    sizes = written(parts.join(turns, keys), "groups")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n} - 1)"))
    rows = rows.join(sizes, keys).withColumn("part", own("parts")).withColumn("turn", every("turns")).drop("parts", "turns")
    queries = queries.join(sizes, keys).withColumn("turn", own("turns")).withColumn("part", every("parts"))
    # New names for the columns let Spark tell queries from the rows they come from.
    return rows, queries.drop("parts", "turns").select(*(F.col(c).alias(c) for c in rows.columns if c in queries.columns))


def ranked(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """The ``k`` best of each query's candidates (query_id, vec_id, score), ties to the smaller id.

    A vector found several times counts once, with its best score."""
    best = F.max("score") if largest else F.min("score")
    once = found.groupBy("query_id", "vec_id").agg(best.alias("score"))
    order = F.desc("score") if largest else F.asc("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest scores with different ids, ties to the smaller id."""
    order = np.lexsort((ids, scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:k]]


def candidates(rows: list[tuple[int, np.ndarray, np.ndarray]], kind: type) -> pa.Table:
    """A table of (query id, vector ids, scores)."""
    sizes = [len(x[1]) for x in rows]
    return pa.table({
        "query_id": np.repeat(np.array([x[0] for x in rows], dtype=np.int64), sizes),
        "vec_id": np.concatenate([np.empty(0, np.int64), *(x[1] for x in rows)]),
        "score": np.concatenate([np.empty(0, kind), *(x[2] for x in rows)]),
    })
