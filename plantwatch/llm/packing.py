"""Packs tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.frames import record_batch, written
from plantwatch.llm.patterns import whole_patterns
from plantwatch.llm.tokens import tokenizer_of
from plantwatch.session import ship_package

STEP = 16  # lengths are counted in steps of so many tokens
RANKED_TOGETHER = 100_000


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, length: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    end = np.uint32(end_id).tobytes()
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            ids = [tokenizer_of(path).encode(x or "") + end for x in part.column(1).to_pylist()]
            cuts = [(k, at) for k, x in enumerate(ids) for at in range(0, len(x), 4 * length)]
            owner, at = (np.array(x, dtype=np.int64) for x in zip(*cuts, strict=True))
            data = [ids[k][a:a + 4 * length] for k, a in cuts]
            yield record_batch(
                id=part.column(0).take(pa.array(owner)), start=at // 4,
                length=np.array([len(x) // 4 for x in data], dtype=np.int64), crc=np.array([zlib.crc32(x) for x in data], np.int64),
                doc_tokens=np.array([len(ids[k]) // 4 for k in owner], dtype=np.int64), **({"ids": pa.array(data, pa.binary())} if with_ids else {}),
            )


def _with_bundles(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with the bundle that each one belongs to: a number of its own, or one
    shared by short pieces of equal length.

    Rounding up would waste much of a short piece, but little of a bundle, which
    has as many pieces as an eighth of a sequence holds."""
    short = F.col("length") < length // 16
    # Pieces are numbered by the tasks that made them, a bounded number of rows at a time.
    alike = [F.call_function("div", F.col("piece"), F.lit(RANKED_TOGETHER)), F.col("length")]
    number = F.row_number().over(Window.partitionBy(*alike).orderBy("piece")) - 1
    place = F.call_function("div", number, F.call_function("div", F.lit(length // 8), F.col("length")))
    together = pieces.where(short).withColumn("place", place)
    first = F.min("piece").over(Window.partitionBy(*alike, "place"))
    return pieces.withColumn("bundle", F.col("piece")).where(~short).union(together.select(*pieces.columns, first.alias("bundle")))


def _places(patterns: list[tuple[np.ndarray, int]], sizes: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(size, first rank, end rank, first sequence, pieces in each sequence) of each
    pattern's share of the pieces of a size."""
    used, sequence, out = np.zeros(len(sizes), dtype=np.int64), 0, []
    for pattern, times in patterns:
        for k in np.flatnonzero(pattern):
            count = int(pattern[k]) * times
            out.append((int(sizes[k]), int(used[k]), int(used[k]) + count, sequence, int(pattern[k])))
            used[k] += count
        sequence += times
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, with_ids: bool = True,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encodes every text, adds ``end_id`` and lays the ids out in sequences of ``length``.

    Documents longer than a sequence are cut at its multiples; nothing else is
    cut.  Short pieces are first put together in bundles, which are then packed as one.
    Packing patterns come from the histogram of these lengths, which has a
    bounded size, and ranked lengths are dealt to them.  Returns a row for each
    piece: the document's id, start (its ids before this piece), length,
    ids_crc32, doc_tokens, sequence_id, offset in the sequence, and with
    ``with_ids`` the ids themselves (bytes of unsigned 32-bit numbers).  What a
    sequence lacks in length is padding.

    A null text is empty and gives one end id.  Each repeated row is packed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    step = min(STEP, length)
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_pieces, path=tokenizer, end_id=end_id, length=length, with_ids=with_ids),
        "id long, start long, length long, crc long, doc_tokens long" + ", ids binary" * with_ids,
    )
    pieces = written(found.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    bundled = _with_bundles(pieces.drop("ids"), length)
    bundles = bundled.groupBy("bundle").agg(F.sum("length").alias("size"))
    sized = written(bundles.select("bundle", F.ceil(F.col("size") / step).alias("size")), "bundles")

    # One row for each size, of which there are length / step at most.
    histogram = sized.groupBy("size").count().orderBy("size").collect()
    sizes, demand = np.array([tuple(x) for x in histogram], dtype=np.int64).reshape(-1, 2).T
    places = _places(whole_patterns(demand, sizes, length // step), sizes) if len(sizes) else []
    table = spark.createDataFrame(places, "size long, low long, high long, first long, each long")

    # Ranks within a size: rows are numbered in blocks, after the rows of the blocks before.
    blocks = int(demand.sum()) // RANKED_TOGETHER + 1
    sized = sized.withColumn("block", F.pmod(F.xxhash64("bundle"), F.lit(blocks)))
    earlier = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sized.groupBy("size", "block").count().select(
        "size", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    number = F.row_number().over(Window.partitionBy("size", "block").orderBy("bundle")) - 1
    ranked = sized.withColumn("number", number).join(before, ["size", "block"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("number"))
    dealt = ranked.join(F.broadcast(table), "size").where("rank >= low and rank < high")
    dealt = dealt.select("bundle", F.expr("first + (rank - low) div each").alias("sequence_id"))
    filled = Window.partitionBy("sequence_id").orderBy("bundle", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = bundled.join(dealt, "bundle").withColumn("offset", F.coalesce(F.sum("length").over(filled), F.lit(0)))
    if with_ids:
        placed = placed.join(pieces.select("piece", "ids"), "piece")
    return placed.select(
        F.col("id").alias(id_col), "start", "length", F.col("crc").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        *["ids"] * with_ids,
    )
