"""Near-duplicate documents by one-permutation MinHash.

Each document's distinct word shingles are hashed once.  The hash range is cut
into bins, and each bin keeps its smallest hash.  An empty bin copies the value
of a filled one that a fixed sequence of random probes finds, so equal sets give
equal sketches and every bin agrees with the sets' similarity.  Bands of bins
are the bucket keys.  Within a bucket documents are compared with one or two
centres only, so the pairs grow with the rows and not with a bucket's square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.components import components
from plantwatch.llm.frames import probably_among, record_batch, texts, written
from plantwatch.llm.words import mix, sequence_hashes, word_hashes
from plantwatch.session import ship_package

BINS = 128
BAND_ROWS = 4  # two documents with a similarity of 0.85 miss all 32 bands once in 10 billion times
PROBES = 64
MEMBERS_PER_TASK_GROUP = 1000


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, in lower-case A-Z.

    A text with fewer words than a shingle has its whole sequence as one."""
    words = word_hashes(text.lower())
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, min(shingle, len(words))))


def _probes() -> np.ndarray:
    """The bins that each empty bin looks at, in turn."""
    numbers = np.arange(1, PROBES * BINS + 1, dtype=np.uint64).reshape(PROBES, BINS)
    return (mix(numbers) % np.uint64(BINS)).astype(np.int64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each non-empty set of hashes."""
    out = np.zeros((len(sets), BINS), dtype=np.uint64)
    filled = np.zeros((len(sets), BINS), dtype=bool)
    width = np.uint64(64 - BINS.bit_length() + 1)
    for k, hashes in enumerate(sets):
        bins = (hashes >> width).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        out[k, bins[first]] = hashes[first]
        filled[k, bins[first]] = True
    original, (row, column) = out.copy(), np.nonzero(~filled)
    for probe in _probes():
        source = probe[column]
        hit = filled[row, source]
        out[row[hit], column[hit]] = original[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
        if not len(row):
            return out
    # The few bins still empty take the smallest hash of the whole set.
    smallest = np.array([hashes[0] for hashes in sets], dtype=np.uint64)
    out[row, column] = smallest[row]
    return out


def _sketch_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    places = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            sets = [shingle_set(x, shingle) for x in texts(part.column(1))]
            full = [k for k, x in enumerate(sets) if len(x)]
            keys = np.zeros((len(sets), BINS // BAND_ROWS), dtype=np.uint64)
            if full:
                values = mix(sketches([sets[k] for k in full]) * places)
                keys[full] = mix(values.reshape(len(full), -1, BAND_ROWS).sum(axis=2, dtype=np.uint64))
            sums = np.array([[x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)] for x in sets], dtype=np.uint64)
            yield record_batch(
                id=part.column(0),
                n_shingles=np.array([len(x) for x in sets], dtype=np.int64),
                set_a=np.ascontiguousarray(sums[:, 0]).view(np.int64),
                set_b=np.ascontiguousarray(sums[:, 1]).view(np.int64),
                bands=pa.FixedSizeListArray.from_arrays(keys.reshape(-1).view(np.int64), keys.shape[1]).cast(
                    pa.list_(pa.int64())
                ),
            )


def _stars(rows: DataFrame, percent: int, both_ends: bool = False) -> DataFrame:
    """Pairs (center, member) of each bucket's smallest id, and on demand its
    largest, with its other ids.  ``rows``: key, id, n (the size of its set).

    Sets whose sizes alone rule the similarity out make no pair."""
    one = F.struct("id", "n")
    ends = rows.groupBy("key").agg(F.min(one).alias("low"), F.max(one).alias("high")).where("low.id < high.id")
    pair = lambda center, member: F.struct(center.alias("center"), member.alias("member"))
    pairs = [pair(F.col("low"), one)] + [pair(one, F.col("high"))] * both_ends
    found = rows.join(ends, "key").where("id <> low.id").select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    near = f"100 * least(center.n, member.n) >= {percent} * greatest(center.n, member.n)"
    return found.where(f"center.id <> member.id and {near}").select(F.col("center.id").alias("center"), F.col("member.id").alias("member")).distinct()


def candidate_pairs(sketched: DataFrame, percent: int) -> DataFrame:
    """(center, member) pairs of documents that share a bucket.

    ``sketched`` has id, n and bands, one row for each distinct set.  Buckets of one
    band give stars around the smallest id.  For documents found there, buckets
    of two neighbouring bands give stars around the smallest and the largest id.
    These join documents that are close to each other but not to the centre of a
    large bucket."""
    coarse = _stars(sketched.select(F.explode("bands").alias("key"), "id", "n"), percent)
    coarse = written(coarse, "pairs")
    found = coarse.select(F.explode(F.array("center", "member")).alias("id")).distinct()
    last = BINS // BAND_ROWS - 1
    fine = sketched.join(found, "id", "left_semi").select(
        "id", "n",
        F.posexplode(F.expr(f"transform(sequence(0, {last}), i -> xxhash64(bands[i], bands[(i + 1) % {last + 1}]))"))
        .alias("band", "pair"),
    )
    fine = _stars(fine.select(F.xxhash64("band", "pair").alias("key"), "id", "n"), percent, both_ends=True)
    return written(coarse.union(fine).distinct(), "pairs")


def _sets_for_centers(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            yield record_batch(
                center=part.column(2), salt=part.column(3), id=part.column(0),
                hashes=pa.array([shingle_set(x, shingle).tobytes() for x in texts(part.column(1))], pa.binary()),
            )


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Reads each centre's own sets first, then its members, and keeps true links."""
    group, own = None, []
    for batch in batches:
        a, b = [], []
        columns = [batch.column(k) for k in range(4)]
        for k in range(batch.num_rows):
            center, salt, member = (columns[i][k].as_py() for i in range(3))
            hashes = np.frombuffer(columns[3][k].as_py(), dtype=np.uint64)
            if (center, salt) != group:
                group, own = (center, salt), []
            if member == center:
                own.append(hashes)
                continue
            for other in own:
                if 100 * min(len(other), len(hashes)) < percent * max(len(other), len(hashes)):
                    continue
                shared = len(np.intersect1d(other, hashes, assume_unique=True))
                if 100 * shared >= percent * (len(other) + len(hashes) - shared):
                    a.append(center)
                    b.append(member)
                    break
        yield record_batch(a=pa.array(a, pa.int64()), b=pa.array(b, pa.int64()))


def confirmed_links(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity.  ``docs``: id, text.

    Each text goes to the centres it is compared with.  A centre with many
    members is repeated for every group of about a thousand of them."""
    groups = pairs.groupBy("center").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_GROUP).cast("int").alias("groups"))
    members = pairs.join(groups, "center").select(
        F.col("member").alias("id"), "center", F.expr("cast(pmod(xxhash64(member), groups) as int)").alias("salt")
    )
    centers = groups.select(F.col("center").alias("id"), "center", F.explode(F.expr("sequence(0, groups - 1)")).alias("salt"))
    # Most texts are in no pair and stay where they are.
    wanted = probably_among(docs, pairs.select(F.explode(F.array("center", "member")).alias("id")), "id")
    wanted = wanted.join(members.union(centers).hint("merge"), "id").select("id", "text", "center", "salt")
    sets = wanted.mapInArrow(partial(_sets_for_centers, shingle=shingle), "center long, salt int, id long, hashes binary")
    return (
        sets.repartition("center", "salt")
        .sortWithinPartitions("center", "salt", F.col("id") != F.col("center"))
        .mapInArrow(partial(_confirm, percent=percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns a row for each row of ``docs``: the id, n_shingles, component_id (the
    smallest id that links lead to) and kept (whether that is the row's own id).
    Every candidate pair is confirmed on the full sets.  Documents without words
    are linked with nothing.  Rows with one id count as one document; rows
    without an id are linked with nothing, and their component_id and kept are
    null.  Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = written(
        docs.mapInArrow(
            partial(_sketch_batches, shingle=shingle),
            "id long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "sketches",
    )
    known = sketched.where("id is not null and n_shingles > 0")
    firsts = written(known.groupBy("set_a", "set_b").agg(F.min("id").alias("id")), "sets")
    copies = known.join(firsts.withColumnRenamed("id", "b"), ["set_a", "set_b"]).where("id <> b").select(
        F.col("id").alias("a"), "b"
    )
    distinct = known.join(firsts, ["set_a", "set_b", "id"], "left_semi").select(
        "id", F.col("n_shingles").alias("n"), "bands"
    )
    links = confirmed_links(docs, candidate_pairs(distinct, percent), shingle, percent)
    found = components(copies.union(links))
    component = F.coalesce(F.col("component"), F.col("id"))
    return sketched.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
