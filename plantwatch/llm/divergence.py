"""How far the sources of a language differ in the terms they use.

The terms that enough documents of a language hold become its vocabulary: minimal
acyclic transducers, each over a range of the sorted terms, which give every
term its rank.  All texts then stream through them and are counted by rank.  Shares
are compared in whole numbers, so results do not depend on the order of additions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.frames import record_batch, texts, written
from plantwatch.llm.transducer import FIELDS, Transducer
from plantwatch.session import bounded_broadcast, ship_package

UNIT = 1_000_000_000  # shares are in billionths
COUNTED_AT_ONCE = 400_000  # different terms that a task keeps
TERMS_IN_RANGE = 50_000
RANGES_AT_ONCE = 64  # of the vocabulary, in one task
TERMS_IN_CHUNK = 1024
RANGE_BITS = 32  # a term's number: its range, and its rank there

# Terms consist of letters A-Z, in lower case, and of all characters beyond ASCII.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the task each term of a language stands."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def result() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield record_batch(lang=pa.array([lang] * len(found), pa.string()), term=_strings(list(found)), docs=pa.array(found.values(), pa.int64()))
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text"))):
            counts[lang].update(set(text.translate(_LETTERS).split()))
            if len(counts[lang]) > COUNTED_AT_ONCE:
                yield from result()
    yield from result()


VOCABULARY = f"lang string, begin long, first string, terms array<string>, {', '.join(f'{f} binary' for f in FIELDS)}"


def _build_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A transducer for each language of a sorted range of terms."""
    terms: dict[str, list[bytes]] = defaultdict(list)
    for batch in batches:
        for lang, term in zip(batch.column("lang").to_pylist(), batch.column("term").cast(pa.binary()).to_pylist()):
            terms[lang].append(term)
    begin = TaskContext.get().partitionId() << RANGE_BITS
    for lang, found in terms.items():
        columns = {name: pa.array([value], pa.binary()) for name, value in Transducer.build(found).to_columns().items()}
        yield record_batch(lang=[lang], begin=pa.array([begin], pa.int64()), first=_strings(found[:1]), terms=pa.array([_strings(found).to_pylist()]), **columns)
        begin += len(found)


def vocabulary(docs: DataFrame, least: int) -> DataFrame:
    """The terms in at least ``least`` documents of each language, one row for each range of them."""
    found = docs.select("lang", "text").mapInArrow(_count_documents, "lang string, term string, docs long")
    kept = written(found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs"), "terms")
    ranges = kept.count() // TERMS_IN_RANGE + 1
    ordered = kept.repartitionByRange(ranges, "lang", "term").sortWithinPartitions("lang", "term")
    return written(ordered.mapInArrow(_build_range, VOCABULARY), "vocabulary")


class _Ranks(dict):
    """The number of each term of one language, or -1; found once and then remembered."""

    def __init__(self):
        super().__init__()
        self.ranges: list[tuple[bytes, int, Transducer]] = []

    def add(self, first: bytes, begin: int, transducer: Transducer) -> None:
        self.ranges.append((first, begin, transducer))
        self.ranges.sort(key=lambda r: r[0])
        self.firsts = [r[0] for r in self.ranges]

    def __missing__(self, term: bytes) -> int:
        at = bisect_right(self.firsts, term) - 1 if self.ranges else -1
        rank = self.ranges[at][2].rank(term) if at >= 0 else -1
        self[term] = number = rank if rank < 0 else rank + self.ranges[at][1]
        return number


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses each term; the rows of the vocabulary come before the texts."""
    ranks: dict[str, _Ranks] = defaultdict(_Ranks)
    counts: dict[tuple, Counter] = defaultdict(Counter)
    size = 0

    def result() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            numbers = np.fromiter(map(ranks[lang].__getitem__, found), np.int64, len(found))
            kept = numbers >= 0
            n = int(kept.sum())
            yield record_batch(
                lang=pa.array([lang] * n, pa.string()), source=pa.array([source] * n, pa.string()), number=numbers[kept],
                n=np.fromiter(found.values(), np.int64, len(found))[kept],
            )
        counts.clear()
        for known in ranks.values():
            known.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text, part in zip(langs, sources, texts(batch.column("text")), batch.column("vocabulary")):
            if part.is_valid:
                part = part.as_py()
                ranks[lang].add(part["first"].encode(), part["begin"], Transducer.from_columns(part))
                continue
            found = counts[lang, source]
            size -= len(found)
            found.update(text.translate(_LETTERS).split())
            size += len(found)
            if size > COUNTED_AT_ONCE:
                yield from result()
                size = 0
    yield from result()


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, number, n): how often each source uses each term of ``terms``.

    Every task takes an even share of the texts.  It reads them once for each
    ``RANGES_AT_ONCE`` ranges of the vocabulary, which bounds what it holds."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.shiftright("begin", RANGE_BITS + RANGES_AT_ONCE.bit_length() - 1)
    groups = (terms.agg(F.max(group)).first()[0] or 0) + 1
    part = F.struct("first", "begin", *FIELDS)
    shared = terms.select("lang", F.lit("").alias("source"), F.lit(None).cast("string").alias("text"), part.alias("vocabulary"), group.alias("g"))
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("is_text", F.lit(False))
    own = docs.select("lang", "source", "text", F.lit(None).cast(shared.schema["vocabulary"].dataType).alias("vocabulary"))
    own = own.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int"))
    own = own.withColumn("g", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))).withColumn("is_text", F.lit(True))
    dealt = shared.unionByName(own).repartitionById(parts * groups, (F.col("g") * parts + F.col("part")).cast("int"))
    found = dealt.sortWithinPartitions("is_text").select("lang", "source", "text", "vocabulary").mapInArrow(
        _count_terms, "lang string, source string, number long, n long"
    )
    return found.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, with two added to each count; at least 1."""
    part = F.lit(UNIT).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", part, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_sources(table: pa.Table) -> pa.Table:
    """Sums the differences of each two sources over one chunk of terms.

    Rows without a number give a source's share of the terms that it never uses."""
    number, source, p = (table.column(c).to_numpy(zero_copy_only=False) for c in ("number", "source_id", "p"))
    base = np.isnan(number)
    order = np.argsort(source[base])
    ids, unused = source[base][order], p[base][order]
    terms, column = np.unique(number[~base], return_inverse=True)
    shares = np.repeat(unused[:, None], len(terms), axis=1)
    shares[np.searchsorted(ids, source[~base]), column] = p[~base]
    a, b, value = [], [], []
    for k in range(len(ids) - 1):
        mine, others = shares[k], shares[k + 1:]
        a.append(np.full(len(others), ids[k]))
        b.append(ids[k + 1:])
        value.append(((mine - others) ** 2 // (mine + others)).sum(axis=1))
    none = [np.empty(0, dtype=np.int64)]
    return pa.table({n: np.concatenate(v + none) for n, v in (("a", a), ("b", b), ("value", value))})


def source_divergence(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for each language and source of ``docs``.

    Part ``pair`` compares a source with each other one of its language over the whole
    vocabulary; part ``term`` lists the ``top`` terms that it uses more than its
    language does.  The greatest value ranks first, equal ones in order of the
    items' bytes.  ``docs`` needs text, lang and source; nulls count as empty strings, and
    repeated rows as documents of their own.  A source without terms takes part
    with counts of zero; where a language has no vocabulary, its pairs have the value 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    ranges = vocabulary(docs, least)
    counts = written(term_counts(docs, ranges), "term_counts")

    terms = ranges.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms"]).withColumn("source_id", F.monotonically_increasing_id())
    sources = written(sources.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))), "sources")
    known = bounded_broadcast(sources)

    of_lang = F.sum("n").over(Window.partitionBy("lang", "number"))
    shares = counts.withColumn("lang_n", of_lang).join(known, ["lang", "source"]).select(
        "lang", "source", "source_id", "number",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    shares = written(shares, "shares")

    chunk = F.call_function("div", F.col("number"), F.lit(TERMS_IN_CHUNK)).alias("chunk")
    used = shares.select("lang", chunk, F.col("number").cast("double"), "source_id", "p")
    unused = used.select("lang", "chunk").distinct().join(known, "lang").select(
        "lang", "chunk", F.lit(None).cast("double").alias("number"), "source_id",
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
    )
    sums = used.union(unused).groupBy("lang", "chunk").applyInArrow(_compare_sources, "a long, b long, value long")
    sums = sums.groupBy("a", "b").agg(F.sum("value").alias("value"))
    sums = sums.union(sums.select("b", "a", "value"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("source_id").alias("b"))
    pairs = sources.select("lang", "source", F.col("source_id").alias("a")).join(others, "lang").where("a <> b")
    pairs = pairs.join(sums, ["a", "b"], "left").na.fill(0, ["value"])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "number")
    best = shares.where("p > q").withColumn("value", _difference(F.col("p"), F.col("q")))
    best = best.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    names = ranges.select("lang", "begin", F.posexplode("terms").alias("place", "item"))
    names = names.select("lang", (F.col("begin") + F.col("place")).alias("number"), "item")
    # A few terms for each source are far fewer than the vocabulary, which stays where it is.
    best = names.join(bounded_broadcast(written(best, "best_terms")), ["lang", "number"]).select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.union(best)
