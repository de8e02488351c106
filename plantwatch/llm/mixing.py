"""Mixes sources to target weights with whole copies and a Pareto sample.

A source's target is a number of words.  Every document of the source is taken
as often as its words fit in whole, and a sample of them once more.  For the
sample, documents are ranked by random odds divided by their odds of inclusion,
and taken in that order until the target is reached.  Only built-in functions
of Spark run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.llm.frames import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
FULL_CHANCE_WORDS = 50  # shorter documents have a proportionally smaller chance of a further copy
RANKED_TOGETHER = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, sized, target) for each source of ``sizes`` (source, size).

    ``sized`` counts the documents that have words.

    In the order of their names, null last, sources have ``weights`` in turn and
    share the total size by them.  No target exceeds ``most`` times the source's
    own size, and what is over goes to the others by weight.  So each target is
    the smaller of that limit and level x weight, with one level for all: sources
    are filled up in the order of limit / weight until the level holds.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("sized"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    table = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    table = table.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    table = table.withColumn("target", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")))
    return table.select("source", "source_size", "sized", "target")


def _chance(seed: int) -> Column:
    """A number between 0 and 1 that depends on the document and ``seed`` only."""
    return (F.pmod(F.xxhash64("id", "row", F.lit(seed)), F.lit(2**52)) + 0.5) / float(2**52)


def _sampled(units: DataFrame, rooms: DataFrame) -> DataFrame:
    """The (source_number, id, row) of documents that are taken once more.

    ``units`` has source_number, id, row, words, place (in the ranking) and block
    (of the places), ``rooms`` has source_number and room (words still missing in
    the source).  Documents are taken by place, and those too large for the rest
    are passed over.  Words are summed by blocks.  The blocks in which the sum
    exceeds the room are gone through one by one; what is left of the room goes to
    the blocks behind them, where only documents that fit count, until none does.
    """
    units = written(units, "units")
    rooms = rooms.withColumn("after", F.lit(-1).cast("long"))
    by_block = Window.partitionBy("source_number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    by_group = Window.partitionBy("source_number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    over = F.when((F.col("left") >= 0) & (F.col("sum") > F.col("left")), F.struct("begin", "end", "left"))
    taken = units.select("source_number", "id", "row").limit(0)
    while True:
        sums = units.join(rooms, "source_number").where("block > after and words <= room").groupBy("source_number", "block").agg(
            F.sum("words").alias("sum"), F.count("*").alias("n"), F.first("room").alias("room"), F.first("after").alias("after")
        )
        # Blocks of which little is left are gone through together.
        sums = sums.withColumn("group", F.floor(F.coalesce(F.sum("n").over(by_block), F.lit(0)) / RANKED_TOGETHER))
        groups = sums.groupBy("source_number", "group").agg(
            F.sum("sum").alias("sum"), F.min("block").alias("begin"), F.max("block").alias("end"),
            F.first("room").alias("room"), F.first("after").alias("after"),
        ).withColumn("left", F.col("room") - F.coalesce(F.sum("sum").over(by_group), F.lit(0)))
        spans = written(
            groups.groupBy("source_number").agg(
                F.first("room").alias("room"), F.first("after").alias("after"), F.max(over).alias("over")
            ),
            "spans",
        )
        open_units = units.join(spans, "source_number").where("block > after and words <= room")
        whole = open_units.where("over is null or block < over.begin")
        taken = taken.union(whole.select("source_number", "id", "row"))
        if spans.where("over is not null").isEmpty():
            return taken
        ranked = open_units.where("block between over.begin and over.end").groupBy("source_number").agg(
            F.first("over").alias("over"), F.array_sort(F.collect_list(F.struct("place", "id", "row", "words"))).alias("all")
        )
        fitted = F.expr("""
            aggregate(all, named_struct('room', over.left, 'taken', slice(all, 1, 0)),
                      (s, x) -> if(x.words <= s.room, named_struct('room', s.room - x.words, 'taken', concat(s.taken, array(x))), s))
        """)
        ranked = written(ranked.select("source_number", F.col("over.end").alias("after"), fitted.alias("fitted")), "ranked")
        one_by_one = ranked.select("source_number", F.explode("fitted.taken").alias("x"))
        taken = taken.union(one_by_one.select("source_number", "x.id", "x.row"))
        # Without the taken documents this is small, so the next join leaves the units in place.
        rooms = written(ranked.select("source_number", F.col("fitted.room").alias("room"), "after"), "rooms")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES, seed: int = 1,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row of ``docs``: the id, row (a hash of the text),
    source, size (words), source_size, target and copies.  The same documents and
    seed give the same mix.  Rows equal in id, text and source are taken together.
    A null text has no words.  Documents without words are taken as often as the
    whole copies of their source.  A null source is a source of its own.
    """
    sizes = written(
        docs.select(
            F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("row"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = source_targets(sizes, weights, most)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = written(
        targets.withColumn("whole", F.floor(copies + 1e-9))
        .withColumn("blocks", F.ceil(F.col("sized") / RANKED_TOGETHER))
        .withColumn("part", F.greatest(copies - F.col("whole"), F.lit(0.0)))
        .withColumn("source_number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "targets",
    )
    placed = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    units = placed.where("size > 0 and part > 0").groupBy("source_number", "id", "row").agg(
        F.sum("size").alias("words"), F.first("size").alias("size"), F.first("part").alias("part"),
        F.first("blocks").alias("blocks"),
    )
    within = lambda p: F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = lambda p: within(p) / (1 - within(p))
    inclusion = F.col("part") * F.least(F.lit(1.0), F.col("size") / FULL_CHANCE_WORDS)
    rank = odds(_chance(seed)) / odds(inclusion)
    scaled = rank * odds(F.col("part"))  # near the odds of an even place, so blocks have like sizes
    units = units.withColumn("place", scaled / (1 + scaled)).withColumn("block", F.floor(F.col("place") * F.col("blocks")))
    rooms = targets.where("part > 0").select("source_number", (F.col("part") * F.col("source_size")).alias("room"))
    extra = _sampled(units.select("source_number", "id", "row", "place", "words", "block"), rooms).select(
        F.col("source_number").alias("extra_source"), F.col("id").alias("extra_id"), F.col("row").alias("extra_row"),
        F.lit(1).alias("extra"),
    )
    same = (
        F.col("id").eqNullSafe(F.col("extra_id")) & (F.col("row") == F.col("extra_row"))
        & (F.col("source_number") == F.col("extra_source"))
    )
    return placed.join(extra, same, "left").select(
        F.col("id").alias(id_col), "row", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"),
    )


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` (of :func:`mix_sources`) takes it."""
    taken = mix.where("copies > 0").select(
        F.col(id_col).alias("taken_id"), F.col("row").alias("taken_row"), F.col("source").alias("taken_source"),
        F.expr("sequence(1, cast(copies as int))").alias("taken_copies"),
    ).distinct()
    same = (
        F.col(id_col).eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source"))
        & (F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))) == F.col("taken_row"))
    )
    return docs.join(taken, same).select(*(docs[c] for c in docs.columns), F.explode("taken_copies").alias("taken_copy")).drop(
        "taken_copy"
    )
