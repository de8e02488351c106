"""License notices in whole texts, found by votes for offset diagonals.

Every pair of neighbouring words of a text is joined, by its hash, to the places
where known notices have that pair.  A pair votes for the diagonal "place in the
text minus place in the notice".  An exact copy gives all its votes to one
diagonal.  A copy with words added or left out spreads them over diagonals close
to each other, which are merged.  Where notices overlap, as those of one family of
licenses do, the best match gives the label.  Only built-in functions of Spark run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Found only where all words stand together.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Found also with a few words changed.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("agpl", "this work is licensed under the gnu affero general public license version 3"),
    ("agpl", "the gnu affero general public license as published by the free software foundation"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("cc0", "the author has waived all copyright and related or neighboring rights to this work"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("gpl", "the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "this work is licensed under the gnu lesser general public license version 3"),
    ("lgpl", "the gnu lesser general public license as published by the free software foundation"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by", "licensed under a creative commons attribution 3 0 unported license"),
    *(
        (label, f"licensed under a creative commons attribution {terms} license")
        for label, names in (
            ("cc-by-nc", ("noncommercial", "noncommercial")),
            ("cc-by-nc-nd", ("noncommercial noderivatives", "noncommercial noderivs")),
            ("cc-by-nc-sa", ("noncommercial sharealike", "noncommercial sharealike")),
            ("cc-by-nd", ("noderivatives", "noderivs")),
            ("cc-by-sa", ("sharealike", "sharealike")),
        )
        for terms in (f"{names[0]} 4 0 international", f"{names[1]} 3 0 unported")
    ),
)
LEAST_SHARE = 0.75  # of a notice's word pairs
DRIFT = 3  # words that may be added or missing within a copy
PART = 63  # word pairs whose votes one long holds


def _words(text: Column) -> Column:
    """The words of a text with A to Z in lower case.

    The Kelvin sign is the only other character that lower() turns into one of
    a to z, so another letter takes its place."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def _pairs(words: str) -> Column:
    return F.expr(f"transform(slice({words}, 2, size({words})), (w, i) -> xxhash64({words}[i], w))")


def notice_pairs(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """(hash, notice, label, exact, pairs, at) for each word pair of each notice of 2 words or more."""
    rows = [(label, text, exact) for exact, group in ((True, phrases), (False, notices)) for label, text in group]
    if any(len(text.split()) < 2 for _, text, _ in rows):
        raise ValueError("a notice has at least 2 words")
    listed = F.array(*(
        F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("text"))
        for k, (label, text, exact) in enumerate(rows)
    ))
    table = spark.range(1).select(F.explode(listed).alias("n")).select("n.*").withColumn("words", F.split("text", " "))
    return table.select("notice", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(_pairs("words")).alias("at", "hash"))


def _with_best(found: DataFrame) -> DataFrame:
    """``found`` with best: whether no better match overlaps the place.

    Notices go before phrases, then the higher score and the longer notice.  Places
    are taken in that order, each unless it overlaps one taken before."""
    by_place = Window.partitionBy("id", "row").orderBy("first_word", "last_word", "notice")
    reached = F.max("last_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("apart", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    found = found.withColumn("cluster", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    match = F.struct(
        "exact", (-F.col("score")).alias("less"), (-F.col("pairs")).alias("shorter"), "notice", "first_word", "last_word", "label", "score"
    )
    clusters = found.groupBy("id", "row", "cluster").agg(F.array_sort(F.collect_list(match)).alias("all"))
    best = F.expr("""
        aggregate(all, slice(all, 1, 0), (s, x) ->
            if(exists(s, y -> x.first_word <= y.last_word and y.first_word <= x.last_word), s, concat(s, array(x))))
    """)
    each = clusters.withColumn("taken", best).select("id", "row", "taken", F.explode("all").alias("x"))
    return each.select("id", "row", "x.*", F.array_contains("taken", F.col("x")).alias("best"))


def find_notices(
    docs: DataFrame, phrases=PHRASES, notices=NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every place where a text has a notice.

    Columns: the id, row (a hash of the text), label, exact, first_word (counted
    from 0), n_words of the span, score (the share of the notice's word pairs
    found) and best (whether no better match overlaps the span).  Phrases need all
    of their pairs on one diagonal.
    """
    known = notice_pairs(docs.sparkSession, phrases, notices)
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("row"), _words(text).alias("words"))
    pairs = words.where("size(words) > 1").select("id", "row", F.posexplode(_pairs("words")).alias("place", "hash"))
    # A pair for each two words of the notices: small whatever the documents are.
    votes = pairs.join(F.broadcast(known), "hash").withColumn("diagonal", F.col("place") - F.col("at"))
    # Which pairs voted is kept as bits, so repeated rows change nothing.
    parts = range((max(len(text.split()) for _, text in (*phrases, *notices)) - 2) // PART + 1)
    seen = (F.bit_or(F.expr(f"if(at div {PART} = {k}, shiftleft(1L, at % {PART}), 0L)")).alias(f"own{k}") for k in parts)
    found = votes.groupBy("id", "row", "notice", "label", "exact", "pairs", "diagonal").agg(*seen)

    line = Window.partitionBy("id", "row", "notice").orderBy("diagonal")
    near = lambda k: F.bit_or(f"own{k}").over(line.rangeBetween(0, DRIFT))
    merged = found.select("*", *(near(k).alias(f"near{k}") for k in parts))
    merged = merged.select("*", *(F.when(F.col("exact"), F.col(f"own{k}")).otherwise(F.col(f"near{k}")).alias(f"bits{k}") for k in parts))
    merged = merged.withColumn("score", sum(F.bit_count(f"bits{k}") for k in parts) / F.col("pairs"))
    good = merged.where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE))
    # A copy that several neighbouring diagonals report counts once.
    before = F.count("*").over(line.rangeBetween(-DRIFT, -1))
    good = good.withColumn("before", before).where("exact or before = 0")
    place = lambda k, bit: F.when(F.col(f"bits{k}") != 0, k * PART + F.expr(bit))
    lowest = F.coalesce(*(place(k, f"bit_count((bits{k} & -bits{k}) - 1)") for k in parts))
    highest = F.coalesce(*(place(k, f"length(bin(bits{k})) - 1") for k in reversed(parts)))
    spans = good.select(
        "id", "row", "notice", "label", "exact", "pairs", "score", (F.col("diagonal") + lowest).cast("long").alias("first_word"),
        (F.col("diagonal") + highest + 1).cast("long").alias("last_word"),
    )
    return _with_best(spans).select(
        F.col("id").alias(id_col), "row", "label", "exact", "first_word",
        (F.col("last_word") - F.col("first_word") + 1).alias("n_words"), "score", "best",
    )


def scan_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What notices each document has.

    Returns a row for each row of ``docs``: the id, n_words, n_base (places of
    the exact phrases), first_word and last_word (the smallest and largest start
    of these), base_labels, labels (these and that of the best match at each place), score (the best).
    Without a notice the labels are empty and the score is 0.  A null text is empty.
    """
    exact = F.col("exact")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = find_notices(docs, id_col=id_col, text_col=text_col).groupBy(F.col(id_col).alias("found_id"), "row").agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(exact | F.col("best"), F.col("label")))).alias("labels"),
        F.max("score").alias("score"),
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    any_case = WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    counted = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_row"), F.regexp_count(text, F.lit(any_case)).cast("long").alias("n_words")
    )
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_row") == F.col("row"))
    return counted.join(found, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
