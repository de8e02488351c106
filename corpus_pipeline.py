"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels table,
and works on all that the stage before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.frames import documents, written
from plantwatch.llm.mixing import mix_sources, take_copies
from plantwatch.llm.near_duplicates import near_duplicates
from plantwatch.llm.packing import pack_documents
from plantwatch.llm.queries import toxicity_model
from plantwatch.llm.repeats import cut_repeats
from plantwatch.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out the documents that the toxicity model rejects."""
    return without_toxic(docs, toxicity_model(spark, docs, folder))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with text_number: the id, or a number of its own for each further text under one id."""
    row = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("shared_id"), row.alias("row")).groupBy("shared_id")
    shared = texts.agg(F.min("row").alias("first_row"), F.max("row").alias("last_row")).where("first_row <> last_row")
    # Few ids have several texts, so this is small and leaves the documents in place.
    shared = written(shared.select("shared_id", "first_row"), "shared_ids")
    own = F.lit(2**62) + F.pmod(F.xxhash64("doc_id", row), F.lit(2**62))
    number = F.when(row != F.col("first_row"), own).otherwise(F.col("doc_id"))
    return docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left").select(*docs.columns, number.alias("text_number"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word shingles.

    Rows equal in id and text count as one document; different texts under one id
    are judged each by itself.  Rows without an id all stay."""
    numbered = _numbered(docs)
    groups = near_duplicates(numbered, id_col="text_number", shingle=5, percent=80)
    extra = groups.where("not kept").select("text_number").distinct()
    named = numbered.where("doc_id is not null").join(extra, "text_number", "left_anti").dropDuplicates(["text_number"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 40 words or more that also occur earlier; no document goes."""
    return cut_repeats(docs, length=40)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the weights of the sources want."""
    return take_copies(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens, piece by piece with their ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, length=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next begins."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
