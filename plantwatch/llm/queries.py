"""Corpus jobs over a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.chat import format_chats
from plantwatch.llm.divergence import source_divergence
from plantwatch.llm.frames import documents
from plantwatch.llm.main_text import extract_main_text
from plantwatch.llm.mixing import mix_sources
from plantwatch.llm.near_duplicates import near_duplicates
from plantwatch.llm.nearest import nearest_vectors
from plantwatch.llm.notices import scan_notices
from plantwatch.llm.packing import pack_documents
from plantwatch.llm.repeats import remove_repeats
from plantwatch.llm.token_files import token_file_round_trip
from plantwatch.llm.top_products import largest_products
from plantwatch.llm.toxicity import score_texts, train


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with their roles repaired, rendered turn by turn."""
    return format_chats(_table(spark, folder, "conversations"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return scan_notices(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that also occur earlier."""
    return remove_repeats(documents(spark, folder), length=20).select("doc_id", "n_words", "n_removed", "kept_sha256")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, approximately."""
    return nearest_vectors(_table(spark, folder, "embeddings"), every=100, k=10)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token-id files, and what these files hold."""
    return token_file_round_trip(documents(spark, folder), _tokenizer("byte_bpe_50k.json"), end_id=0, with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=2, length=4096, with_ids=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def held_out() -> Column:
    """Whether a document's labels are kept from training: a fifth, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> bytes | None:
    """A model from the labels of ``folder`` that are not held out."""
    return train(docs.select("doc_id", "text"), _table(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document."""
    docs = documents(spark, folder)
    return score_texts(docs, toxicity_model(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with the others, exactly."""
    return largest_products(_table(spark, folder, "embeddings"), every=100, k=10)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(documents(spark, folder), shingle=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return source_divergence(documents(spark, folder), least=10, top=10)
