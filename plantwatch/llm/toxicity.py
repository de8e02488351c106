"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and the beginnings of its words.  The model
adds a weight for each term it knows and an interaction for each pair of them
(the product of two short vectors), so words that are toxic only together count
as well.  It knows the terms that tell the labels apart best.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from plantwatch.llm.frames import other_columns, texts, with_text
from plantwatch.llm.words import word_hashes
from plantwatch.session import ship_package

BUCKET_BITS = 22
BEGINNINGS = (4, 5, 6)  # bytes
TERMS = 2048
LEAST_GAIN = 3.0  # less is mostly chance
FACTORS = 8
EXAMPLES = 4000  # of each label, at most

# Digits, letters and every byte of a character outside ASCII.
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(text: bytes) -> np.ndarray:
    """The buckets of a text's distinct terms."""
    text = text.lower()
    kinds = [word_hashes(text, _LETTERS), *(word_hashes(text, _LETTERS, n) for n in BEGINNINGS)]
    hashes = np.concatenate([x + np.uint64(k) for k, x in enumerate(kinds)])
    return np.unique((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def telling_terms(found: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The buckets whose presence says most about the label, by likelihood ratio."""
    size = 1 << BUCKET_BITS
    counts = [
        np.bincount(np.concatenate([np.empty(0, np.int32), *(x for x, y in zip(found, toxic, strict=True) if y == label)]),
                    minlength=size) for label in (0, 1)
    ]
    known = np.flatnonzero(counts[0] + counts[1] >= 2)
    n = [max(1, int((toxic == label).sum())) for label in (0, 1)]
    gain = np.zeros(len(known))
    share = (counts[0][known] + counts[1][known]) / sum(n)
    for label in (0, 1):
        for seen, expected in ((counts[label][known], share), (n[label] - counts[label][known], 1 - share)):
            gain += seen * np.log(np.maximum(seen, 1e-9) / np.maximum(n[label] * expected, 1e-9))
    best = np.argsort(-gain, kind="stable")[:TERMS]
    return np.sort(known[best[gain[best] >= LEAST_GAIN]])


def fit(found: list[np.ndarray], toxic: np.ndarray, steps: int = 150) -> dict[str, np.ndarray]:
    """Fits the model by Adam on all examples at once; the two labels weigh the same."""
    buckets = telling_terms(found, toxic)
    x = np.stack([np.isin(buckets, y, assume_unique=True) for y in found]).astype(np.float32)
    weight = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())).astype(np.float32)
    start = np.random.default_rng(7).normal(0, 0.01, (len(buckets), FACTORS))
    model = [np.zeros(1, np.float32), np.zeros(len(buckets), np.float32), start.astype(np.float32)]
    first, second = ([np.zeros_like(p) for p in model] for _ in range(2))
    for step in range(1, steps + 1):
        bias, linear, factors = model
        sums = x @ factors
        raw = bias + x @ linear + 0.5 * (sums**2 - x @ factors**2).sum(axis=1)
        error = weight * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic)
        slopes = [
            error.sum(keepdims=True),
            x.T @ error + 1e-4 * linear,
            x.T @ (error[:, None] * sums) - factors * (x.T @ error)[:, None] + 1e-3 * factors,
        ]
        for p, m, v, slope in zip(model, first, second, slopes, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return {"buckets": buckets, "bias": model[0], "linear": model[1], "factors": model[2]}


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The model and each bucket's place in it; a Python worker keeps them."""
    parts = pickle.loads(model)
    places = np.full(1 << BUCKET_BITS, -1, dtype=np.int16)
    places[parts["buckets"]] = np.arange(len(parts["buckets"]))
    return parts, places


def score(text: bytes, model: bytes) -> float:
    parts, places = _loaded(model)
    known = places[terms(text)]
    known = known[known >= 0]
    factors = parts["factors"][known]
    pairs = 0.5 * (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum()
    raw = float(parts["bias"][0] + parts["linear"][known].sum() + pairs)
    return float(1 / (1 + np.exp(-min(30.0, max(-30.0, raw)))))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "toxic": batch.column(1), "terms": pa.array([terms(x).tobytes() for x in texts(batch.column(0))], pa.binary())
        })


def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, found = [], []
    for batch in batches:
        toxic += batch.column(0).to_pylist()
        found += [np.frombuffer(x, np.int32) for x in batch.column(1).to_pylist()]
    order = sorted(range(len(found)), key=lambda k: found[k].tobytes())  # the same model however rows arrive
    model = fit([found[k] for k in order], np.array([toxic[k] for k in order], np.float32)) if found else None
    yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> bytes | None:
    """Fits the model on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most ``examples`` documents of each label are used, chosen by a hash of
    their id.  Labels other than 0 and 1 are ignored; of contradicting labels the
    toxic one counts.  None if there is no labelled document."""
    ship_package(docs.sparkSession)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [
        labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for label in (0, 1)
    ]
    # Twice ``examples`` ids at most, so they go to every executor and texts stay in place.
    labelled = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")
    found = labelled.mapInArrow(_examples, "toxic int, terms binary")
    model = bytes(found.repartition(1).mapInArrow(_fit_all, "model binary").first()[0])
    return None if pickle.loads(model) is None else model


def _score_batches(batches: Iterator[pa.RecordBatch], model: bytes | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [0.0 if model is None else score(x, model) for x in texts(batch.column(1))]
        yield pa.RecordBatch.from_pydict({"kept": batch.column(0), "text": batch.column(1), "score": np.array(scores, np.float64)})


def _scored(docs: DataFrame, model: bytes | None, text_col: str) -> DataFrame:
    """kept (the other columns), text and score."""
    ship_package(docs.sparkSession)
    rows = docs.select(other_columns(docs, text_col), F.col(text_col).alias("text"))
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return rows.mapInArrow(partial(_score_batches, model=model), schema)


def score_texts(docs: DataFrame, model: bytes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the toxicity score (0 to 1) of each row.

    Only the text decides the score.  An empty or null text gets the score of a
    text without known terms, and without a model every score is 0."""
    scored = _scored(docs.select(id_col, text_col), model, text_col)
    return scored.select(F.col("kept")[id_col].alias(id_col), "score")


def without_toxic(docs: DataFrame, model: bytes | None, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score less than ``limit``, with all their columns."""
    return with_text(_scored(docs, model, text_col).where(F.col("score") < limit), docs.columns, text_col)
