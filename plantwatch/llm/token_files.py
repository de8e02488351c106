"""Token-id files with one shared zstandard dictionary.

Layout of a file, with little-endian numbers:

| Bytes | Content |
| --- | --- |
| 8 | ``TOKENS01`` |
| 32 | SHA-256 of the dictionary (of nothing, if there is none) |
| 4, 4 | number of documents; bytes of each id (2 or 4) |
| 8 | ids in the file |
| 24 for each document | document id, ids before it in this file, end of its frame |
| rest | a zstandard frame for each document, then a line end |

A document is read by its index entry and one short frame.  Files in the order
of their names hold the documents in ascending order of their ids.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.frames import record_batch
from plantwatch.llm.tokens import tokenizer_of
from plantwatch.session import job_folder, ship_package

MAGIC = b"TOKENS01"
HEADER = np.dtype([("magic", "S8"), ("dictionary", "V32"), ("documents", "<u4"), ("width", "<u4"), ("ids", "<u8")])
ENTRY = np.dtype([("id", "<i8"), ("start", "<u8"), ("end", "<u8")])
NO_ID = -(2**63)
SAMPLE_DOCUMENTS = 1000
DICTIONARY_BYTES = 64 * 1024
FILE_BYTES = 8 << 20
RANGE_BYTES = 1 << 26  # of text that one task encodes


class TokenFile:
    """Reads documents of one file's bytes."""

    def __init__(self, data: bytes, dictionary: bytes = b""):
        self.header = np.frombuffer(data, HEADER, 1)[0]
        if self.header["magic"] != MAGIC:
            raise ValueError("not a token file")
        if self.header["dictionary"].tobytes() != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        self.index = np.frombuffer(data, ENTRY, int(self.header["documents"]), HEADER.itemsize)
        self.frames = memoryview(data)[HEADER.itemsize + self.index.nbytes:]
        self.reader = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, place: int) -> np.ndarray:
        """The ids of the document at ``place`` in the index."""
        begin = int(self.index["end"][place - 1]) if place else 0
        data = self.reader.decompress(self.frames[begin:int(self.index["end"][place])])
        return np.frombuffer(data, f"<u{self.header['width']}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None if the file doesn't hold it."""
        place = int(np.searchsorted(self.index["id"], doc_id))
        return self.ids(place) if place < len(self.index) and self.index["id"][place] == doc_id else None


LEVEL = 3


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    if not data:
        return None
    dictionary = zstandard.ZstdCompressionDict(data)
    dictionary.precompute_compress(level=LEVEL)  # once, not for each document
    return dictionary


def _packed(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _width(path: str) -> int:
    return 2 if tokenizer_of(path).tokenizer.get_vocab_size() <= 65536 else 4


def _train(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    end, width = np.uint32(end_id).tobytes(), _width(path)
    samples = []
    for batch in batches:
        for ids in tokenizer_of(path).encode_all(batch.column(0)):
            data = _packed(ids + end, width)
            samples += [data[k:k + 8192] for k in range(0, len(data), 8192)]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        dictionary = zstandard.train_dictionary(size, samples).as_bytes() if size >= 256 else b""
    except zstandard.ZstdError:  # too few or too uniform samples
        dictionary = b""
    yield record_batch(dictionary=pa.array([dictionary], pa.binary()))


def train_dictionary(docs: DataFrame, path: str, end_id: int, sample: int = SAMPLE_DOCUMENTS) -> bytes:
    """A dictionary for the id arrays of ``docs`` (id, text), from ``sample`` of them at most."""
    chosen = docs.orderBy(F.xxhash64("id"), "id").limit(sample).select("text").coalesce(1)
    rows = chosen.mapInArrow(partial(_train, path=path, end_id=end_id), "dictionary binary").collect()
    return bytes(rows[0][0]) if rows else b""


def _file(entries: list[tuple[int, int, int]], frames: list[bytes], ids: int, width: int, digest: bytes) -> bytes:
    header = np.array([(MAGIC, np.void(digest), len(entries), width, ids)], HEADER)
    return b"".join([header.tobytes(), np.array(entries, ENTRY).tobytes(), *frames])


def _write_files(batches: Iterator[pa.RecordBatch], path: str, end_id: int, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    end, width = np.uint32(end_id).tobytes(), _width(path)
    digest = hashlib.sha256(dictionary).digest()
    writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(dictionary))
    entries, frames, size, count = [], [], 0, 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer_of(path).encode_all(batch.column(1)), strict=True):
            frames.append(writer.compress(_packed(ids + end, width)))
            size += len(frames[-1])
            entries.append((doc_id, count, size))
            count += len(ids) // 4 + 1
            if size >= FILE_BYTES:
                yield record_batch(file=pa.array([_file(entries, frames, count, width, digest)], pa.binary()))
                entries, frames, size, count = [], [], 0, 0
    if entries:
        yield record_batch(file=pa.array([_file(entries, frames, count, width, digest)], pa.binary()))


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> bytes:
    """Writes the ids of every text, each followed by ``end_id``, and returns the dictionary.

    ``folder`` gets the files under ``tokens`` and the dictionary under
    ``dictionary``.  Spark writes both, so any file system that it knows will do.
    Documents are sorted by id, those without one first, and repeated rows stay.
    A null text is empty.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(docs, tokenizer, end_id)
    # Ranges of ids for all tasks, and more of them for tables too large for that.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(size // RANGE_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    files = (
        docs.repartitionByRange(ranges, "id")
        .sortWithinPartitions("id", F.xxhash64("text"))
        .mapInArrow(partial(_write_files, path=tokenizer, end_id=end_id, dictionary=dictionary), "file binary")
    )
    # The text writer copies a string's bytes as they are and adds a line end.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{folder}/tokens")
    spark = docs.sparkSession
    spark.createDataFrame([(dictionary,)], "file binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    return dictionary


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = [np.frombuffer(x.as_buffer(), HEADER, 1)[0] if len(x.as_buffer()) >= HEADER.itemsize else None
                 for x in batch.column(1)]
        yield record_batch(path=batch.column(0), ids=pa.array([0 if x is None else int(x["ids"]) for x in heads], pa.int64()))


def _read_files(batches: Iterator[pa.RecordBatch], dictionary: bytes, with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            data = content.as_buffer()
            if len(data) < HEADER.itemsize:  # Spark leaves an empty file for an empty table
                continue
            file = TokenFile(data, dictionary)
            for begin in range(0, len(file.index), 500):
                places = range(begin, min(begin + 500, len(file.index)))
                ids = [file.ids(k) for k in places]
                index = file.index[begin:begin + 500]
                yield record_batch(
                    path=pa.array([path.as_py()] * len(ids), pa.string()), id=index["id"].copy(),
                    place=index["start"].astype(np.int64), n_tokens=np.array([len(x) for x in ids], np.int64),
                    crc=np.array([zlib.crc32(x) for x in ids], np.int64),
                    **({"ids": pa.array([x.tobytes() for x in ids], pa.binary())} if with_ids else {}),
                )


def read_token_files(
    spark: SparkSession, folder: str, dictionary: bytes | None = None, id_col: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """Every document of the files: its id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as unsigned 32-bit numbers) and, with ``with_ids``, ids (their bytes)."""
    ship_package(spark)
    if dictionary is None:
        dictionary = bytes(spark.read.parquet(f"{folder}/dictionary").first()[0])
    files = spark.read.format("binaryFile").load(f"{folder}/tokens").select("path", "content")
    # One row for each file, in the order of the names.
    heads = files.select("path", F.substring("content", 1, HEADER.itemsize))
    sizes = heads.mapInArrow(_file_sizes, "path string, ids long")
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    rows = files.mapInArrow(
        partial(_read_files, dictionary=dictionary, with_ids=with_ids),
        "path string, id long, place long, n_tokens long, crc long" + ", ids binary" * with_ids,
    )
    return rows.join(starts, "path").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), (F.col("first") + F.col("place")).alias("start"),
        "n_tokens", F.col("crc").alias("ids_crc32"), *["ids"] * with_ids,
    )


def token_file_round_trip(docs: DataFrame, tokenizer: str, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Writes token files to a new folder of the shared work folder and reads them back."""
    folder = job_folder(docs.sparkSession, "token_files")
    dictionary = write_token_files(docs, tokenizer, folder, end_id)
    return read_token_files(docs.sparkSession, folder, dictionary, with_ids=with_ids)
