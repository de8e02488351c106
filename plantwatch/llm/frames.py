"""Written intermediate tables and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantwatch.session import job_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This computes it once, however often it is used, and later stages survive
    the loss of the executors that made it.  Keys without an order of their own
    are compressed well by Parquet, and readers take only the columns they need.
    """
    path = f"{job_folder(df.sparkSession, name)}/table"
    schema = StructType.fromJson(df.schema.jsonValue())
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


FILTER_BITS = 1 << 27  # 16 MB, whatever the number of ids


def probably_among(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The ``rows`` whose id is in ``ids``, and a few others, without moving any row.

    A set of bits of fixed size, one for each hash of an id, goes to every task.  A join
    with the ids themselves then has far fewer rows to shuffle."""
    place = F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))
    bits = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    found = rows.select("*", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
    found = found.join(F.broadcast(written(bits, "id_bits")), "bucket")
    return found.where("getbit(cast(conv(hex(substring(bits, cast(bit div 8 as int) + 1, 1)), 16, 10) as int), cast(bit % 8 as int)) = 1").select(
        *rows.columns
    )


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    column = column.cast(pa.large_binary())
    for begin in range(0, len(column), 256):
        for value in column[begin:begin + 256].to_pylist():
            yield value or b""


def other_columns(df: DataFrame, text_col: str) -> Column:
    """All columns but the text in one struct, which passes through a function
    whatever they are called."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns if c != text_col)).alias("kept")


def with_text(df: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """The ``columns`` that :func:`other_columns` packed, with df's own text."""
    return df.select(*(F.col("text" if c == text_col else f"kept.`{c}`").alias(c) for c in columns))


def record_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)
