"""Keyed message topics: batch and streaming scans, keyed JSON sinks.

A topic is read either from Kafka or from Parquet files with Kafka's column
layout (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``).  The schema is always declared, never inferred.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.schemas import MESSAGE_SCHEMA
from plantwatch.sources.batches import path_exists


def _file_source(path: str) -> tuple[str, str | None]:
    """Split a path to one Parquet file into (folder, file-name filter)."""
    local = path.replace("file:", "", 1)
    if os.path.isfile(local):
        return os.path.dirname(path.rstrip("/")) or ".", os.path.basename(path.rstrip("/"))
    return path, None


def read_messages(
    spark: SparkSession, path: str, starting_offsets: str | dict = "earliest", balance: bool = True
) -> DataFrame:
    """Batch scan of a topic stored as Parquet files in Kafka's layout.

    ``starting_offsets`` is 'earliest' (everything), 'latest' (nothing yet) or a
    ``{partition: first_offset}`` mapping; partitions not named start at the
    beginning.

    With ``balance``, a scan that yields fewer splits than the cluster has cores
    (a few large files with one row group each) is hash-partitioned by message
    id, so decoding runs on every core; the later removal of replayed copies
    reuses that partitioning instead of shuffling again.  Scans of many files
    are left as they are and decode before their (narrower) shuffle.
    """
    df = _apply_start(spark.read.schema(MESSAGE_SCHEMA).parquet(path), starting_offsets)
    if balance:
        splits, cores = _splits_and_cores(df)
        if splits is not None and splits < cores:
            df = df.repartition(cores, "topic", "partition", "offset")
    return df


def _splits_and_cores(df: DataFrame) -> tuple[int | None, int]:
    """Scan splits and cluster cores; splits is None where the session exposes
    no RDD view (then the scan is left as it is)."""
    try:
        return df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return None, 0


def _apply_start(df: DataFrame, starting_offsets: str | dict) -> DataFrame:
    if starting_offsets == "earliest":
        return df
    if starting_offsets == "latest":
        return df.where(F.lit(False))
    if isinstance(starting_offsets, dict):
        cond = F.lit(True)
        for part, first in starting_offsets.items():
            cond = cond & ((F.col("partition") != part) | (F.col("offset") >= first))
        return df.where(cond)
    raise ValueError(f"unknown start position: {starting_offsets!r}")


def read_messages_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    kafka_options: dict | None = None,
    starting_offsets: str | dict | dt.datetime = "earliest",
    position_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of a topic.

    The stream starts at 'earliest', at 'latest' (only messages that come after
    the first start), at an instant or at a ``{partition: first_offset}`` mapping.
    For files, 'latest' and instants are turned into offsets once and saved at
    ``position_path``, so a restart goes on from the same position.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` ...) the
    Kafka source is used and finds the position itself; a mapping must name every
    partition then.  Otherwise ``path`` names Parquet files in Kafka's layout, read with
    the declared schema; a path to a single file is read through a file-name filter.
    """
    if kafka_options:
        reader = spark.readStream.format("kafka")
        if isinstance(starting_offsets, dt.datetime):  # partitions without a message from then on start at their end
            reader = reader.option("startingTimestamp", str(int(_utc(starting_offsets).timestamp() * 1000)))
            reader = reader.option("startingOffsetsByTimestampStrategy", "latest")
        else:
            if isinstance(starting_offsets, dict):  # for the one topic subscribed to
                starting_offsets = json.dumps({kafka_options["subscribe"]: {str(k): v for k, v in starting_offsets.items()}})
            reader = reader.option("startingOffsets", starting_offsets)
        return reader.options(**kafka_options).load()
    if path is None:
        raise ValueError("a path or Kafka options are required")
    folder, name = _file_source(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if starting_offsets == "latest" or isinstance(starting_offsets, dt.datetime):
        starting_offsets = start_positions(spark, path, starting_offsets, position_path)
    return _apply_start(reader.parquet(folder), starting_offsets)


def _utc(instant: dt.datetime) -> dt.datetime:
    """Times without a zone are in UTC."""
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)


def start_positions(
    spark: SparkSession, path: str, start: str | dict | dt.datetime, position_path: str | None = None
) -> dict[int, int]:
    """The offset at which each partition of a topic kept as files starts.

    'earliest' is the first message there, 'latest' the one after the last.  An
    instant means the smallest offset that arrived at or after it, or the end of a
    partition that has none.  Partitions that a mapping leaves out start at the
    earliest.  The first call saves its answer at ``position_path``, and later calls
    return that, whatever has been added since."""
    if position_path and path_exists(spark, f"{position_path}/_SUCCESS"):
        return {r["partition"]: r["first"] for r in spark.read.parquet(position_path).collect()}
    end = F.max("offset") + 1
    first = F.min("offset")
    if isinstance(start, dt.datetime):
        since = F.timestamp_micros(F.lit(round(_utc(start).timestamp() * 1_000_000)))
        first = F.coalesce(F.min(F.when(F.col("timestamp") >= since, F.col("offset"))), end)
    elif start == "latest":
        first = end
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    # One row for each partition of the topic.
    found = {r[0]: r[1] for r in messages.groupBy("partition").agg(first).collect()}
    if isinstance(start, dict):
        found |= start
    if position_path:
        spark.createDataFrame(list(found.items()), "partition int, first bigint").write.mode("overwrite").parquet(position_path)
    return found


def topic_messages(raw: DataFrame) -> DataFrame:
    """One row per message with key and payload as text.

    Rows identical in (topic, partition, offset) are copies of one message and
    give one row; producer retries at other offsets stay.  Columns: topic,
    partition, offset, arrival, sensor_key, payload.
    """
    return (
        raw.select(
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("arrival"),
            F.col("key").cast("string").alias("sensor_key"),
            F.col("value").cast("string").alias("payload"),
        )
        .dropDuplicates(["topic", "partition", "offset"])
    )


def read_topic(spark: SparkSession, path: str, starting_offsets: str | dict = "earliest") -> DataFrame:
    """The raw topic as delivered: partition, offset, arrival, sensor_key, payload."""
    return topic_messages(read_messages(spark, path, starting_offsets)).drop("topic")


def keyed_json(fields: list[str]):
    """JSON object text of ``fields``; null fields are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})


def json_with_non_finite(text):
    """JSON text with non-finite ``value`` numbers written as bare NaN/Infinity
    tokens, as the producer writes them, instead of strings."""
    return F.regexp_replace(text, r'"value":"(NaN|Infinity|-Infinity)"', '"value":$1')
