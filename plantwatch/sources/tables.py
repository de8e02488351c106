"""Named tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantwatch.schemas import MESSAGE_SCHEMA, RULES_SCHEMA
from plantwatch.sources.topics import read_messages

RAW_MESSAGES = "sensor_messages"
PROCESSED_MESSAGES = "processed_messages"
STORED_POINTS = "stored_points"
THRESHOLD_RULES = "threshold_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def raw_messages(spark: SparkSession, folder: str, starting_offsets="earliest") -> DataFrame:
    """The raw readings topic in Kafka's layout."""
    return read_messages(spark, table_path(folder, RAW_MESSAGES), starting_offsets)


def processed_messages(spark: SparkSession, folder: str, starting_offsets="earliest") -> DataFrame:
    """The processed readings topic in Kafka's layout."""
    return read_messages(spark, table_path(folder, PROCESSED_MESSAGES), starting_offsets)


def stored_points(spark: SparkSession, folder: str) -> DataFrame:
    """Time-series points held by the store, one row per field."""
    return spark.read.parquet(table_path(folder, STORED_POINTS))


def threshold_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Alert thresholds per sensor type."""
    return spark.read.schema(RULES_SCHEMA).parquet(table_path(folder, THRESHOLD_RULES))


__all__ = [
    "MESSAGE_SCHEMA",
    "PROCESSED_MESSAGES",
    "RAW_MESSAGES",
    "STORED_POINTS",
    "THRESHOLD_RULES",
    "processed_messages",
    "raw_messages",
    "stored_points",
    "table_path",
    "threshold_rules",
]
