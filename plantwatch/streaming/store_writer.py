"""Streaming point writer: processed readings into the date-partitioned store.

Each micro-batch is validated; invalid messages go to a quarantine table, valid
ones become point rows (three reading fields plus feature fields) and a
metrics row records the batch.  All three tables have a partition for each batch,
which a replayed batch overwrites.  A message without a valid event time is stored
at its arrival, so it gets the same time again.  ``seq`` is the write order: the id
of the batch, which no clock can set back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantwatch.operators import ingest, points
from plantwatch.schemas import ARRIVAL_ORDER, METRICS_DDL, POINTS_DDL
from plantwatch.sources.batches import read_batches, write_batch
from plantwatch.sources.store import by_date
from plantwatch.streaming.detector import unique_stream


class PointWriter:
    """foreachBatch handler writing points, quarantine and metrics tables.

    Batches come from a stream whose replayed copies were already dropped, so
    no further deduplication is done here.  ``clock`` is the time of messages
    without a valid one."""

    def __init__(self, store_path: str, quarantine_path: str, metrics_path: str, clock: Column | None = None,
                 error_alarm_above: int = 10):
        self.store_path = store_path
        self.quarantine_path = quarantine_path
        self.metrics_path = metrics_path
        self.clock = clock
        self.error_alarm_above = error_alarm_above

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        v = ingest.validate_processed(batch, keep_payload=True, dedupe=False)
        v = v.withColumn("payload", F.when(~F.col("valid"), F.col("payload"))).persist()  # only the quarantine needs it
        try:
            if v.isEmpty():
                return
            bad = v.where(~F.col("valid")).select("partition", "offset", "arrival", "sensor_key", "payload", "reason")
            write_batch(bad, self.quarantine_path, batch_id)
            clock = self.clock if self.clock is not None else F.col("arrival")
            pts = points.message_points(v.where(F.col("valid")), clock, keep=("arrival",))
            write_batch(by_date(pts.withColumn("seq", F.lit(batch_id).cast("long"))), self.store_path, batch_id, ("date",))
            write_batch(ingest.ingest_metrics(v, self.error_alarm_above), self.metrics_path, batch_id)
        finally:
            v.unpersist()


def start_point_writer(
    processed_stream: DataFrame,
    writer: PointWriter,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Run the point writer over a processed-topic stream; resumes from its checkpoint."""
    return (
        unique_stream(processed_stream, copies)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Every point row written to the store."""
    return read_batches(spark, store_path, f"{POINTS_DDL}, arrival timestamp")


def current_store(spark: SparkSession, store_path: str, order: tuple[str, ...] = ("seq", "partition", "offset")) -> DataFrame:
    """The latest write of each point field; within a batch, that of the highest
    partition and offset."""
    return points.current_points(read_store(spark, store_path), order)


def last_arrivals(spark: SparkSession, store_path: str) -> DataFrame:
    """The value of each point field from the message that arrived last, in whatever
    order and batches the messages were written."""
    return current_store(spark, store_path, ARRIVAL_ORDER)


def batch_metrics(spark: SparkSession, metrics_path: str, error_alarm_above: int = 10) -> DataFrame:
    """What each batch wrote and rejected, with the totals up to it and the alarm.

    There is one row for each batch, so running totals over them stay small."""
    m = read_batches(spark, metrics_path, METRICS_DDL).withColumnRenamed("batch", "batch_id").drop("error_alarm")
    counts = ("written", "errors", "anomalous_written")
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(c).over(so_far).alias(f"total_{c}") for c in counts]
    return m.select("batch_id", *counts, "last_write", *totals).withColumn("error_alarm", F.col("total_errors") > error_alarm_above)


def total_metrics(spark: SparkSession, metrics_path: str, error_alarm_above: int = 10) -> DataFrame:
    """Point-writer health over all batches written so far."""
    m = read_batches(spark, metrics_path, METRICS_DDL)
    return m.agg(
        F.sum("written").alias("written"),
        F.sum("errors").alias("errors"),
        F.max("last_write").alias("last_write"),
        F.sum("anomalous_written").alias("anomalous_written"),
    ).withColumn("error_alarm", F.col("errors") > F.lit(error_alarm_above))
