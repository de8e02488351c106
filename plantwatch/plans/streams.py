"""Streaming jobs run over a folder of tables.

Each job reads a topic table as a stream (declared schema, earliest offset),
runs the service until everything available is processed, and returns its
final result read back from the service's output tables.  Outputs and
checkpoints go to a new folder under the session's checkpoint directory;
running a service again on the same folders resumes from its checkpoints.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions import MICROS_PER_MINUTE
from plantwatch.operators import ingest
from plantwatch.operators.audit import delivery_audit as audit
from plantwatch.schemas import ALERT_TOPIC, NOTIFICATION_COLUMNS, POINT_KEY, PROCESSED_TOPIC, READING_COLUMNS, REJECTED_TOPIC
from plantwatch.session import job_folder
from plantwatch.sources import tables
from plantwatch.sources.topics import read_messages_stream, start_positions
from plantwatch.streaming import detector, live, rolling_state, store_writer

# When the monitoring jobs below take a message without a valid event time to be measured.
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
OUTAGE_END = dt.datetime(2024, 6, 15, 12, tzinfo=dt.timezone.utc)


@dataclass
class Folders:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def _raw_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    return read_messages_stream(spark, tables.table_path(folder, tables.RAW_MESSAGES), **options)


def run_detector(spark: SparkSession, folder: str, out: Folders, starting_offsets: str | dict | dt.datetime = "earliest",
                 max_files_per_trigger: int | None = None) -> None:
    """Runs the detector over everything available; running it again on ``out`` goes on from there."""
    raw = _raw_stream(spark, folder, starting_offsets=starting_offsets, position_path=out.position,
                      max_files_per_trigger=max_files_per_trigger)
    detector.start_detector(raw, tables.threshold_rules(spark, folder), out.routed, out.checkpoints + "/detector").awaitTermination()


def read_stream(spark: SparkSession, folder: str, starting_offsets: str = "earliest") -> DataFrame:
    """Stream the raw topic (declared schema, start position a parameter) into a
    message table and read it back: partition, offset, arrival, sensor_key,
    payload, one row per message."""
    out = Folders(job_folder(spark, "read_stream"))
    raw = detector.unique_stream(_raw_stream(spark, folder, starting_offsets=starting_offsets))
    msgs = raw.select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        F.col("key").cast("string").alias("sensor_key"), F.col("value").cast("string").alias("payload"),
    )
    msgs.writeStream.format("parquet").option("path", out.messages).option(
        "checkpointLocation", out.checkpoints).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(out.messages)


def detect_and_route(spark: SparkSession, folder: str, starting_offsets: str = "earliest") -> DataFrame:
    """Streaming detector over the raw topic: one processed row per detector row
    and one more alert row per alert."""
    out = Folders(job_folder(spark, "detect_and_route"))
    run_detector(spark, folder, out, starting_offsets)
    return detector.read_routed(spark, out.routed).where(F.col("topic") != REJECTED_TOPIC).select(
        "topic", "partition", "offset", F.col("key").alias("sensor_key"), "sensor_id", "sensor_type",
        F.col("reading").alias("value"), "threshold", "potential_anomaly", "alert_level", "processed_at",
    )


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the detector over the raw topic and compares its outputs with the topic, partition by partition."""
    out = Folders(job_folder(spark, "delivery_audit"))
    run_detector(spark, folder, out)
    raw = spark.read.parquet(tables.table_path(folder, tables.RAW_MESSAGES))
    return audit(raw, detector.read_routed(spark, out.routed))


def replay_alerts(spark: SparkSession, folder: str, start: str | dict | dt.datetime = OUTAGE_END,
                  out: Folders | None = None) -> DataFrame:
    """The alerts among the messages from ``start`` on: 'earliest', 'latest', an instant or
    offsets by partition.  With the ``out`` of an earlier run it goes on where that stopped."""
    out = out or Folders(job_folder(spark, "replay_alerts"))
    # The position is turned into offsets once and saved, so that every run starts from the same ones.
    first = start_positions(spark, tables.table_path(folder, tables.RAW_MESSAGES), start, out.position)
    run_detector(spark, folder, out, first)
    # One row for each partition of the topic; a partition that came later was read from its beginning.
    positions = spark.createDataFrame(list(first.items()), "partition int, start_offset bigint")
    alerts = detector.read_routed(spark, out.routed, ALERT_TOPIC).join(F.broadcast(positions), "partition", "left")
    return alerts.select(
        "partition", "offset", F.coalesce("start_offset", F.lit(0).cast("long")).alias("start_offset"), "sensor_id", "sensor_type",
        F.col("reading").alias("value"), "threshold", "alert_level",
    )


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming notifier over the detector's alert stream."""
    out = Folders(job_folder(spark, "alert_feed"))
    run_detector(spark, folder, out)
    alerts = detector.stream_routed(spark, out.routed, ALERT_TOPIC)
    detector.start_alert_feed(alerts, out.feed, out.checkpoints + "/feed", copies=False).awaitTermination()
    return detector.read_feed(spark, out.feed).select(*NOTIFICATION_COLUMNS)


def persist_points(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming point writer over the processed topic; returns the stored points."""
    out = Folders(job_folder(spark, "persist_points"))
    _write_points(spark, folder, out)
    return store_writer.read_store(spark, out.store).select(
        "partition", "offset", "measurement", "sensor_id", "sensor_type", "machine_id", "location", "time",
        "field", "value", "date",
    )


def _write_points(spark: SparkSession, folder: str, out: Folders, max_files_per_trigger: int | None = None) -> None:
    src = read_messages_stream(spark, tables.table_path(folder, tables.PROCESSED_MESSAGES), max_files_per_trigger=max_files_per_trigger)
    writer = store_writer.PointWriter(out.store, out.quarantine, out.metrics)
    store_writer.start_point_writer(src, writer, out.checkpoints).awaitTermination()


def point_writer_batch_metrics(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the point writer over the processed topic; one row per micro-batch with running totals."""
    out = Folders(job_folder(spark, "point_writer_batch_metrics"))
    _write_points(spark, folder, out, max_files_per_trigger)
    return store_writer.batch_metrics(spark, out.metrics)


def detect_and_store(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF, out: Folders | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole monitoring service: the detector publishes readings and alerts, the
    point writer follows its processed topic, and the store's current points come back.

    Of several messages that write one point field, the one that arrived last counts.
    ``as_of`` stands for missing event times.  With the ``out`` of an earlier run both
    streams go on where they stopped."""
    out = out or Folders(job_folder(spark, "detect_and_store"))
    run_detector(spark, folder, out, max_files_per_trigger=max_files_per_trigger)
    processed = detector.stream_routed(spark, out.routed, PROCESSED_TOPIC, max_files_per_trigger)
    writer = store_writer.PointWriter(out.store, out.quarantine, out.metrics, clock=F.lit(as_of))
    store_writer.start_point_writer(processed, writer, out.checkpoints + "/points", copies=False).awaitTermination()
    return store_writer.last_arrivals(spark, out.store).select(*POINT_KEY, "value", "date")


def rolling_features_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming rolling features in arrival order with state across batches."""
    out = Folders(job_folder(spark, "rolling_features_stream"))
    raw = detector.unique_stream(_raw_stream(spark, folder))
    rolling_state.start_rolling_features(ingest.normalize_stream(raw), out.features, out.checkpoints).awaitTermination()
    return rolling_state.read_features(spark, out.features)


def _run_live(spark: SparkSession, folder: str, name: str, **options) -> live.LiveAnalysis:
    out = Folders(job_folder(spark, name))
    service = live.LiveAnalysis(out.live, **options)
    live.start_live_analysis(_raw_stream(spark, folder), service, out.checkpoints).awaitTermination()
    return service


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The accumulated history of every cycle's readings, duplicates kept."""
    return _run_live(spark, folder, "union_batches", snapshot_every=0, summaries=False).history(spark).select(*READING_COLUMNS)


def live_cycle_summary(spark: SparkSession, folder: str, interval_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Per-cycle summaries of newly arrived readings."""
    service = _run_live(spark, folder, "live_cycle_summary", interval_us=interval_us, snapshot_every=0)
    return service.summaries(spark).select("cycle_start", "sensor_type", "readings", "first_time", "last_time", "anomalies")


def live_cycle_histogram(spark: SparkSession, folder: str, interval_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Each cycle's ten-bin histogram per sensor type, over that cycle's readings only."""
    service = _run_live(spark, folder, "live_cycle_histogram", interval_us=interval_us, snapshot_every=0)
    return service.histograms(spark).select("cycle_start", "sensor_type", "bin", "lower", "upper", "count")


def history_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The shutdown snapshot of the accumulated, deduplicated history."""
    service = _run_live(spark, folder, "history_snapshots", summaries=False)
    service.finish(spark)
    return service.snapshot_rows(spark)


def snapshot_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every periodic snapshot and the final one, with size and time range."""
    service = _run_live(spark, folder, "snapshot_log", summaries=False)
    service.finish(spark)
    return service.snapshot_log(spark)


def live_analysis(spark: SparkSession, folder: str, interval_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """The whole live service: per-cycle summaries with the number of histogram
    bins written per cycle, plus periodic and final snapshots on disk."""
    service = _run_live(spark, folder, "live_analysis", interval_us=interval_us)
    service.finish(spark)
    summary = service.summaries(spark).where(F.col("sensor_type").isNull()).drop("sensor_type")
    bins = service.histograms(spark).groupBy("cycle_start").agg(F.count(F.lit(1)).alias("histogram_bins"))
    return summary.join(bins, on="cycle_start", how="left")


__all__ = [
    "alert_feed",
    "delivery_audit",
    "detect_and_route",
    "detect_and_store",
    "history_snapshots",
    "live_analysis",
    "live_cycle_histogram",
    "live_cycle_summary",
    "persist_points",
    "point_writer_batch_metrics",
    "read_stream",
    "replay_alerts",
    "rolling_features_stream",
    "snapshot_log",
    "union_batches",
]
