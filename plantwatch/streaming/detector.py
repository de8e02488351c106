"""Streaming detector and alert notifier.

The detector reads the raw topic and drops replayed copies of a message.  It
routes every reading to the processed topic, each alert also to the alert topic, and
messages that it cannot process to the rejected topic.  One query writes all
of them to a file sink (or Kafka), whose commit log makes every message's rows
appear exactly once across restarts; streams that read the folder see committed
batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantwatch.operators import detect, ingest
from plantwatch.schemas import ALERT_TOPIC, FEED_DDL, PROCESSED_TOPIC, REJECTED_TOPIC, ROUTED_DDL

def unique_stream(raw: DataFrame, copies: bool = True) -> DataFrame:
    """Each message (topic, partition, offset) once, however late or out of order it comes.

    Topics kept as files may hold copies of a message, also in later files, so the
    ids seen so far are kept as checkpointed state: a few bytes for each message of
    the topic.  Kafka delivers each offset once; ``copies=False`` then keeps none."""
    return raw.dropDuplicates(["topic", "partition", "offset"]) if copies else raw


def routed(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """What the detector publishes for each message of ``raw``.

    A reading gives one row on the processed topic, and one more on the alert topic
    when it is an alert.  A message that fails a check gives one row on the rejected
    topic, with its payload and the reason.  Columns: partition, offset, timestamp
    (arrival of the input message), key and value (text), sensor_id, sensor_type,
    reading, threshold, potential_anomaly, alert_level (on alerts only),
    processed_at, reason, topic.
    """
    d = ingest.decode_messages(raw, keep_payload=True).withColumn("reason", ingest.quarantine_reason())
    judged = detect.enrich_readings(detect.detect_anomalies(d, rules))
    reading = F.col("reason").isNull()
    topics = F.when(~reading, F.array(F.lit(REJECTED_TOPIC))).when(
        F.col("potential_anomaly"), F.array(F.lit(PROCESSED_TOPIC), F.lit(ALERT_TOPIC))
    ).otherwise(F.array(F.lit(PROCESSED_TOPIC)))
    out = judged.withColumn("topic", F.explode(topics)).withColumn(
        "alert_level", F.when(F.col("topic") == ALERT_TOPIC, detect.alert_level())
    )
    text = detect.republished(F.col("payload"), F.col("alert_level"))
    return out.select(
        "partition", "offset", F.col("arrival").alias("timestamp"), F.col("sensor_key").alias("key"),
        F.when(reading, text).otherwise(F.col("payload")).alias("value"),
        *(F.when(reading, F.col(c)).alias(n) for c, n in (
            ("sensor_id", "sensor_id"), ("sensor_type", "sensor_type"), ("value", "reading"), ("threshold", "threshold"),
            ("potential_anomaly", "potential_anomaly"), ("alert_level", "alert_level"), ("processed_at", "processed_at"),
        )),
        "reason", "topic",
    )


def start_detector(
    raw_stream: DataFrame,
    rules: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    kafka_options: dict | None = None,
    trigger: dict | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Run the detector over a raw-topic stream; resumes from its checkpoint.

    Messages go to Kafka (``kafka_options``; a rejected one has its reason as a
    header) or to a Parquet folder partitioned by topic.  ``copies`` says whether the
    raw topic may hold copies of a message.
    """
    r = routed(unique_stream(raw_stream, copies), rules)
    if kafka_options:
        reason = F.struct(F.lit("reason").alias("key"), F.col("reason").cast("binary").alias("value"))
        headers = F.when(F.col("reason").isNotNull(), F.array(reason)).alias("headers")
        w = r.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "topic", headers).writeStream.format("kafka")
        w = w.options(**kafka_options)
    else:
        w = r.writeStream.format("parquet").option("path", out_path).partitionBy("topic")
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_routed(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """What the detector has written so far, of one topic or of all."""
    found = spark.read.schema(ROUTED_DDL).parquet(path)
    return found if topic is None else found.where(F.col("topic") == topic)


def stream_routed(spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One of the detector's topics as a stream: each message once, from committed batches only."""
    reader = spark.readStream.schema(ROUTED_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic") == topic)


def notifications(alert_messages: DataFrame) -> DataFrame:
    """One row per message of an alert topic, whoever writes it.

    An alert becomes a notification: location 'unknown', unit '' and level 'WARNING'
    stand for what it leaves out.  A message that fails the detector's checks
    has its payload and ``reason`` instead, and ``broken`` is true."""
    d = ingest.decode_messages(alert_messages, processed=True, keep_payload=True).withColumn("reason", ingest.quarantine_reason())
    broken = F.col("reason").isNotNull()
    told = ("sensor_type", "location", "value", "unit", "alert_level", "event_time_text", "message")
    return detect.format_alerts(d).select(
        "partition", "offset", "sensor_key", *(F.when(~broken, F.col(c)).alias(c) for c in told),
        F.when(broken, F.col("payload")).alias("payload"), "reason", broken.alias("broken"),
    )


def start_alert_feed(alert_stream: DataFrame, out_path: str, checkpoint: str, *, trigger: dict | None = None,
                     copies: bool = True) -> StreamingQuery:
    """Append the notifications of any keyed alert topic to a table; resumes from its checkpoint."""
    return (
        notifications(unique_stream(alert_stream, copies))
        .writeStream.format("parquet")
        .option("path", out_path)
        .partitionBy("broken")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_feed(spark: SparkSession, path: str, broken: bool = False) -> DataFrame:
    """The notifications written so far, or the broken alerts with payload and reason."""
    return spark.read.schema(FEED_DDL).parquet(path).where(F.col("broken") == broken)
