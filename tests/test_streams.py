"""Streaming jobs equal their batch counterparts, across several micro-batches
and a restart from the checkpoint part-way through the input."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from made_messages import messages
from pyspark.sql import Window
from pyspark.sql import functions as F
from windows import same_features, window_features

from plantwatch.functions import MICROS_PER_MINUTE
from plantwatch.operators import detect
from plantwatch.operators.audit import delivery_audit
from plantwatch.plans import jobs, streams
from plantwatch.plans.streams import Folders, run_detector
from plantwatch.schemas import ALERT_TOPIC, PROCESSED_TOPIC, READINGS_DDL, REJECTED_TOPIC
from plantwatch.sources import tables
from plantwatch.sources.topics import read_messages_stream
from plantwatch.streaming import detector, rolling_state, store_writer


def _split(spark, src_folder, name, parts=3):
    """Copy a topic table into ``parts`` arrival-ordered chunks under a new folder."""
    root = tempfile.mkdtemp(prefix="plantwatch-stream-")
    raw = spark.read.parquet(tables.table_path(src_folder, name))
    ranked = raw.withColumn("_chunk", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    chunks = [ranked.where(F.col("_chunk") == i + 1).drop("_chunk") for i in range(parts)]
    spark.read.parquet(tables.table_path(src_folder, tables.THRESHOLD_RULES)).write.parquet(
        tables.table_path(root, tables.THRESHOLD_RULES)
    )
    return root, chunks


def _feed(chunk, root, name):
    chunk.coalesce(1).write.mode("append").parquet(tables.table_path(root, name))


@pytest.fixture(scope="module")
def raw_split(spark, sf0001):
    return _split(spark, sf0001, tables.RAW_MESSAGES)


def test_detector_equals_batch_across_restart(spark, sf0001, raw_split):
    root, chunks = raw_split
    out = Folders(tempfile.mkdtemp(prefix="plantwatch-out-"))
    _feed(chunks[0], root, tables.RAW_MESSAGES)
    run_detector(spark, root, out)
    for c in chunks[1:]:
        _feed(c, root, tables.RAW_MESSAGES)
    run_detector(spark, root, out, max_files_per_trigger=1)
    run_detector(spark, root, out)
    written = detector.read_routed(spark, out.routed)
    got = written.where("reason is null")
    key = ["topic", "partition", "offset"]
    assert got.groupBy(*key).count().where("count > 1").count() == 0
    det = jobs.detector_rows(spark, sf0001)
    want = det.select(F.lit("processed-sensor-data").alias("topic"), "partition", "offset", "threshold").unionByName(
        det.where("potential_anomaly").select(F.lit("anomaly-alerts").alias("topic"), "partition", "offset", "threshold")
    )
    assert got.select(*key, "threshold").exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*key, "threshold")).count() == 0
    bad = ["partition", "offset", "reason"]
    q = written.where("reason is not null").select(*bad)
    assert sorted(q.collect()) == sorted(jobs.quarantine_messages(spark, sf0001).select(*bad).collect())


def test_alert_feed_once_per_alert(spark, sf0001):
    root, chunks = _split(spark, sf0001, tables.RAW_MESSAGES, parts=2)
    out = Folders(tempfile.mkdtemp(prefix="plantwatch-out-"))
    for c in chunks:
        _feed(c, root, tables.RAW_MESSAGES)
    run_detector(spark, root, out, max_files_per_trigger=1)
    for _ in range(2):
        alerts = detector.stream_routed(spark, out.routed, ALERT_TOPIC, max_files_per_trigger=1)
        detector.start_alert_feed(alerts, out.feed, out.checkpoints + "/feed", copies=False).awaitTermination()
    feed = detector.read_feed(spark, out.feed)
    assert feed.count() == jobs.alerts(spark, sf0001).count()
    assert feed.select("partition", "offset").distinct().count() == feed.count()


def test_rolling_stream_follows_arrival_order(spark, tmp_path):
    # Made-up readings, 60% of them of one sensor; event times jump back now and then.
    rng = random.Random(4)
    rows, start = [], dt.datetime(2024, 6, 1)
    for k in range(600):
        sensor = "busy" if rng.random() < 0.6 else f"s{rng.randrange(12)}"
        time = start + dt.timedelta(seconds=60 * k - rng.choice([0, 0, 0, 500]))
        rows.append((k % 3, k // 3, start + dt.timedelta(minutes=k), time, sensor, "gas", "x", rng.choice([None, *range(9)]), "", False))
    topic, out = f"{tmp_path}/readings", f"{tmp_path}/out"
    for k in range(4):
        part = spark.createDataFrame([(*r[:7], None if r[7] is None else float(r[7]), *r[8:]) for r in rows[150 * k:150 * (k + 1)]], READINGS_DDL)
        part.coalesce(1).write.mode("append").parquet(topic)
        if k in (1, 3):  # stops after two batches, then goes on
            stream = spark.readStream.schema(READINGS_DDL).option("maxFilesPerTrigger", 1).parquet(topic)
            rolling_state.start_rolling_features(stream, out, f"{tmp_path}/checkpoint").awaitTermination()
    # The last batch once more, as after a failure.
    rolling_state.RollingFeatures(out)(part, 3)
    got = {(r.partition, r.offset): r for r in rolling_state.read_features(spark, out).collect()}
    seen: dict[str, list] = {}
    for partition, offset, _, time, sensor, _, _, value, _, _ in rows:
        if value is None:
            continue
        seen.setdefault(sensor, []).append((time, float(value)))
        want = window_features(*map(list, zip(*seen[sensor][-10:])))
        found = got.pop((partition, offset))
        assert same_features(found, want), (found, want)
    assert not got


def _reading(minute: int, offset: int, sensor: str, second: float) -> tuple:
    start = dt.datetime(2024, 6, 1)
    return (0, offset, start + dt.timedelta(minutes=minute), start + dt.timedelta(seconds=second), sensor, "gas", "x", 1.0, "", False)


@pytest.fixture()
def split_topic(spark, sf0001, tmp_path):
    """The raw topic stored as one file for each group of partitions, so arrival times restart with each file."""
    raw = spark.read.parquet(f"{sf0001}/sensor_messages.parquet")
    folder = tmp_path / "topic"
    for k in range(4):
        raw.where(F.col("partition") % 4 == k).coalesce(1).write.mode("append").parquet(str(folder))
    return str(folder)


def test_no_message_is_lost_when_partitions_arrive_one_after_the_other(spark, split_topic, tmp_path):
    source = read_messages_stream(spark, split_topic, max_files_per_trigger=1)
    detector.start_detector(source, detect.default_rules(spark), f"{tmp_path}/routed", f"{tmp_path}/checkpoints").awaitTermination()
    ids = ["partition", "offset"]
    raw = spark.read.parquet(split_topic).dropDuplicates(["topic", *ids])
    want = sorted(map(tuple, detector.routed(raw, detect.default_rules(spark)).select("topic", *ids).collect()))
    got = spark.read.parquet(f"{tmp_path}/routed").select("topic", *ids).collect()
    assert sorted(map(tuple, got)) == want
    assert {r[0] for r in got} == {PROCESSED_TOPIC, ALERT_TOPIC, REJECTED_TOPIC}


def test_service_loses_and_doubles_nothing_across_stops(spark, sf0001, split_topic, tmp_path):
    root, out = f"{tmp_path}/tables", Folders(f"{tmp_path}/out")
    spark.read.parquet(tables.table_path(sf0001, tables.THRESHOLD_RULES)).write.parquet(tables.table_path(root, tables.THRESHOLD_RULES))
    raw = spark.read.parquet(split_topic)
    # The topic comes in two parts.  After the first, the detector runs alone and stops before the point writer reads.
    raw.where("partition % 2 = 0").coalesce(1).write.parquet(tables.table_path(root, tables.RAW_MESSAGES))
    run_detector(spark, root, out)
    raw.where("partition % 2 = 1").repartition(2).write.mode("append").parquet(tables.table_path(root, tables.RAW_MESSAGES))
    for _ in range(2):
        got = streams.detect_and_store(spark, root, out=out, max_files_per_trigger=1)
    want = streams.detect_and_store(spark, sf0001)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    counts = delivery_audit(raw, detector.read_routed(spark, out.routed)).agg(F.sum("lost"), F.sum("doubled"), F.sum("messages")).first()
    assert tuple(counts) == (0, 0, raw.select("partition", "offset").distinct().count())


def test_audit_reports_a_loss_and_a_double(spark):
    # Made-up deliveries of offsets 0, 1, 2, 4 and 5: 1 came twice, 2 never, and 4 was processed and rejected.
    raw = messages(spark, ["x"] * 6).where("offset <> 3")
    good, bad, alert = PROCESSED_TOPIC, REJECTED_TOPIC, ALERT_TOPIC
    rows = [(good, 0), (good, 1), (good, 1), (good, 4), (bad, 4), (good, 5), (alert, 5)]
    delivered = spark.createDataFrame([(t, 0, o) for t, o in rows], "topic string, partition int, offset bigint")
    assert [tuple(r) for r in delivery_audit(raw.union(raw), delivered).collect()] == [(0, 5, 0, 5, 1, 4, 1, 1, 1, 2)]


def test_every_kind_of_start_position(spark, tmp_path):
    # Made-up alerts, one a second; the second partition ends before the instant.
    topic = tables.table_path(str(tmp_path), tables.RAW_MESSAGES)
    gas = {"sensor_id": "s", "sensor_type": "gas", "value": 500.0}
    detect.default_rules(spark).write.parquet(tables.table_path(str(tmp_path), tables.THRESHOLD_RULES))
    both = messages(spark, [gas] * 6).union(messages(spark, [gas] * 3, partition=1))
    both.write.parquet(topic)
    starts = {"earliest": "earliest", "latest": "latest", "instant": dt.datetime(2024, 6, 1, 0, 0, 4), "offsets": {0: 5}}
    first = {"earliest": (0, 0), "latest": (6, 3), "instant": (4, 3), "offsets": (5, 0)}

    def alerts(name):
        found = streams.replay_alerts(spark, str(tmp_path), starts[name], Folders(f"{tmp_path}/{name}"))
        return sorted((r.partition, r.offset, r.start_offset) for r in found.collect())

    def want(name, ends):
        return [(p, o, first[name][p]) for p in (0, 1) for o in range(first[name][p], ends[p])]

    for name in starts:
        assert alerts(name) == want(name, (6, 3))
    more = messages(spark, [gas] * 8).union(messages(spark, [gas] * 5, partition=1))
    more.join(both, ["partition", "offset"], "left_anti").select(both.columns).write.mode("append").parquet(topic)
    for name in starts:
        assert alerts(name) == want(name, (8, 5))


def test_batch_metrics_keep_one_row_for_a_replayed_batch(spark, tmp_path):
    # Made-up messages: two good ones, one of them anomalous, and twelve without a unit.
    good = {"sensor_id": "s", "sensor_type": "gas", "value": 1.0, "unit": "ppm"}
    writer = store_writer.PointWriter(f"{tmp_path}/store", f"{tmp_path}/bad", f"{tmp_path}/metrics")
    writer(messages(spark, [good, {**good, "potential_anomaly": True}, {"sensor_id": "s"}]), 0)
    for _ in range(2):
        writer(messages(spark, [{"sensor_id": "s"}] * 11), 3)
    rows = [tuple(r) for r in store_writer.batch_metrics(spark, writer.metrics_path).drop("last_write").sort("batch_id").collect()]
    assert rows == [(0, 2, 1, 1, 2, 1, 1, False), (3, 0, 11, 0, 2, 12, 1, True)]
    # The second message has no event time either time; both get the same point times.
    assert store_writer.read_store(spark, writer.store_path).count() == 6


def test_feed_reads_any_alert_topic(spark, tmp_path):
    # Made-up alerts of another system; the last ones are broken.
    rows = [{"sensor_id": "s", "sensor_type": " Gas", "value": "7"}, {"sensor_id": "s", "sensor_type": "gas", "value": 1, "location": "hall",
            "unit": "ppm", "alert_level": "CRITICAL", "timestamp": "now"}, "[1]", {"sensor_id": "s"}]
    messages(spark, rows, keys=["k", None, None, None]).write.parquet(f"{tmp_path}/topic")
    for _ in range(2):
        source = read_messages_stream(spark, f"{tmp_path}/topic")
        detector.start_alert_feed(source, f"{tmp_path}/feed", f"{tmp_path}/checkpoint").awaitTermination()
    told = detector.read_feed(spark, f"{tmp_path}/feed").drop("message", "payload", "reason", "broken").sort("offset").collect()
    assert [tuple(r) for r in told] == [
        (0, 0, "k", " Gas", "unknown", 7.0, "", "WARNING", None), (0, 1, None, "gas", "hall", 1.0, "ppm", "CRITICAL", "now")
    ]
    broken = detector.read_feed(spark, f"{tmp_path}/feed", broken=True).sort("offset").collect()
    assert [(r.payload, r.reason) for r in broken] == [("[1]", "malformed"), ('{"sensor_id": "s"}', "missing sensor_type")]


def test_latest_starts_after_the_messages_already_there(spark, tmp_path):
    topic, position = f"{tmp_path}/topic", f"{tmp_path}/position"
    messages(spark, ["old"] * 3).write.parquet(topic)

    def run():
        stream = read_messages_stream(spark, topic, starting_offsets="latest", position_path=position)
        q = stream.writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
        q.awaitTermination()

    run()
    messages(spark, ["old"] * 3 + ["new"] * 2).where("offset >= 3").write.mode("append").parquet(topic)
    run()
    assert [bytes(r.value) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [b"new"] * 2
