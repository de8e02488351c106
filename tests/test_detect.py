"""Threshold detection and alert grading on boundary values."""

from __future__ import annotations

import json
import math

from made_messages import messages
from pyspark.sql import functions as F

from plantwatch.operators import alerts, detect, ingest
from plantwatch.plans import jobs

CASES = [
    ("temperature", 55.0, False, None),
    ("temperature", 55.01, True, "WARNING"),
    ("temperature", 82.5, True, "WARNING"),
    ("temperature", 82.51, True, "CRITICAL"),
    ("temperature", -273.0, False, None),
    ("temperature", float("nan"), False, None),
    ("smoke", 450.23, True, "CRITICAL"),
    ("Smoke", 999.0, False, None),
    ("pressure", 999.0, False, None),
]


def test_boundaries(spark):
    rows = spark.createDataFrame([(i, t, v) for i, (t, v, _, _) in enumerate(CASES)], "offset int, sensor_type string, value double")
    d = detect.detect_anomalies(rows, detect.default_rules(spark))
    graded = d.withColumn("alert_level", F.when(F.col("potential_anomaly"), detect.alert_level()))
    got = {r.offset: r for r in graded.collect()}
    for i, (t, v, anomalous, level) in enumerate(CASES):
        assert got[i].potential_anomaly is anomalous, (t, v)
        assert got[i].alert_level == level, (t, v)
    assert got[7].threshold is None and got[8].threshold is None
    assert math.isnan(got[5].value)


def test_rules_never_multiply_rows(spark):
    rules = spark.createDataFrame([("gas", 400.0), ("gas", 300.0)], "sensor_type string, threshold double")
    rows = spark.createDataFrame([("gas", 350.0)], "sensor_type string, value double")
    out = detect.detect_anomalies(rows, rules).collect()
    assert len(out) == 1 and out[0].threshold == 400.0 and out[0].potential_anomaly is False


def test_top_alerting_ranking(spark):
    data = [("b", "WARNING")] * 3 + [("a", "CRITICAL")] * 3 + [("c", "WARNING")]
    df = spark.createDataFrame(data, "sensor_id string, alert_level string")
    top = alerts.top_alerting_sensors(df, k=2).orderBy("rank").collect()
    assert [(r.rank, r.sensor_id, r.alerts, r.critical) for r in top] == [(1, "a", 3, 3), (2, "b", 3, 0)]


def test_notification_defaults(spark):
    df = spark.createDataFrame(
        [("smoke", None, 450.23, None, None, "2024-01-15T10:30:45.123Z")],
        "sensor_type string, location string, value double, unit string, alert_level string, event_time_text string",
    )
    r = detect.format_alerts(df).first()
    assert (r.location, r.unit, r.alert_level) == ("unknown", "", "WARNING")
    for part in ("smoke", "unknown", "450.23", "WARNING", "2024-01-15T10:30:45.123Z"):
        assert part in r.message


def test_rejudged_readings_are_right_the_second_time(spark, tmp_path):
    # Made-up processed messages: right, an old threshold, an alert that was missed and one that no rule gives any more.
    gas = {"sensor_id": "s", "sensor_type": "gas", "unit": "ppm", "timestamp": "2024-06-01T00:00:00"}
    rows = [
        {**gas, "value": 500, "threshold": 400, "potential_anomaly": True}, {**gas, "value": 5, "threshold": 450, "potential_anomaly": False},
        {**gas, "value": "650", "threshold": 700, "potential_anomaly": False, "note": "n"},
        {**gas, "sensor_type": "Smoke", "value": 900, "threshold": 300, "potential_anomaly": True},
    ]
    detect.default_rules(spark).write.parquet(f"{tmp_path}/threshold_rules.parquet")
    topic = messages(spark, rows)
    topic.union(topic).write.parquet(f"{tmp_path}/processed_messages.parquet")
    found = jobs.rejudge_readings(spark, str(tmp_path), f"{tmp_path}/out").sort("offset").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "s", "gas", 5.0, 450.0, 400.0, False, False, None), (2, "s", "gas", 650.0, 700.0, 400.0, False, True, "CRITICAL"),
        (3, "s", "Smoke", 900.0, 300.0, None, True, False, None),
    ]
    (alert,) = spark.read.parquet(f"{tmp_path}/out/alerts").collect()
    assert alert.offset == 2 and {"note": "n", "threshold": 400.0, "alert_level": "CRITICAL"}.items() <= json.loads(alert.value).items()
    flags = spark.read.parquet(f"{tmp_path}/out/store").select("offset", "field", "value").sort("offset").collect()
    assert [tuple(r) for r in flags] == [(2, "potential_anomaly", 1.0), (3, "potential_anomaly", 0.0)]
    # The same messages with what was found right have nothing left to correct.
    changed = spark.read.parquet(f"{tmp_path}/out/changed")
    text = detect.republished(F.col("payload"), F.col("alert_level")).cast("binary")
    again = topic.join(changed.select("partition", "offset", text.alias("text")), ["partition", "offset"], "left")
    again = again.withColumn("value", F.coalesce("text", "value")).select(topic.columns)
    valid = ingest.validate_processed(again).where("valid")
    assert detect.rejudge_readings(valid, detect.default_rules(spark)).count() == 0
