"""What the detector and the writing jobs hand on."""

from __future__ import annotations

import json
import math

from made_messages import messages

from plantwatch.operators import detect, ingest
from plantwatch.plans import jobs
from plantwatch.streaming import detector


def test_unknown_fields_are_published_again(spark):
    # Made-up payloads: unknown and nested fields, numbers as text, NaN, fields that the verdict replaces, a repeated field.
    texts = [
        '{"sensor_id":"s","sensor_type":"gas","value":"650.5","fw_note":{"v":[1,null,"é"]},"threshold":7,"alert_level":"LOW"}',
        '{"sensor_id":"s","sensor_type":"gas","value":NaN,"alert_level":"LOW","note":"a","note":"a"}',
        '{"sensor_id":"s","value":1}',
    ]
    found = detector.routed(messages(spark, texts), detect.default_rules(spark))
    rows = {(r.topic, r.offset): r for r in found.collect()}
    verdict = {"sensor_id": "s", "sensor_type": "gas", "threshold": 400.0}
    read = {key: json.loads(r.value) for key, r in rows.items()}
    for value in read.values():
        value.pop("processed_at", None)
    first = {**verdict, "value": "650.5", "fw_note": {"v": [1, None, "é"]}, "potential_anomaly": True}
    assert read.pop(("processed-sensor-data", 0)) == {**first, "alert_level": "LOW"}
    assert read.pop(("anomaly-alerts", 0)) == {**first, "alert_level": "CRITICAL"}
    second = read.pop(("processed-sensor-data", 1))
    assert math.isnan(second.pop("value"))
    assert second == {**verdict, "alert_level": "LOW", "note": "a", "potential_anomaly": False}
    assert read == {("rejected-sensor-data", 2): {"sensor_id": "s", "value": 1}}
    assert rows["rejected-sensor-data", 2].reason == "missing sensor_type"


def test_invalid_messages_keep_their_payload(spark):
    good = '{"sensor_id": "s", "sensor_type": "gas", "value": 1, "unit": "ppm"}'
    rows = ingest.validate_readings(messages(spark, [good, '{"sensor_id": "s"}', None])).orderBy("offset").collect()
    assert [(r.valid, r.reason, r.payload) for r in rows] == [
        (True, None, None), (False, "missing sensor_type", '{"sensor_id": "s"}'), (False, "malformed", None)
    ]


def test_only_needed_columns_are_shuffled_to_remove_copies(spark, sf0001):
    plan = jobs.anomaly_rate(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [topic" in line]
    assert len(grouped) == 1
    keys = grouped[0].split("[", 1)[1].split("]")[0]
    assert [k.strip().split("#")[0] for k in keys.split(",")] == ["topic", "partition", "offset", "is_anomaly"]
