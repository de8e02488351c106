"""Payload decoding, quarantine reasons, validation and readings defaults."""

from __future__ import annotations

import math
import re

import pytest
from made_messages import messages
from pyspark.sql import functions as F

from plantwatch.operators import ingest

# Made-up payloads for the test, after the documented record shape.
GOOD = {"sensor_id": "SMOKE_001", "sensor_type": "smoke", "value": 450.23, "unit": "ppm",
        "timestamp": "2024-01-15T10:30:45.123Z", "is_anomaly": True, "location": "zone_d"}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


def _decode(spark, payloads):
    raw = messages(spark, payloads)
    rows = ingest.decode_messages(raw).withColumn("reason", ingest.quarantine_reason()).orderBy("offset").collect()
    return rows


def test_typed_fields_and_reasons(spark):
    payloads = [
        GOOD,
        _with(value="12.5"),
        _with(value="abc"),
        _with(value=None),
        _with(value=...),
        _with(sensor_id=123),
        _with(is_anomaly="true"),
        _with(sensor_type=..., unit=...),
        "{oops",
        "[1, 2]",
        "",
        None,
        '{"sensor_id": "A", "sensor_type": "gas", "value": NaN}',
        '{"sensor_id": "A", "sensor_type": "gas", "value": true}',
    ]
    r = _decode(spark, payloads)
    assert r[0].value == 450.23 and r[0].is_anomaly is True and r[0].reason is None
    assert r[1].value == 12.5 and r[1].reason is None
    assert r[2].value is None and r[2].reason == "bad value"
    assert r[3].reason == "missing value" and r[4].reason == "missing value"
    assert r[5].sensor_id is None and r[5].reason == "missing sensor_id"
    assert r[6].is_anomaly is None
    assert r[7].reason == "missing sensor_type"
    assert [x.reason for x in r[8:12]] == ["malformed"] * 4
    assert all(x.corrupt for x in r[8:12]) and all(x.sensor_id is None for x in r[8:12])
    assert math.isnan(r[12].value) and r[12].reason is None
    assert r[13].value is None and r[13].reason == "bad value"


def test_escaped_and_raw_text_are_equal(spark):
    raw_utf8 = '{"sensor_id": "T1", "sensor_type": "temperature", "value": 1, "unit": "°C"}'
    escaped = '{"sensor_id": "T1", "sensor_type": "temperature", "value": 1, "unit": "\\u00b0C"}'
    r = _decode(spark, [raw_utf8, escaped])
    assert r[0].unit == r[1].unit == "°C"


def test_readings_defaults_and_exclusions(spark):
    payloads = [
        _with(location=..., is_anomaly=...),
        _with(unit=...),
        _with(timestamp="junk"),
        _with(value=float("nan")),
        _with(sensor_type=" Smoke\t"),
        _with(timestamp="2024-01-15T10:30:45+02:00"),
    ]
    r = {x.offset: x for x in ingest.normalize_readings(messages(spark, payloads)).collect()}
    assert r[0].location == "unknown" and r[0].is_anomaly is False
    assert r[1].unit == ""
    assert 2 not in r
    assert r[3].value is None
    assert r[4].sensor_type == " Smoke\t"
    assert r[5].time.strftime("%H:%M:%S") == "08:30:45"


def test_copies_collapse_and_retries_stay(spark):
    raw = messages(spark, [GOOD, GOOD])
    copy = raw.where(F.col("offset") == 0)
    r = ingest.normalize_readings(raw.unionByName(copy))
    assert r.count() == 2


def test_writer_validation_order(spark):
    payloads = [
        GOOD,
        _with(unit=...),
        _with(unit=..., value="x"),
        _with(value=float("nan")),
        _with(value="12.5"),
        '{"sensor_id": "A", "sensor_type": "gas", "unit": "ppm", "value": Infinity}',
    ]
    v = ingest.validate_processed(messages(spark, payloads, topic="processed-sensor-data")).orderBy("offset").collect()
    assert [x.reason for x in v] == [None, "missing unit", "missing unit", "bad value", None, "bad value"]
    m = ingest.ingest_metrics(ingest.validate_processed(messages(spark, payloads))).first()
    assert (m.written, m.errors, m.error_alarm) == (2, 4, False)


@pytest.mark.parametrize("decode", [ingest.normalize_stream, ingest.validate_processed])
def test_generated_code_is_short_enough_to_be_compiled(spark, capsys, decode):
    # The JVM only interprets methods of more than 8,000 bytes, which takes several times as long.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        decode(messages(spark, [{"sensor_id": "s"}])).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
