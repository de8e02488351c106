"""Queries without exact SQL: approximate statistics against exact ones, clock
columns, and JSON and CSV round trips."""

from __future__ import annotations

import json
import math
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from plantwatch.plans import jobs


def test_approx_quartiles_within_rank_bound(spark, sf001):
    r = jobs.readings(spark, sf001).where(F.col("value").isNotNull()).select("sensor_type", "value").toPandas()
    approx = {x.sensor_type: x for x in jobs.value_quantiles_approx(spark, sf001).collect()}
    for stype, g in r.groupby("sensor_type"):
        vals = sorted(g["value"])
        n = len(vals)
        a = approx[stype]
        assert a.rows == n
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            assert q in vals
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (stype, p)


def test_approx_distinct_sensors(spark, sf001):
    r = jobs.readings(spark, sf001).toPandas()
    r["day"] = pd.to_datetime(r["time"]).dt.date
    exact = r.groupby(["day", "sensor_type"])["sensor_id"].nunique()
    got = {(x.day, x.sensor_type): x.sensors for x in jobs.distinct_sensors_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(5, 0.05 * n), k


def test_box_stats_approx_consistent(spark, sf001):
    b = jobs.box_stats_approx(spark, sf001).collect()
    r = jobs.readings(spark, sf001).where(F.col("value").isNotNull()).select("sensor_type", "value").toPandas()
    for x in b:
        v = r[r.sensor_type == x.sensor_type]["value"]
        iqr = x.q3 - x.q1
        low = min(v[v >= x.q1 - 1.5 * iqr].min(), x.q1)
        high = max(v[v <= x.q3 + 1.5 * iqr].max(), x.q3)
        assert (x.low_whisker, x.high_whisker) == (low, high)
        assert x.outliers == int(((v < low) | (v > high)).sum())


def test_event_time_clock_fallback(spark, sf0001):
    t = jobs.parse_event_time(spark, sf0001, as_of="2030-01-01 00:00:00").collect()
    assert all((r.time is None) != r.valid for r in t)
    assert all(r.time_or_clock == (r.time if r.valid else pd.Timestamp("2030-01-01").to_pydatetime()) for r in t)


def test_keyed_json_round_trip(spark, sf0001):
    e = {(r.partition, r.offset): r for r in jobs.enrich_readings(spark, sf0001, processed_at=1.5).collect()}
    out = jobs.write_keyed_json(spark, sf0001, processed_at=1.5).collect()
    assert len(out) == len(e)
    for m in out:
        d = json.loads(m.json)
        src = e[(m.partition, m.offset)]
        assert m.topic == "processed-sensor-data" and m.sensor_key == src.sensor_key
        assert "threshold" in d and d["threshold"] == src.threshold
        assert d["sensor_id"] == src.sensor_id and d["timestamp"] == src.event_time_text
        assert (math.isnan(d["value"]) and math.isnan(src.value)) or d["value"] == src.value
        assert d["processed_at"] == 1.5


def test_clean_export_csv_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="plantwatch-export-")
    report = jobs.run_clean_export(spark, sf0001, f"{out}/csv")
    rows = jobs.clean_export(spark, sf0001).collect()
    assert report.written and report.rows == len(rows)
    assert report.first_time == rows[0].time_text and report.last_time == rows[-1].time_text
    back = spark.read.option("header", "true").schema(
        "time_text string, sensor_id string, sensor_type string, location string, value double, unit string, is_anomaly boolean"
    ).csv(f"{out}/csv")
    assert back.count() == len(rows)
    assert sorted(r.time_text for r in back.collect()) == [r.time_text for r in rows]
