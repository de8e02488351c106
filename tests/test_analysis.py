"""Dedup, distribution, correlation and hour-of-day cases on small inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from plantwatch.operators import analysis, correlation

BASE = dt.datetime(2024, 6, 1)
READING = "partition int, offset bigint, arrival timestamp, time timestamp, sensor_id string, sensor_type string, location string, value double, unit string, is_anomaly boolean"


def _r(spark, rows):
    return spark.createDataFrame(rows, READING)


def _row(off, secs, sensor="a", stype="gas", value=1.0, anomaly=False, arrival_s=None):
    t = BASE + dt.timedelta(seconds=secs)
    a = BASE + dt.timedelta(seconds=arrival_s if arrival_s is not None else off)
    return (0, off, a, t, sensor, stype, "zone", value, "ppm", anomaly)


def _values(spark, values, stype="gas"):
    return _r(spark, [_row(i, i, stype=stype, value=float(v)) for i, v in enumerate(values)])


def test_correlation_example(spark):
    table = {
        "gas": [1, 2, 3, 4],
        "humidity": [8, 6, None, 2],
        "smoke": [5, 5, 5, 5],
        "temperature": [1, 3, 2, 4],
        "vibration": [1, None, None, None],
    }
    rows, off = [], 0
    for stype, vals in table.items():
        for minute, v in enumerate(vals):
            if v is not None:
                rows.append(_row(off, minute * 60, sensor=stype, stype=stype, value=float(v)))
                off += 1
    kept = correlation.drop_sparse_series(correlation.resample_by_type(_r(spark, rows)))
    assert sorted({r.sensor_type for r in kept.collect()}) == ["gas", "humidity", "smoke", "temperature"]
    m = {(r.type_a, r.type_b): r for r in correlation.correlation_matrix(kept).collect()}
    assert m[("gas", "humidity")].corr == pytest.approx(-1.0)
    assert m[("gas", "temperature")].corr == pytest.approx(0.8)
    assert m[("humidity", "temperature")].corr == pytest.approx(-0.928571, abs=1e-6)
    assert m[("gas", "gas")].corr == 1.0
    assert all(r.corr is None for k, r in m.items() if "smoke" in k)
    p = correlation.paired_series(kept).orderBy("bucket").collect()
    assert [(r.bucket - BASE).total_seconds() / 60 for r in p] == [0, 1, 3]
    assert {(r.type_a, r.type_b) for r in p} == {("gas", "humidity")}


def test_correlation_needs_two_types(spark):
    kept = correlation.resample_by_type(_values(spark, [1, 2, 3]))
    assert correlation.correlation_matrix(kept).count() == 0
    assert correlation.paired_series(kept).count() == 0


def test_hour_ties_and_pooling(spark):
    rows = [_row(0, 3 * 3600, value=5.0), _row(1, 9 * 3600, value=5.0),
            _row(2, 9 * 3600 + 600, anomaly=True), _row(3, 86400 + 9 * 3600 + 600, anomaly=True)]
    df = _r(spark, rows)
    hourly = analysis.hourly_stats(df.where("offset < 2"))
    assert analysis.peak_hour(hourly).first().peak_hour == 3
    assert analysis.busiest_hour(hourly).first().busiest_hour == 3
    by_hour = analysis.anomalies_by_hour(df).collect()
    assert [(r.hour, r.anomalies) for r in by_hour] == [(9, 2)]


def test_no_anomalies(spark):
    df = _values(spark, [1, 2])
    assert analysis.anomalies_by_type(df).count() == 0
    assert analysis.anomaly_rate(df).first().rate_pct == 0.0
    empty = df.where("false")
    assert analysis.anomaly_rate(empty).first().rate_pct is None


def test_quick_stats_overall_is_sum(spark):
    rows = [_row(0, 0, stype="gas", anomaly=True), _row(1, 5, stype="smoke"), _row(2, 9, stype="smoke")]
    q = {r.sensor_type: r for r in analysis.quick_stats(_r(spark, rows)).collect()}
    assert q[None].readings == 3 and q[None].anomalies == 1
    assert q["smoke"].readings == 2


def test_hourly_correlation_matches_pandas(spark, sf001):
    """At a one-hour width most types share most buckets, so the result is not
    empty; it must equal a pandas computation of the same definition."""
    import numpy as np
    import pandas as pd

    from plantwatch.functions import MICROS_PER_HOUR
    from plantwatch.plans import jobs

    r = jobs.readings(spark, sf001).where("value is not null").select("time", "sensor_type", "value").toPandas()
    r["bucket"] = pd.to_datetime(r["time"]).dt.round("1h")
    wide = r.groupby(["bucket", "sensor_type"])["value"].mean().unstack()
    kept = wide.loc[:, wide.notna().sum() >= 0.5 * len(wide)]
    got = {(x.type_a, x.type_b): x for x in jobs.correlation_matrix(spark, sf001, MICROS_PER_HOUR).collect()}
    assert len(kept.columns) >= 2 and len(got) == len(kept.columns) ** 2
    for a in kept.columns:
        for b in kept.columns:
            pair = pd.DataFrame({"x": kept[a], "y": kept[b]}).dropna()
            g = got[(a, b)]
            assert g.buckets == len(pair)
            want = pair["x"].corr(pair["y"]) if len(pair) > 1 else np.nan
            if np.isnan(want):
                assert g.corr is None
            else:
                assert g.corr == pytest.approx(want, abs=1e-9)
    paired = jobs.paired_series(spark, sf001, MICROS_PER_HOUR).collect()
    first, second = sorted(kept.columns)[:2]
    assert len(paired) == len(pd.DataFrame({"x": kept[first], "y": kept[second]}).dropna())


def test_relationships_of_two_series(spark):
    rows = [(hour, kind, float(mean)) for hour in range(3) for kind, mean in (("gas", hour), ("smoke", 10 - 2 * hour))]
    kept = spark.createDataFrame(rows, "hour int, sensor_type string, mean double").selectExpr(
        "timestamp_seconds(3600 * hour) as bucket", "sensor_type", "mean"
    )
    found = correlation.relationships(kept).collect()
    assert sorted((r.type_a, r.type_b, r.buckets, round(r.corr, 9)) for r in found if r.section == "correlation") == [
        ("gas", "gas", 3, 1.0), ("gas", "smoke", 3, -1.0), ("smoke", "gas", 3, -1.0), ("smoke", "smoke", 3, 1.0)
    ]
    assert sorted((r.a_mean, r.b_mean) for r in found if r.section == "pair") == [(0.0, 10.0), (1.0, 8.0), (2.0, 6.0)]
    assert sum(r.section == "series" for r in found) == 6


def test_report_values_as_shown(spark):
    rows = [("gas", 7, 12.3456, 1.0, 3), ("Pm25", 23, 1000.0, 2.0, 1), ("gas", 0, -0.125, 0.0, 1), ("gas", 1, None, None, 0)]
    hourly = spark.createDataFrame(rows, "sensor_type string, hour int, mean double, max double, count long")
    shown = [tuple(r)[2:] for r in analysis.format_report_values(hourly).collect()]
    assert shown[0] == ("GAS", "7:00", "12.35") and shown[1] == ("PM25", "23:00", "1000.00")
    assert shown[2][:2] == ("GAS", "0:00") and float(shown[2][2]) in (-0.12, -0.13) and shown[3] == ("GAS", "1:00", None)
