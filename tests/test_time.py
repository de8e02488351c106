"""Event-time parsing and rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F


from plantwatch.functions import parse_event_time, round_time, utc_date, utc_hour, utc_minute, utc_text


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.ts for r in df.select(parse_event_time("t").alias("ts")).collect()]


def test_iso_forms(spark):
    got = _parse(spark, [
        "2024-01-15T10:30:45+02:00", "2024-01-15T10:30:45Z", "2024-01-15T10:30:45",
        "2024-01-15T10:30:45.123456", "2024-01-15T10:30:45.1-05:30",
    ])
    assert got[0] == dt.datetime(2024, 1, 15, 8, 30, 45)
    assert got[1] == got[2] == dt.datetime(2024, 1, 15, 10, 30, 45)
    assert got[3] == dt.datetime(2024, 1, 15, 10, 30, 45, 123456)
    assert got[4] == dt.datetime(2024, 1, 15, 16, 0, 45, 100000)


def test_invalid_text_gives_null(spark):
    bad = ["N/A", "", "2024-13-45T99:00:00", "2024-02-30T00:00:00", "2024-01-01 10:00:00", "1717482772.749",
           "2024-01-15T10:30:45.1234567", " 2024-01-15T10:30:45", "2024-01-15t10:30:45", "2024-01-01T24:00:00", None]
    assert _parse(spark, bad) == [None] * len(bad)


def test_rounding_halves_to_even(spark):
    base = dt.datetime(2024, 1, 1)
    secs = [0.5, 1.5, 2.5, 2.501, 30.0, 90.0]
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s),) for s in secs], "t timestamp")
    r = df.select(round_time("t", 1_000_000).alias("s"), round_time("t", 60_000_000).alias("m")).collect()
    assert [(x.s - base).total_seconds() for x in r] == [0, 2, 2, 3, 30, 90]
    assert [(x.m - base).total_seconds() for x in r] == [0, 0, 0, 0, 0, 120]


def test_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 23, 59, 30),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_hour("t").alias("h"), utc_minute("t").alias("m"), utc_date("t").alias("d"),
                      utc_text("t").alias("x")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.h, r.m, r.d, r.x) == (23, 59, dt.date(2024, 6, 1), "2024-06-01 23:59:30")


def test_utc_text_in_a_repeated_hour_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.range(4, 9).select(utc_text(F.timestamp_seconds(F.lit(1730606400 - 14400) + F.col("id") * 3600 + 1800)).alias("t"))
        assert [r.t for r in hours.collect()] == [f"2024-11-03 {h:02d}:30:00" for h in range(4, 9)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
