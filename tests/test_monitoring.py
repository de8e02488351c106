"""Incidents, surroundings of alerts, outages, learned rules and the downsampled store on
small tables with expectations worked out by hand.  All readings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from made_messages import BASE_TIME, messages
from pyspark.sql import functions as F
from plantwatch.sources import store

READINGS = ("partition int, offset bigint, arrival timestamp, time timestamp, sensor_id string, sensor_type string, "
            "location string, value double, is_anomaly boolean")


def at(minutes: float) -> dt.datetime:
    return BASE_TIME + dt.timedelta(minutes=minutes)


def readings(spark, rows):
    """Readings from (minute, sensor, type, value[, location, labelled]), arriving in the order given."""
    full = [(*r, *("hall", False)[len(r) - 4:]) for r in rows]
    data = [(0, i, at(1000 + i), at(m), s, t, place, v, label) for i, (m, s, t, v, place, label) in enumerate(full)]
    return spark.createDataFrame(data, READINGS)


def test_downsampling_in_two_steps(spark, tmp_path):
    point = lambda hour, value, seq: ("m", "a", "gas", "", "hall", at(hour * 60), "value", value, seq, at(hour * 60).date())
    ddl = ("measurement string, sensor_id string, sensor_type string, machine_id string, location string, time timestamp, "
           "field string, value double, seq bigint, date date")
    stored = spark.createDataFrame([
        point(1, 99.0, 1), point(1, 1.0, 2), point(2, 5.0, 3), point(3, float("nan"), 4), point(20, 3.0, 5), point(30, 8.0, 6), point(30, 7.0, 7),
    ], ddl)
    cut = lambda hour: F.lit(at(hour * 60))
    rows = lambda found: [tuple(r) for r in found.select("day", "points", "mean", "min", "max", "last").sort("day").collect()]
    day = BASE_TIME.date()

    first = store.downsample(stored, f"{tmp_path}/1", cut(12))
    assert rows(first) == [(day, 2, 3.0, 1.0, 5.0, 5.0)]
    left = spark.read.schema(ddl).parquet(f"{tmp_path}/1/store")
    assert sorted(r.seq for r in left.collect()) == [5, 6, 7]

    again = store.downsample(left, f"{tmp_path}/2", cut(12), first)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert sorted(map(tuple, spark.read.schema(ddl).parquet(f"{tmp_path}/2/store").collect())) == sorted(map(tuple, left.collect()))

    later = store.downsample(left, f"{tmp_path}/3", cut(24), again)
    assert rows(later) == [(day, 3, 3.0, 1.0, 5.0, 3.0)]
