"""Messages made up for tests, in the layout of a topic."""

from __future__ import annotations

import datetime as dt
import json

from plantwatch.schemas import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2024, 6, 1, 0, 0, 0)


def messages(spark, payloads, keys=None, start=None, step_s=1.0, partition=0, topic="raw-sensor-data"):
    """Raw Kafka-layout rows from payloads (dicts are serialised, text kept)."""
    start = start or BASE_TIME
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, dict) else p
        key = (keys[i] if keys else None)
        rows.append(
            (
                key.encode() if key is not None else None,
                text.encode() if text is not None else None,
                topic,
                partition,
                i,
                start + dt.timedelta(seconds=i * step_s),
                1,
            )
        )
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
