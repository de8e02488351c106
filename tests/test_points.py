"""Point mapping, feature flattening and last-write-wins reads of the store."""

from __future__ import annotations

import datetime as dt

from made_messages import messages
from plantwatch.streaming import store_writer

# Made-up processed messages for the test.
BASE = {"sensor_id": "T1", "sensor_type": "temperature", "value": "12.5", "unit": "C",
        "timestamp": "2024-01-15T10:30:45+02:00", "is_anomaly": True, "potential_anomaly": False}


def test_current_store_keeps_the_later_batch(spark, tmp_path):
    writer = store_writer.PointWriter(*(str(tmp_path / x) for x in ("store", "quarantine", "metrics")))
    for batch, value in enumerate(("1.5", "2.5")):
        writer(messages(spark, [dict(BASE, value=value)], topic="processed-sensor-data"), batch)
    assert store_writer.read_store(spark, writer.store_path).where("field = 'value'").count() == 2
    kept = store_writer.current_store(spark, writer.store_path).where("field = 'value'").collect()
    assert [(r.value, r.seq) for r in kept] == [(2.5, 1)]
