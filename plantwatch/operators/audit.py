"""Comparison of what a detector delivered with the topic it read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.schemas import ALERT_TOPIC, PROCESSED_TOPIC, REJECTED_TOPIC

_OUTPUTS = {"processed": PROCESSED_TOPIC, "alerts": ALERT_TOPIC, "quarantined": REJECTED_TOPIC}


def delivery_audit(raw: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per partition of the ``raw`` topic: its messages and what became of them.

    ``delivered`` holds the topic, partition and offset of every row that the detector
    wrote.  ``gaps`` counts offsets between the first and the last that no message
    has.  ``lost`` messages were neither processed nor rejected; ``doubled`` ones came
    more than once in one output, or were both processed and rejected.
    """
    ids = ("partition", "offset")
    sent = raw.select(*ids).distinct().withColumn("sent", F.lit(True))
    found = delivered.groupBy(*ids).agg(*(F.count_if(F.col("topic") == topic).alias(name) for name, topic in _OUTPUTS.items()))
    both = sent.join(found, list(ids), "full").na.fill(0, list(_OUTPUTS))
    doubled = (F.greatest(*_OUTPUTS) > 1) | (F.col("processed") > 0) & (F.col("quarantined") > 0)
    offset = F.when(F.col("sent"), F.col("offset"))
    counts = both.groupBy("partition").agg(
        F.count("sent").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        *(F.count_if(F.col(name) > 0).alias(name) for name in _OUTPUTS),
        F.count_if(F.col("sent") & (F.col("processed") + F.col("quarantined") == 0)).alias("lost"),
        F.count_if(doubled).alias("doubled"),
    )
    gaps = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return counts.select("partition", "messages", "first_offset", "last_offset", gaps.alias("gaps"), *_OUTPUTS, "lost", "doubled")
