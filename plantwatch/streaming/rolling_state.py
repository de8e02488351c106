"""Streaming rolling features, with each sensor's last readings as state.

Per sensor the window is the last N readings in arrival order (arrival,
partition, offset); late event times do not reorder it.  Each micro-batch joins the
N - 1 readings before it to its own and runs the batch operator over both, which splits a
busy sensor over many tasks.  It then writes the last N - 1 readings of every sensor
for the batch after it.  Each reading's features are computed once and never
revised; a replayed batch overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantwatch.operators.features import rolling_features
from plantwatch.schemas import ARRIVAL_ORDER, FEATURES_DDL, WINDOW_SIZE
from plantwatch.sources.batches import read_batches, write_batch

RECENT_DDL = "partition int, offset bigint, arrival timestamp, sensor_id string, time timestamp, value double"


class RollingFeatures:
    """foreachBatch handler writing a feature table and each sensor's recent readings."""

    def __init__(self, out_path: str, n: int = WINDOW_SIZE):
        self.out = out_path.rstrip("/")
        self.n = n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        recent = read_batches(spark, f"{self.out}/recent", RECENT_DDL).where(F.col("batch") < batch_id)
        before = recent.agg(F.max("batch")).first()[0]
        columns = [c for c in recent.columns if c != "batch"]
        context = recent.where(F.col("batch") == F.lit(before)).select(*columns, F.lit(True).alias("seen"))
        new = batch.where(F.col("value").isNotNull()).select(*columns, F.lit(False).alias("seen"))
        both = new.unionByName(context).persist()
        try:
            features = rolling_features(both, self.n, order=ARRIVAL_ORDER, seen_col="seen")
            write_batch(features, f"{self.out}/features", batch_id)
            newest = Window.partitionBy("sensor_id").orderBy(*(F.desc(c) for c in ARRIVAL_ORDER))
            last = both.withColumn("place", F.row_number().over(newest)).where(F.col("place") < self.n)
            write_batch(last.select(*columns), f"{self.out}/recent", batch_id)
        finally:
            both.unpersist()


def start_rolling_features(readings_stream: DataFrame, out_path: str, checkpoint: str, *, trigger: dict | None = None,
                           n: int = WINDOW_SIZE) -> StreamingQuery:
    """Publish rolling features of a readings stream (columns of the canonical
    readings); resumes from its checkpoint."""
    return (
        readings_stream.writeStream.foreachBatch(RollingFeatures(out_path, n))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_features(spark: SparkSession, out_path: str) -> DataFrame:
    """The features written so far; columns as in the batch rolling features."""
    return read_batches(spark, f"{out_path.rstrip('/')}/features", FEATURES_DDL).drop("batch")
