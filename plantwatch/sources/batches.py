"""Tables that a stream writes batch by batch.

Each batch has a partition of its own.  A batch that runs again after a failure
brings the same rows and overwrites its partition, so nothing is doubled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``; ``partitions``
    are partition columns above the batch, such as ``date``."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch")
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows with their ``batch``; a table that was never written is empty."""
    schema = f"{ddl}, batch bigint"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
