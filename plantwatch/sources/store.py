"""The time-series point store: a date-partitioned Parquet table of long point
rows (measurement, four tags, time, field, value, seq, date).

Writes append; a later write of the same point field supersedes earlier ones
on read (highest ``seq``).  Reads with a time window add the ``date``
predicate, so only the partitions of that window are listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions import utc_date
from plantwatch.operators import points
from plantwatch.schemas import POINTS_DDL

STORE_COLUMNS = ("measurement", "sensor_id", "sensor_type", "machine_id", "location", "time", "field", "value",
                 "seq", "date")


def write_points(point_rows: DataFrame, path: str, seq: Column | None = None) -> None:
    """Append point rows to the store, partitioned by date.  ``seq`` (write
    order) defaults to the write's clock in microseconds."""
    rows = point_rows if "seq" in point_rows.columns else point_rows.withColumn(
        "seq", seq if seq is not None else F.unix_micros(F.current_timestamp())
    )
    rows = rows.select(*STORE_COLUMNS, *[c for c in ("partition", "offset") if c in rows.columns])
    by_date(rows).write.mode("append").partitionBy("date").parquet(path)


def by_date(rows: DataFrame) -> DataFrame:
    """Brings each date's rows together, so that a date gets few files; adaptive
    execution splits dates that are too large for one task."""
    return rows.hint("rebalance", F.col("date"))


def compact(stored: DataFrame, path: str) -> DataFrame:
    """Write the latest write of each point field to a new store at ``path``.

    Returns date, writes (before), kept and dropped, also for dates that lose
    nothing or everything."""
    by_date(points.current_points(stored)).write.partitionBy("date").parquet(path)
    kept = stored.sparkSession.read.schema(stored.schema).parquet(path)
    counts = stored.groupBy("date").agg(F.count("*").alias("writes"), F.lit(0).cast("long").alias("kept")).union(
        kept.groupBy("date").agg(F.lit(0).cast("long"), F.count("*"))
    )
    return counts.groupBy("date").agg(F.sum("writes").alias("writes"), F.sum("kept").alias("kept")).withColumn(
        "dropped", F.col("writes") - F.col("kept")
    )


SERIES = ("measurement", "sensor_id", "sensor_type", "machine_id", "location", "field")


def _merged(summaries: DataFrame) -> DataFrame:
    """One summary per series and day from several of disjoint points."""
    total, count = F.sum("total"), F.sum("points")
    return summaries.groupBy(*SERIES, "day").agg(
        count.alias("points"), total.alias("total"), (total / count).alias("mean"), F.min("min").alias("min"),
        F.max("max").alias("max"), F.max_by("last", "last_time").alias("last"), F.max("last_time").alias("last_time"),
    )


def downsample(stored: DataFrame, path: str, cutoff: Column, earlier: DataFrame | None = None) -> DataFrame:
    """Replace points from before ``cutoff`` by a summary per series and UTC day.

    Writes two new tables under ``path``: ``store``, the store without its old points, and
    ``summaries``, partitioned by day, which are also returned.  ``earlier`` are the
    summaries of the run before; a day that was cut in two then gets one summary of both
    parts.  Superseded writes and values that are not finite are left out.  A write that
    arrives for a point already summarised counts as a further point."""
    values = points.current_points(stored.where(F.col("time") < cutoff)).where("abs(value) < double('Infinity')")
    single = values.select(
        *SERIES, utc_date("time").alias("day"), F.lit(1).cast("long").alias("points"), F.col("value").alias("total"),
        F.col("value").alias("mean"), F.col("value").alias("min"), F.col("value").alias("max"),
        F.col("value").alias("last"), F.col("time").alias("last_time"),
    )
    found = _merged(single)
    if earlier is not None:
        found = _merged(found.unionByName(earlier.select(*found.columns)))
    found.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{path}/summaries")
    by_date(stored.where(F.col("time") >= cutoff)).write.partitionBy("date").parquet(f"{path}/store")
    return stored.sparkSession.read.schema(found.schema).parquet(f"{path}/summaries")


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Every stored write; a store nothing was written to reads as empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], POINTS_DDL)
    return spark.read.schema(POINTS_DDL).parquet(path)


def current(spark: SparkSession, path: str, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Current point fields, optionally within start <= time < end."""
    p = read_points(spark, path)
    if start is not None and end is not None:
        p = points.time_window(p, start, end)
    order = tuple(c for c in ("seq", "partition", "offset") if c in p.columns)
    return points.current_points(p, order)
