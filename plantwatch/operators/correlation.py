"""Time-aligned comparison of sensor types.

Readings are reduced to one mean per (bucket, type) first; everything after
that works on this small long table.  Pairs are built by a self-join on the
bucket, whose rows per bucket are bounded by the number of kept types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import MICROS_PER_MINUTE, round_time
from plantwatch.operators.analysis import wide
from plantwatch.session import work_root


def resample_by_type(readings: DataFrame, width_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Mean value per (bucket, sensor type); bucket = time rounded to the
    nearest multiple of the width, halves to even.  No gap filling."""
    return (
        readings.where(F.col("value").isNotNull())
        .groupBy(round_time("time", width_us).alias("bucket"), "sensor_type")
        .agg(F.avg("value").alias("mean"))
    )


def drop_sparse_series(resampled: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Keep the types present in at least ``min_share`` of all buckets (exactly
    the share is kept); rows of kept types unchanged.  The resampled table (one
    row per bucket and type) is materialised once, as it is read three times."""
    work_root(resampled.sparkSession)
    resampled = resampled.checkpoint(eager=True)
    total = resampled.agg(F.countDistinct("bucket").alias("_total")).withColumn("_k", F.lit(1))
    per_type = resampled.groupBy("sensor_type").agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    kept = (
        per_type.join(F.broadcast(total), on="_k")
        .where(F.col("_n") >= F.lit(min_share) * F.col("_total"))
        .select("sensor_type")
    )
    return resampled.join(kept, on="sensor_type", how="left_semi").select("bucket", "sensor_type", "mean")


def correlation_matrix(kept: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of kept types over the buckets
    both have; null with fewer than two shared buckets or a constant series,
    never an error.  Empty when fewer than two types are kept."""
    a = kept.select("bucket", F.col("sensor_type").alias("type_a"), F.col("mean").alias("a"))
    b = kept.select("bucket", F.col("sensor_type").alias("type_b"), F.col("mean").alias("b"))
    n_types = F.size(F.collect_set("type_a").over(Window.partitionBy()))
    pairs = a.join(b, on="bucket").groupBy("type_a", "type_b").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.covar_samp("a", "b").alias("_cov"),
        F.stddev_samp("a").alias("_sa"),
        F.stddev_samp("b").alias("_sb"),
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb"))
    corr = F.when(F.col("_sa") * F.col("_sb") > 0, corr)
    corr = F.when((F.col("type_a") == F.col("type_b")) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
    return (
        pairs.withColumn("corr", F.when(corr.isNotNull(), F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0))))
        .withColumn("_types", n_types)
        .where(F.col("_types") >= 2)
        .select("type_a", "type_b", "buckets", "corr")
    )


def paired_series(kept: DataFrame, type_a: str | None = None, type_b: str | None = None) -> DataFrame:
    """Bucket-aligned means of two kept types: by default the two smallest type
    texts by code point.  One row per bucket where both have a mean."""
    if (type_a is None) != (type_b is None):
        raise ValueError("name both types or neither")
    if type_a is not None:
        chosen = kept.where(F.col("sensor_type").isin(type_a, type_b)).withColumn(
            "_slot", F.when(F.col("sensor_type") == type_a, 1).otherwise(2)
        )
    else:
        types = kept.select("sensor_type").distinct()
        slots = types.withColumn("_slot", F.row_number().over(Window.orderBy("sensor_type"))).where(
            F.col("_slot") <= 2
        )
        chosen = kept.join(F.broadcast(slots), on="sensor_type")
    return (
        chosen.groupBy("bucket")
        .agg(
            F.max(F.when(F.col("_slot") == 1, F.col("sensor_type"))).alias("type_a"),
            F.max(F.when(F.col("_slot") == 2, F.col("sensor_type"))).alias("type_b"),
            F.max(F.when(F.col("_slot") == 1, F.col("mean"))).alias("a_mean"),
            F.max(F.when(F.col("_slot") == 2, F.col("mean"))).alias("b_mean"),
        )
        .where(F.col("a_mean").isNotNull() & F.col("b_mean").isNotNull())
        .select("bucket", "type_a", "type_b", "a_mean", "b_mean")
    )


def resample_wide(resampled: DataFrame) -> DataFrame:
    """The resampled means as a wide table: one row per bucket, one column per
    sensor type (null where the type has no reading in the bucket)."""
    return wide(resampled, "bucket")


def relationships(kept: DataFrame) -> DataFrame:
    """The kept series, their correlations and the first pair as one long table.

    ``section`` is 'series' (bucket, type_a, a_mean), 'correlation' (type_a, type_b,
    buckets, corr) or 'pair' (bucket, type_a, type_b, a_mean, b_mean); the other
    columns are null.
    """
    series = kept.select(F.lit("series").alias("section"), "bucket", F.col("sensor_type").alias("type_a"), F.col("mean").alias("a_mean"))
    matrix = correlation_matrix(kept).withColumn("section", F.lit("correlation"))
    pair = paired_series(kept).withColumn("section", F.lit("pair"))
    table = series.unionByName(matrix, allowMissingColumns=True).unionByName(pair, allowMissingColumns=True)
    return table.select("section", "bucket", "type_a", "type_b", "a_mean", "b_mean", "buckets", "corr")
