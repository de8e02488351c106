"""Exploratory statistics over readings.

Every operator is one aggregation (or a filter) with map-side partial
aggregation, so the few sensor types, or one very active sensor, never bring a
whole group into a single task.  Analyses that use the anomaly flag take it as a
parameter, by default the producer's label ``is_anomaly``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import utc_date, utc_hour, utc_minute

QUARTILES = [0.25, 0.5, 0.75]


def _flag(flag: str) -> Column:
    return F.coalesce(F.col(flag), F.lit(False))


def filter_anomalies(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Readings whose flag is true; null counts as false."""
    return readings.where(_flag(flag))


def dataset_overview(readings: DataFrame) -> DataFrame:
    """One row: records, first_time, last_time, sensors (exact distinct count),
    sensor_types and locations (distinct texts sorted by code point)."""
    return readings.agg(
        F.count(F.lit(1)).alias("records"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.countDistinct("sensor_id").alias("sensors"),
        F.array_sort(F.collect_set("sensor_type")).alias("sensor_types"),
        F.array_sort(F.collect_set("location")).alias("locations"),
    )


def value_stats(readings: DataFrame) -> DataFrame:
    """Per sensor type: rows (null values included), mean, sample std, min, max
    and linearly interpolated quartiles q1, median, q3 of non-null values."""
    q = F.percentile(F.col("value"), QUARTILES)
    return (
        readings.groupBy("sensor_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            q.alias("_q"),
        )
        .select(
            "sensor_type", "rows", "mean", "std", "min", "max",
            F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        )
    )


def anomaly_rate(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """One row: records, anomalies and rate_pct (null without readings)."""
    return readings.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_flag(flag)).alias("anomalies"),
    ).withColumn("rate_pct", F.try_divide(F.lit(100.0) * F.col("anomalies"), F.col("records")))


def anomalies_by_type(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Anomaly count per sensor type with its share of all anomalies.

    The share is a window over the already aggregated rows (one per type)."""
    per_type = filter_anomalies(readings, flag).groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("anomalies")
    )
    total = F.sum("anomalies").over(Window.partitionBy())
    return per_type.withColumn("share_pct", F.lit(100.0) * F.col("anomalies") / total)


def anomalies_by_location(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Anomaly count per location."""
    return filter_anomalies(readings, flag).groupBy("location").agg(F.count(F.lit(1)).alias("anomalies"))


def anomalies_by_hour(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Anomaly count per UTC hour of day, pooled over dates; empty hours absent."""
    return (
        filter_anomalies(readings, flag)
        .groupBy(utc_hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("anomalies"))
    )


def anomaly_value_stats(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Per sensor type over anomalies: count of non-null values, mean, max, min."""
    return filter_anomalies(readings, flag).groupBy("sensor_type").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
    )


def time_parts(readings: DataFrame) -> DataFrame:
    """Add UTC ``hour`` (0-23) and ``minute`` (0-59) of the unrounded time."""
    return readings.withColumns({"hour": utc_hour("time"), "minute": utc_minute("time")})


def hourly_averages(readings: DataFrame) -> DataFrame:
    """Mean value per (UTC hour of day, sensor type), the cells of the hour x type
    matrix; missing cells are absent rows."""
    return (
        readings.where(F.col("value").isNotNull())
        .groupBy(utc_hour("time").alias("hour"), "sensor_type")
        .agg(F.avg("value").alias("mean"))
    )


def column_names(types: list[str | None]) -> dict[str | None, str]:
    """A column name for each sensor type.  Types that differ only in case would clash
    as columns, so all but the first of them, in text order, get a number."""
    names, used = {}, {"hour", "bucket"}
    for x in sorted(types, key=lambda x: (x is None, x or "")):
        name, number = str(x), 2
        while name.lower() in used:
            name, number = f"{x}_{number}", number + 1
        used.add(name.lower())
        names[x] = name
    return names


def wide(cells: DataFrame, row: str, types: list[str] | None = None) -> DataFrame:
    """``cells`` (row, sensor_type, mean) with a row for each ``row`` and a column for each
    type.  ``types`` fix the columns; otherwise they are the distinct types, found by
    one small aggregation."""
    if types is None:
        types = [x[0] for x in cells.select("sensor_type").distinct().collect()]
    cell = lambda x: F.max(F.when(F.col("sensor_type").eqNullSafe(F.lit(x)), F.col("mean")))
    columns = [cell(x).alias(name) for x, name in column_names(types).items()]
    return cells.groupBy(row).agg(*columns) if columns else cells.select(row).distinct()


def hourly_matrix(averages: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Wide hour x type presentation of ``hourly_averages``."""
    return wide(averages, "hour", types)


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Per (sensor type, UTC hour): mean, max and count of non-null values."""
    return readings.groupBy("sensor_type", utc_hour("time").alias("hour")).agg(
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count("value").alias("count"),
    )


def peak_hour(hourly: DataFrame) -> DataFrame:
    """Per sensor type, the hour with the highest mean (earliest on ties)."""
    key = F.struct(F.col("mean"), -F.col("hour"))
    return (
        hourly.where(F.col("mean").isNotNull())
        .groupBy("sensor_type")
        .agg(F.max_by(F.struct("hour", "mean"), key).alias("_p"))
        .select("sensor_type", F.col("_p.hour").alias("peak_hour"), F.col("_p.mean").alias("mean"))
    )


def busiest_hour(hourly: DataFrame) -> DataFrame:
    """Per sensor type, the hour with the most non-null values (earliest on ties)."""
    key = F.struct(F.col("count"), -F.col("hour"))
    return (
        hourly.groupBy("sensor_type")
        .agg(F.max_by(F.struct("hour", "count"), key).alias("_b"))
        .select("sensor_type", F.col("_b.hour").alias("busiest_hour"), F.col("_b.count").alias("count"))
    )


def quick_stats(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Per sensor type and overall (sensor_type null): readings, first_time,
    last_time and anomalies, in one pass through ``rollup``."""
    return (
        readings.rollup("sensor_type")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count_if(_flag(flag)).alias("anomalies"),
            F.grouping("sensor_type").alias("_overall"),
        )
        .where((F.col("_overall") == 1) | F.col("sensor_type").isNotNull())
        .drop("_overall")
    )


def sensor_activity(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Per sensor: readings, null values, anomalies, time range, last arrival and
    the distinct types it reported, sorted."""
    return readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(_flag(flag)).alias("anomalies"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.max("arrival").alias("last_arrival"),
        F.array_sort(F.collect_set("sensor_type")).alias("types"),
    )


def series_with_anomalies(readings: DataFrame, flag: str = "is_anomaly") -> DataFrame:
    """Each type's readings in time order (ties by arrival) with the flag, for
    plotting.  The global order is a range-partitioned sort."""
    return readings.select(
        "partition", "offset", "sensor_type", "sensor_id", "time", "value", _flag(flag).alias(flag)
    ).orderBy("sensor_type", "time", "arrival", "partition", "offset")


def value_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per type (rank error about rows / accuracy) with the
    exact count of non-null values.  Memory per group is bounded by accuracy."""
    q = F.percentile_approx("value", QUARTILES, accuracy)
    return (
        readings.where(F.col("value").isNotNull())
        .groupBy("sensor_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("sensor_type", "rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))
    )


def distinct_sensors_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per (UTC day, type) with HyperLogLog++, and the
    exact reading count."""
    return readings.groupBy(utc_date("time").alias("day"), "sensor_type").agg(
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"),
        F.count(F.lit(1)).alias("readings"),
    )


def format_report_values(hourly: DataFrame) -> DataFrame:
    """Display forms per hourly_stats row: upper-case type, '<hour>:00' label and
    the mean with two decimals (null when the mean is null)."""
    return hourly.select(
        "sensor_type",
        "hour",
        F.upper("sensor_type").alias("type_label"),
        F.concat(F.col("hour").cast("string"), F.lit(":00")).alias("hour_label"),
        F.when(F.col("mean").isNotNull(), F.format_string("%.2f", F.col("mean"))).alias("mean_text"),
    )
