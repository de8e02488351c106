"""Alert summaries over detector output.

All are single aggregations with map-side partial aggregation, so a sensor or
type that sends a large share of the messages never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.functions import utc_date


def alert_counts_by_type_level(alerts: DataFrame) -> DataFrame:
    """Alerts per (sensor_type, alert_level)."""
    return alerts.groupBy("sensor_type", "alert_level").agg(F.count(F.lit(1)).alias("alerts"))


def label_vs_detector(detected: DataFrame, label: str = "is_anomaly") -> DataFrame:
    """Per sensor type: producer label against detector verdict.

    ``label`` counts only when true (null is false).  Columns: sensor_type, rows,
    both, label_only, detector_only, neither.
    """
    lab = F.coalesce(F.col(label), F.lit(False))
    det = F.col("potential_anomaly")
    return detected.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab & det).alias("both"),
        F.count_if(lab & ~det).alias("label_only"),
        F.count_if(~lab & det).alias("detector_only"),
        F.count_if(~lab & ~det).alias("neither"),
    )


def alerts_per_sensor_day(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor and UTC arrival day, split by level."""
    return (
        alerts.withColumn("day", utc_date("arrival"))
        .groupBy("sensor_id", "day")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.col("alert_level") == "CRITICAL").alias("critical"),
            F.count_if(F.col("alert_level") != "CRITICAL").alias("warning"),
        )
    )


def top_alerting_sensors(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The k sensors with the most alerts, ranked by alerts descending then
    sensor_id; rank is 1-based and unique.  The top-k is taken per partition and
    merged, so only k rows per task reach the final ranking."""
    per_sensor = alerts.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("alert_level") == "CRITICAL").alias("critical"),
    )
    top = per_sensor.orderBy(F.desc("alerts"), F.asc("sensor_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("alerts"), F.asc("sensor_id")))
    return top.select(rank.alias("rank"), "sensor_id", "alerts", "critical")


def alert_rate_by_location(graded: DataFrame) -> DataFrame:
    """Per location ('unknown' when null): rows, alerts, critical and alert_pct.

    ``graded`` holds every detector row with ``potential_anomaly`` and
    ``alert_level`` (null on rows that are no alert).
    """
    loc = F.coalesce(F.col("location"), F.lit("unknown"))
    return (
        graded.withColumn("location", loc)
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("potential_anomaly")).alias("alerts"),
            F.count_if(F.col("alert_level") == "CRITICAL").alias("critical"),
        )
        .withColumn("alert_pct", F.lit(100.0) * F.col("alerts") / F.col("rows"))
    )
