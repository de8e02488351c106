"""Threshold detection, enrichment and alert grading.

The rule table is small and fixed in shape (one row per sensor type), so it is
joined with a size-checked broadcast; the join works for batch and streaming
inputs alike and never shuffles the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.schemas import CRITICAL_FACTOR, DEFAULT_RULES, RULES_SCHEMA
from plantwatch.session import bounded_broadcast
from plantwatch.sources.topics import json_with_non_finite, keyed_json

RULES_BROADCAST_LIMIT = 100_000
VERDICT_FIELDS = ("potential_anomaly", "threshold", "processed_at")


def default_rules(spark: SparkSession) -> DataFrame:
    """The default rule table: sensor_type, threshold."""
    return spark.createDataFrame(list(DEFAULT_RULES), RULES_SCHEMA)


def unique_rules(rules: DataFrame) -> DataFrame:
    """One threshold per sensor type, so a lookup never multiplies rows; when a
    type is listed twice the higher threshold is kept."""
    return rules.groupBy("sensor_type").agg(F.max("threshold").alias("threshold"))


def attach_thresholds(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``threshold`` by exact, case-sensitive sensor type; null without a rule."""
    r = bounded_broadcast(unique_rules(rules), RULES_BROADCAST_LIMIT)
    if "threshold" in rows.columns:
        rows = rows.drop("threshold")
    return rows.join(r, on="sensor_type", how="left")


def anomaly_verdict(value: Column | str = "value", threshold: Column | str = "threshold") -> Column:
    """value > threshold, strictly; false for a null threshold, NaN or null value."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    return F.coalesce(~F.isnan(v) & (v > t), F.lit(False))


def detect_anomalies(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach thresholds and add ``potential_anomaly``."""
    return attach_thresholds(rows, rules).withColumn("potential_anomaly", anomaly_verdict())


def alert_level(factor: float = CRITICAL_FACTOR) -> Column:
    """'CRITICAL' when value > factor x threshold, strictly, else 'WARNING'."""
    return F.when(F.col("value") > F.col("threshold") * F.lit(factor), F.lit("CRITICAL")).otherwise(
        F.lit("WARNING")
    )


def enrich_readings(detected: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add ``processed_at`` (epoch seconds of the processing clock) to detected rows."""
    clock = processed_at if processed_at is not None else F.unix_micros(F.current_timestamp()) / F.lit(1e6)
    return detected.withColumn("processed_at", clock.cast("double"))


def classify_alerts(detected: DataFrame, factor: float = CRITICAL_FACTOR) -> DataFrame:
    """Keep rows with ``potential_anomaly`` and grade them in ``alert_level``.
    No suppression: every detected row is an alert."""
    return detected.where(F.col("potential_anomaly")).withColumn("alert_level", alert_level(factor))


def format_alerts(alerts: DataFrame) -> DataFrame:
    """One notification per alert.

    Adds ``location`` ('unknown' when null), ``unit`` ('' when null),
    ``alert_level`` ('WARNING' when null) and a human-readable ``message``
    naming type, location, value with unit, level and the original time text.
    """
    location = F.coalesce(F.col("location"), F.lit("unknown"))
    unit = F.coalesce(F.col("unit"), F.lit(""))
    level = F.coalesce(F.col("alert_level"), F.lit("WARNING"))
    value_text = F.coalesce(F.col("value").cast("string"), F.lit("null"))
    message = F.concat(
        F.lit("["), level, F.lit("] "),
        F.coalesce(F.col("sensor_type"), F.lit("unknown")), F.lit(" sensor at "), location,
        F.lit(" read "), value_text, F.when(unit != "", F.concat(F.lit(" "), unit)).otherwise(F.lit("")),
        F.lit(" at "), F.coalesce(F.col("event_time_text"), F.lit("unknown time")),
    )
    return alerts.withColumns(
        {"location": location, "unit": unit, "alert_level": level, "message": message}
    )


def republished(payload: Column, level: Column) -> Column:
    """The payload's JSON object with the verdict, and with the alert level where there is one.

    Columns potential_anomaly, threshold and processed_at give the verdict.  Every other field passes unchanged, also unknown ones; fields of the same names are replaced."""
    fields = F.from_json(payload, "map<string,variant>", {"allowNonNumericNumbers": "true"})
    others = F.to_json(F.map_filter(fields, lambda k, _: ~(k.isin(*VERDICT_FIELDS) | ((k == "alert_level") & level.isNotNull()))))
    graded = F.when(level.isNotNull(), F.concat(F.lit('"alert_level":"'), level, F.lit('",'))).otherwise(F.lit(""))
    # A reading always has other fields, so a comma follows them.
    text = F.concat(F.regexp_replace(others, r"\}$", ","), graded, F.substr(keyed_json(list(VERDICT_FIELDS)), F.lit(2)))
    return json_with_non_finite(text)


def rejudge_readings(valid: DataFrame, rules: DataFrame) -> DataFrame:
    """The processed messages whose published threshold or verdict the ``rules`` no longer give.

    ``valid`` holds decoded messages that pass the point writer's checks.  Adds
    old_threshold, old_verdict, verdict and alert_level (null without an alert), and
    sets threshold and potential_anomaly to what is right now."""
    old = valid.withColumns({"old_threshold": F.col("threshold"), "old_verdict": F.col("potential_anomaly")})
    now = detect_anomalies(old, rules).withColumn("verdict", F.col("potential_anomaly"))
    now = now.withColumn("alert_level", F.when(F.col("verdict"), alert_level()))
    return now.where(~F.col("old_threshold").eqNullSafe(F.col("threshold")) | (F.col("old_verdict") != F.col("verdict")))
