"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a
DataFrame, reading the raw topic, the processed topic, the point store and the
rule table from ``folder``.

The jobs compose the operators; they hold no logic of their own beyond
choosing inputs and projecting the published columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch import functions as fn
from plantwatch.operators import alerts as alert_ops
from plantwatch.operators import analysis, clean, correlation, detect, distribution, features, ingest, points, report
from plantwatch.schemas import POINT_TAGS, PROCESSED_TOPIC
from plantwatch.sources import store, tables
from plantwatch.session import job_folder, job_table, work_root
from plantwatch.sources.csv_export import CSV_OPTIONS, ExportReport, export_csv
from plantwatch.sources.topics import read_topic as scan_topic
from plantwatch.sources.topics import json_with_non_finite, keyed_json


def _clock(as_of) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


# ---------------------------------------------------------------- ingest


def read_topic(spark: SparkSession, folder: str, starting_offsets="earliest") -> DataFrame:
    """The raw readings topic, one row per message, key and payload as text."""
    return scan_topic(spark, tables.table_path(folder, tables.RAW_MESSAGES), starting_offsets)


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reading fields of every raw message, with a corrupt flag."""
    return ingest.decode_readings(tables.raw_messages(spark, folder))


def parse_event_time(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Event time of every decodable raw message as a UTC instant."""
    return ingest.event_times(tables.raw_messages(spark, folder), _clock(as_of))


def readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The canonical readings of the raw topic, with all columns or those needed."""
    return ingest.normalize_readings(tables.raw_messages(spark, folder), columns)


def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical readings table every analysis reads."""
    return readings(spark, folder)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages the detector cannot process, with payload and reason, set
    aside in a table of their own."""
    return job_table(ingest.quarantine_messages(tables.raw_messages(spark, folder)), "quarantine")


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw messages summarised per reason."""
    return ingest.quarantine_report(ingest.quarantine_messages(tables.raw_messages(spark, folder)))


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Point-writer validation of every processed message.

    The verdicts are written as a table, in which invalid messages keep their payload."""
    checked = job_table(ingest.validate_readings(tables.processed_messages(spark, folder)), "validated")
    return checked.select("partition", "offset", "valid", "reason")


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Point-writer health over the processed topic."""
    return ingest.ingest_metrics(ingest.validate_processed(tables.processed_messages(spark, folder)))


def read_bounded(spark: SparkSession, folder: str, n: int = 3000) -> DataFrame:
    """The first n readings in arrival order."""
    r = readings(spark, folder)
    return r.orderBy("arrival", "partition", "offset").limit(n)


# ---------------------------------------------------------------- detector


def detector_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages that pass the detector checks, with thresholds and verdict."""
    rows = ingest.detector_rows(tables.raw_messages(spark, folder))
    return detect.detect_anomalies(rows, tables.threshold_rules(spark, folder))


def attach_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold of each detector row by exact sensor type."""
    rows = ingest.detector_rows(tables.raw_messages(spark, folder))
    return detect.attach_thresholds(rows, tables.threshold_rules(spark, folder)).select(
        "partition", "offset", "sensor_type", "threshold"
    )


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detector verdict for each detector row."""
    return detector_rows(spark, folder).select(
        "partition", "offset", "sensor_id", "sensor_type", "value", "threshold", "potential_anomaly"
    )


def enrich_readings(spark: SparkSession, folder: str, processed_at=None) -> DataFrame:
    """Detector rows with every decoded field, verdict, threshold and processing time."""
    clock = None if processed_at is None else F.lit(float(processed_at))
    return detect.enrich_readings(detector_rows(spark, folder), clock).select(
        "partition", "offset", "sensor_key", "sensor_id", "sensor_type", "value", "unit",
        "event_time_text", "is_anomaly", "location", "machine_id", "potential_anomaly",
        "threshold", "processed_at",
    )


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Graded alerts of the raw topic (all detector columns kept)."""
    return detect.classify_alerts(detector_rows(spark, folder))


def classify_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detected rows graded WARNING or CRITICAL."""
    return alerts(spark, folder).select(
        "partition", "offset", "sensor_id", "sensor_type", "value", "threshold", "alert_level"
    )


def format_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One notification per alert."""
    return detect.format_alerts(alerts(spark, folder)).select(
        "partition", "offset", "sensor_type", "location", "value", "unit", "alert_level",
        "event_time_text", "message",
    )


def alert_counts_by_type_level(spark: SparkSession, folder: str) -> DataFrame:
    """Warning and critical alerts per sensor type."""
    return alert_ops.alert_counts_by_type_level(alerts(spark, folder))


def label_vs_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Producer label against detector verdict per sensor type."""
    return alert_ops.label_vs_detector(detector_rows(spark, folder))


def alerts_per_sensor_day(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per sensor and arrival day."""
    return alert_ops.alerts_per_sensor_day(alerts(spark, folder))


def top_alerting_sensors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k sensors with the most alerts."""
    return alert_ops.top_alerting_sensors(alerts(spark, folder), k)


def alert_rate_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Detector rows, alerts and critical alerts per location."""
    graded = detector_rows(spark, folder).withColumn(
        "alert_level", F.when(F.col("potential_anomaly"), detect.alert_level())
    )
    return alert_ops.alert_rate_by_location(graded)


def write_keyed_json(spark: SparkSession, folder: str, processed_at=None) -> DataFrame:
    """Enriched readings as keyed JSON messages, written to a file topic and read back."""
    e = enrich_readings(spark, folder, processed_at).withColumnRenamed("event_time_text", "timestamp")
    fields = [
        "sensor_id", "sensor_type", "value", "unit", "timestamp", "is_anomaly", "location",
        "potential_anomaly", "threshold", "processed_at",
    ]
    messages = e.select(
        "partition",
        "offset",
        F.lit(PROCESSED_TOPIC).alias("topic"),
        "sensor_key",
        json_with_non_finite(keyed_json(fields)).alias("json"),
    )
    return job_table(messages, "processed_topic")


# ---------------------------------------------------------------- analysis


def filter_anomalies(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Readings whose anomaly flag is true."""
    return analysis.filter_anomalies(readings(spark, folder), flag)


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One-row overview of all readings."""
    return analysis.dataset_overview(readings(spark, folder))


def value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Value statistics and exact quartiles per sensor type."""
    return analysis.value_stats(readings(spark, folder, "sensor_type", "value"))


def anomaly_rate(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Labelled anomalies and their share of all readings."""
    return analysis.anomaly_rate(readings(spark, folder, flag), flag)


def anomalies_by_type(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Anomalies per sensor type with their share of all anomalies."""
    return analysis.anomalies_by_type(readings(spark, folder, "sensor_type", flag), flag)


def anomalies_by_location(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Anomalies per location."""
    return analysis.anomalies_by_location(readings(spark, folder, "location", flag), flag)


def anomalies_by_hour(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Anomalies per UTC hour of day."""
    return analysis.anomalies_by_hour(readings(spark, folder, "time", flag), flag)


def anomaly_value_stats(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Count, mean, max and min of anomalous values per type."""
    return analysis.anomaly_value_stats(readings(spark, folder, "sensor_type", "value", flag), flag)


def hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean value per UTC hour and sensor type."""
    return analysis.hourly_averages(readings(spark, folder, "time", "sensor_type", "value"))


def hourly_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Hour x type matrix of mean values, one column per type."""
    return analysis.hourly_matrix(hourly_averages(spark, folder))


def hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, max and count per sensor type and UTC hour."""
    return analysis.hourly_stats(readings(spark, folder, "time", "sensor_type", "value"))


def peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of the highest mean per sensor type."""
    return analysis.peak_hour(hourly_stats(spark, folder))


def busiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour with the most non-null values per sensor type."""
    return analysis.busiest_hour(hourly_stats(spark, folder))


def format_report_values(spark: SparkSession, folder: str) -> DataFrame:
    """Display forms of the hourly report."""
    return analysis.format_report_values(hourly_stats(spark, folder))


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC hour and minute of every reading."""
    return analysis.time_parts(readings(spark, folder, "time")).select("partition", "offset", "time", "hour", "minute")


def round_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's time rounded to the nearest second and minute."""
    r = readings(spark, folder, "time")
    return r.select(
        "partition", "offset", "time",
        fn.round_time("time", fn.MICROS_PER_SECOND).alias("time_second"),
        fn.round_time("time", fn.MICROS_PER_MINUTE).alias("time_minute"),
    )


def quick_stats(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Readings, time range and anomalies per type and overall."""
    return analysis.quick_stats(readings(spark, folder, "time", "sensor_type", flag), flag)


def sensor_activity(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Activity profile per sensor."""
    return analysis.sensor_activity(readings(spark, folder), flag)


def series_with_anomalies(spark: SparkSession, folder: str, flag: str = "is_anomaly") -> DataFrame:
    """Each type's readings in time order with anomalies marked."""
    return analysis.series_with_anomalies(readings(spark, folder), flag)


def value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles per sensor type."""
    return analysis.value_quantiles_approx(readings(spark, folder, "sensor_type", "value"))


def distinct_sensors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sensors per day and type."""
    return analysis.distinct_sensors_approx(readings(spark, folder, "time", "sensor_id", "sensor_type"))


def histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram per sensor type."""
    return distribution.histogram(materialized_readings(spark, folder, "sensor_type", "value"), bins)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per sensor type."""
    return distribution.box_stats(materialized_readings(spark, folder, "sensor_type", "value"))


def box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers from approximate quartiles."""
    return distribution.box_stats_approx(materialized_readings(spark, folder, "sensor_type", "value"))


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings outside their type's whiskers."""
    return distribution.box_outliers(materialized_readings(spark, folder)).select(
        "partition", "offset", "sensor_id", "sensor_type", "time", "value"
    )


def resample_by_type(spark: SparkSession, folder: str, width_us: int = fn.MICROS_PER_MINUTE) -> DataFrame:
    """Mean value per sensor type per nearest bucket."""
    return correlation.resample_by_type(readings(spark, folder, "time", "sensor_type", "value"), width_us)


def resample_wide(spark: SparkSession, folder: str, width_us: int = fn.MICROS_PER_MINUTE) -> DataFrame:
    """Bucket means with one column per sensor type."""
    return correlation.resample_wide(resample_by_type(spark, folder, width_us))


def drop_sparse_series(spark: SparkSession, folder: str, width_us: int = fn.MICROS_PER_MINUTE) -> DataFrame:
    """Bucket means of the types present in at least half of the buckets."""
    return correlation.drop_sparse_series(resample_by_type(spark, folder, width_us))


def correlation_matrix(spark: SparkSession, folder: str, width_us: int = fn.MICROS_PER_MINUTE) -> DataFrame:
    """Pairwise correlation of kept types over aligned buckets."""
    return correlation.correlation_matrix(drop_sparse_series(spark, folder, width_us))


def paired_series(spark: SparkSession, folder: str, width_us: int = fn.MICROS_PER_MINUTE) -> DataFrame:
    """Aligned means of the first two kept types."""
    return correlation.paired_series(drop_sparse_series(spark, folder, width_us))


def drop_sparse_series_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """How the sensor types relate hour by hour: dense series, correlations and the first pair."""
    return correlation.relationships(drop_sparse_series(spark, folder, fn.MICROS_PER_HOUR))


# ---------------------------------------------------------------- cleaning


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival per sensor and exact event time."""
    return clean.dedup_exact(readings(spark, folder))


def dedup_rounded(spark: SparkSession, folder: str, width_us: int = fn.MICROS_PER_SECOND) -> DataFrame:
    """Earliest reading per sensor and nearest-second bucket."""
    return clean.dedup_rounded(readings(spark, folder), width_us)


def _export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings in export form, time-sorted; computed once for the file and its report."""
    work_root(spark)
    return clean.clean_export_rows(readings(spark, folder)).checkpoint(eager=True)


def clean_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned, time-sorted readings as CSV (to a new job folder by
    default) and return the rows written."""
    rows = _export_rows(spark, folder)
    export_csv(rows, out_path or f"{job_folder(spark, 'clean_export')}/cleaned_csv")
    return rows


def run_clean_export(spark: SparkSession, folder: str, out_path: str) -> ExportReport:
    """Write the cleaned readings as CSV with a header and report the export."""
    return export_csv(_export_rows(spark, folder), out_path)


# ---------------------------------------------------------------- rolling features


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full rolling feature record per reading."""
    return features.rolling_features(readings(spark, folder))


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    """The last ten readings up to each reading."""
    return features.trailing_window(readings(spark, folder))


def rolling_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, max and range of each trailing window."""
    return rolling_features(spark, folder).select("partition", "offset", "sensor_id", "n", "mean", "min", "max", "range")


def rolling_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Sample std and variance of each trailing window."""
    return rolling_features(spark, folder).select("partition", "offset", "sensor_id", "n", "std", "variance")


def rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change per second across each trailing window."""
    return rolling_features(spark, folder).select("partition", "offset", "sensor_id", "n", "rate_of_change")


def moving_average_spike(spark: SparkSession, folder: str) -> DataFrame:
    """Five-reading moving average and spike flag."""
    return rolling_features(spark, folder).select(
        "partition", "offset", "sensor_id", "value", "moving_avg_5", "above_moving_avg"
    )


def alerts_with_features(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts with the rolling feature record of their message.

    The raw topic is decoded once; readings and detector rows both come from
    that checkpointed decode."""
    decoded = _materialized_messages(spark, folder)
    feats = features.rolling_features(ingest.readings_from_decoded(decoded, dedupe=False)).select(
        "partition", "offset", "n", "mean", "std", "rate_of_change", "moving_avg_5", "above_moving_avg",
        "window_complete",
    )
    rows = decoded.where(ingest.quarantine_reason().isNull())
    a = detect.classify_alerts(detect.detect_anomalies(rows, tables.threshold_rules(spark, folder))).select(
        "partition", "offset", "sensor_id", "value", "threshold", "alert_level"
    )
    return a.join(feats, on=["partition", "offset"], how="left")


# ---------------------------------------------------------------- point store


def valid_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Processed messages that pass the point-writer checks."""
    return ingest.validate_processed(tables.processed_messages(spark, folder)).where(F.col("valid"))


def to_points(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Long point rows of every valid processed message."""
    return points.to_points(valid_processed(spark, folder), _clock(as_of)).select(
        "partition", "offset", *points.POINT_COLUMNS
    )


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature fields of valid processed messages."""
    return points.flatten_features(valid_processed(spark, folder)).select("partition", "offset", "field", "value")


def current_points(spark: SparkSession, folder: str) -> DataFrame:
    """The store's points with the latest write of each point field."""
    return points.current_points(tables.stored_points(spark, folder))


def compact_store(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the point store without superseded writes (to a new job folder by
    default) and report per date how many writes it held, keeps and drops."""
    return store.compact(tables.stored_points(spark, folder), out_path or f"{job_folder(spark, 'compact_store')}/store")


def pivot_points(spark: SparkSession, folder: str) -> DataFrame:
    """Current points as one row per series and time."""
    return points.pivot_points(tables.stored_points(spark, folder))


def _lookback(as_of, hours: int, minutes: int) -> tuple[Column, Column]:
    if hours < 0 or minutes < 0:
        raise ValueError("hours and minutes must be non-negative")
    span = (hours * 60 + minutes) or 60
    end = _clock(as_of)
    return end - F.expr(f"INTERVAL {span} MINUTES"), end


def scan_time_range(
    spark: SparkSession, folder: str, as_of="2024-06-15T12:00:00Z", hours: int = 6, minutes: int = 0,
    measurement: str | None = "sensor_measurement",
) -> DataFrame:
    """Current points of one measurement from a look-back window before as_of."""
    start, end = _lookback(as_of, hours, minutes)
    p = points.time_window(tables.stored_points(spark, folder), start, end)
    if measurement is not None:
        p = p.where(F.col("measurement") == measurement)
    return points.current_points(p)


def store_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-type summary of stored readings."""
    return points.store_daily_summary(pivot_points(spark, folder))


def store_recent_readings(
    spark: SparkSession, folder: str, as_of="2024-06-15T12:00:00Z", hours: int = 6, minutes: int = 0
) -> DataFrame:
    """The last hours of stored readings as an analysis table."""
    start, end = _lookback(as_of, hours, minutes)
    p = points.time_window(tables.stored_points(spark, folder), start, end)
    return points.pivot_points(p).select(
        *POINT_TAGS, "time", "value", F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly")
    )


# ---------------------------------------------------------------- report and batch run


def _materialized_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw message decoded once (copies removed), checkpointed."""
    work_root(spark)
    return ingest.unique_messages(ingest.decode_messages(tables.raw_messages(spark, folder))).checkpoint(eager=True)


def materialized_readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The readings, decoded once and checkpointed to the shared folder, for jobs
    that scan them several times."""
    work_root(spark)
    return readings(spark, folder, *columns).checkpoint(eager=True)


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis report as one long table, before deduplication."""
    return report.eda_report(materialized_readings(spark, folder))


def batch_analysis(spark: SparkSession, folder: str, n: int | None = None, out_path: str | None = None) -> DataFrame:
    """The whole batch analysis run.

    Fetches the readings (the first ``n`` in arrival order when given, else all),
    exports a cleaned copy as CSV, computes the report and the chart numbers
    (30-bin histograms, box-plot numbers, time series, correlation inputs) and
    writes them under ``out_path`` (a new job folder by default).  Returns the
    report rows followed by an 'export' section with the export's row count.
    """
    out = out_path or job_folder(spark, "batch_analysis")
    r = materialized_readings(spark, folder)
    if n is not None:
        r = r.orderBy("arrival", "partition", "offset").limit(n).checkpoint(eager=True)
    exported = export_csv(clean.clean_export_rows(r), f"{out}/cleaned_csv")
    distribution.histogram(r, 30).write.mode("errorifexists").parquet(f"{out}/histogram")
    distribution.box_stats(r).write.mode("errorifexists").parquet(f"{out}/box_stats")
    analysis.series_with_anomalies(r).write.mode("errorifexists").parquet(f"{out}/series")
    kept = correlation.drop_sparse_series(correlation.resample_by_type(r))
    correlation.correlation_matrix(kept).write.mode("errorifexists").parquet(f"{out}/correlation")
    correlation.paired_series(kept).write.mode("errorifexists").parquet(f"{out}/paired_series")
    analysis.anomalies_by_location(r).write.mode("errorifexists").parquet(f"{out}/anomalies_by_location")
    analysis.anomalies_by_hour(r).write.mode("errorifexists").parquet(f"{out}/anomalies_by_hour")
    rep = report.eda_report(r)
    export_row = spark.createDataFrame(
        [("export", None, None, "rows", float(exported.rows)), ("export", None, None, "written", float(exported.written))],
        rep.schema,
    )
    return rep.unionByName(export_row)


def write_points(spark: SparkSession, folder: str, out_path: str | None = None, as_of=None) -> DataFrame:
    """Write the point rows of every valid processed message to a point store
    (a new job folder by default) and read the current points back."""
    out = out_path or f"{job_folder(spark, 'write_points')}/store"
    work_root(spark)
    valid = valid_processed(spark, folder).checkpoint(eager=True)
    rows = points.message_points(valid, _clock(as_of))
    store.write_points(rows, out)
    return store.current(spark, out).select(*store.STORE_COLUMNS)


def export_csv_file(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned readings as CSV with a header and read the file back."""
    out = out_path or f"{job_folder(spark, 'export_csv')}/cleaned_csv"
    report_ = run_clean_export(spark, folder, out)
    schema = "time_text string, sensor_id string, sensor_type string, location string, value double, unit string, is_anomaly boolean"
    if not report_.written:
        return spark.createDataFrame([], schema)
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(out).fillna("", ["unit"])


def detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of arrival, how long readings waited between being measured and being judged, in seconds."""
    d = ingest.decode_messages(tables.processed_messages(spark, folder), processed=True)
    delay = F.col("processed_at") - F.unix_micros(fn.parse_event_time(F.col("event_time_text"))) / 1e6
    waits = d.select(*ingest.MESSAGE_ID, fn.utc_date("arrival").alias("day"), delay.alias("delay"))
    waits = job_table(ingest.unique_messages(waits.where("delay is not null and not isnan(delay)")), "delays")
    found = distribution.sorted_quantiles(waits, "day", "delay", {"median": 0.5, "p95": 0.95, "p99": 0.99})
    totals = waits.groupBy("day").agg(F.count("*").alias("readings"), F.max("delay").alias("max"))
    return totals.join(found, "day").select("day", "readings", "median", "p95", "p99", "max")


def rejudge_readings(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Processed readings whose published threshold or verdict is out of date under the rules of ``folder``.

    In ``out_path`` (a new job folder by default), ``alerts`` gets a message for each
    reading that is anomalous only now, and ``store`` the corrected flag of each one whose
    verdict changed, to be added to the point store."""
    out = out_path or job_folder(spark, "rejudge_readings")
    valid = ingest.validate_processed(tables.processed_messages(spark, folder), keep_payload=True).where("valid")
    detect.rejudge_readings(valid, tables.threshold_rules(spark, folder)).drop("features").write.parquet(f"{out}/changed")
    changed = spark.read.parquet(f"{out}/changed")

    fresh = changed.where("verdict and not old_verdict")
    value = detect.republished(F.col("payload"), F.col("alert_level"))
    fresh.select("partition", "offset", F.col("sensor_key").alias("key"), value.alias("value")).write.parquet(f"{out}/alerts")
    # A message without a valid event time was stored at its arrival.
    flags = points.to_points(changed.where("verdict <> old_verdict"), F.col("arrival")).where("field = 'potential_anomaly'")
    store.write_points(flags, f"{out}/store")
    return changed.select(
        "partition", "offset", "sensor_id", "sensor_type", "value", "old_threshold", "threshold", "old_verdict", "verdict", "alert_level"
    )
