"""Record schemas and default detection rules."""

from __future__ import annotations

from pyspark.sql import types as T

# Column layout of a message as a Kafka-style stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Payload keys read from a reading message.  Each is decoded as VARIANT first so
# that the JSON type of every field (string, number, boolean, null, object) stays
# visible; typed columns are derived from it with explicit type checks.
PAYLOAD_FIELDS = (
    "sensor_id",
    "sensor_type",
    "value",
    "unit",
    "timestamp",
    "is_anomaly",
    "location",
    "machine_id",
    "potential_anomaly",
    "threshold",
    "processed_at",
    "features",
    "alert_level",
)

CORRUPT_COLUMN = "_corrupt_record"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in PAYLOAD_FIELDS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("sensor_type", T.StringType(), False),
        T.StructField("threshold", T.DoubleType(), False),
    ]
)

# Default alert thresholds per sensor type: a reading above the threshold is
# anomalous, above CRITICAL_FACTOR times it the alert is critical.
DEFAULT_RULES = (
    ("temperature", 55.0),
    ("humidity", 80.0),
    ("vibration", 1.5),
    ("gas", 400.0),
    ("smoke", 300.0),
)

CRITICAL_FACTOR = 1.5
SPIKE_FACTOR = 1.2
WINDOW_SIZE = 10
MOVING_AVERAGE_SIZE = 5
MIN_FEATURE_ROWS = 3

# Topic names of the pipeline.
RAW_TOPIC = "raw-sensor-data"
PROCESSED_TOPIC = "processed-sensor-data"
ALERT_TOPIC = "anomaly-alerts"
REJECTED_TOPIC = "rejected-sensor-data"
FEATURE_TOPIC = "sensor-features"

POINT_MEASUREMENT = "sensor_measurement"

# Canonical reading columns every analysis reads.
READING_COLUMNS = (
    "partition",
    "offset",
    "arrival",
    "time",
    "sensor_id",
    "sensor_type",
    "location",
    "value",
    "unit",
    "is_anomaly",
)

# Arrival order of messages; unique per message.
ARRIVAL_ORDER = ("arrival", "partition", "offset")

POINT_TAGS = ("sensor_id", "sensor_type", "machine_id", "location")
POINT_KEY = ("measurement",) + POINT_TAGS + ("time", "field")

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("n", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("range", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("rate_of_change", T.DoubleType()),
        T.StructField("moving_avg_5", T.DoubleType()),
        T.StructField("above_moving_avg", T.BooleanType()),
        T.StructField("window_complete", T.BooleanType()),
    ]
)

# DDL of tables the jobs write, used to read them back when nothing was written.
READINGS_DDL = (
    "partition int, offset bigint, arrival timestamp, time timestamp, sensor_id string, sensor_type string, "
    "location string, value double, unit string, is_anomaly boolean"
)
POINTS_DDL = (
    "measurement string, sensor_id string, sensor_type string, machine_id string, location string, "
    "time timestamp, field string, value double, seq bigint, date date, partition int, offset bigint"
)
CYCLE_SUMMARY_DDL = (
    "cycle_start timestamp, sensor_type string, readings bigint, first_time timestamp, last_time timestamp, "
    "anomalies bigint"
)
CYCLE_HISTOGRAM_DDL = "cycle_start timestamp, sensor_type string, bin int, lower double, upper double, count bigint"
METRICS_DDL = "written bigint, errors bigint, last_write timestamp, anomalous_written bigint, error_alarm boolean"
REJECTED_DDL = "partition int, offset bigint, arrival timestamp, sensor_key string, payload string, reason string"
ROUTED_DDL = (
    "partition int, offset bigint, timestamp timestamp, key string, value string, sensor_id string, sensor_type string, "
    "reading double, threshold double, potential_anomaly boolean, alert_level string, processed_at double, reason string, "
    "topic string"
)
NOTIFICATION_COLUMNS = (
    "partition", "offset", "sensor_type", "location", "value", "unit", "alert_level", "event_time_text", "message"
)
FEED_DDL = (
    "partition int, offset bigint, sensor_key string, sensor_type string, location string, value double, unit string, "
    "alert_level string, event_time_text string, message string, payload string, reason string, broken boolean"
)
FEATURES_DDL = (
    "partition int, offset bigint, sensor_id string, time timestamp, value double, n int, mean double, min double, max double, "
    "range double, std double, variance double, rate_of_change double, moving_avg_5 double, above_moving_avg boolean, "
    "window_complete boolean"
)
