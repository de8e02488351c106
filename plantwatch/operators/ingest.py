"""Decoding, validation and normalisation of raw sensor messages.

Messages are decoded into narrow typed columns before they are deduplicated, so
the shuffle that removes replayed copies carries small rows rather than whole
payloads.  Copies are identical in every column, so decoding them first changes
nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantwatch.functions import (
    boolean_field,
    decode_payload,
    is_json_object,
    is_json_present,
    is_json_true,
    json_number,
    json_type,
    number_field,
    parse_event_time,
    string_field,
)
from plantwatch.schemas import READING_COLUMNS

MESSAGE_ID = ("topic", "partition", "offset")


def _as_messages(df: DataFrame) -> DataFrame:
    """Accept raw Kafka-layout rows or already decoded text messages."""
    cols = set(df.columns)
    if "payload" in cols:
        return df
    return df.select(
        *[c for c in ("topic",) if c in cols],
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.col("key").cast("string").alias("sensor_key"),
        F.col("value").cast("string").alias("payload"),
    )


def _payload_fields(j: Column, processed: bool) -> Column:
    """The typed fields of a parsed payload; ``j`` is null for a corrupt one."""
    fields: list[Column] = [
        j.isNull().alias("corrupt"),
        string_field(j["sensor_id"]).alias("sensor_id"),
        string_field(j["sensor_type"]).alias("sensor_type"),
        number_field(j["value"]).alias("value"),
        is_json_present(j["value"]).alias("value_present"),
        string_field(j["unit"]).alias("unit"),
        string_field(j["timestamp"]).alias("event_time_text"),
        boolean_field(j["is_anomaly"]).alias("is_anomaly"),
        string_field(j["location"]).alias("location"),
        string_field(j["machine_id"]).alias("machine_id"),
    ]
    if processed:
        feats = j["features"]
        fields += [
            F.when(j.isNotNull(), is_json_true(j["potential_anomaly"])).alias("potential_anomaly"),
            F.when(j.isNotNull(), is_json_true(j["is_anomaly"])).alias("is_anomaly_flag"),
            json_number(j["threshold"]).alias("threshold"),
            json_number(j["processed_at"]).alias("processed_at"),
            F.when(json_type(feats).startswith("OBJECT"), feats).alias("features"),
            string_field(j["alert_level"]).alias("alert_level"),
        ]
    return F.struct(*fields)


def decode_messages(df: DataFrame, processed: bool = False, keep_payload: bool = False) -> DataFrame:
    """Decode each message's JSON payload into typed reading fields.

    Output columns: topic, partition, offset, arrival, sensor_key, corrupt,
    sensor_id, sensor_type, value, value_present, value_finite, unit,
    event_time_text, is_anomaly, location, machine_id.  With ``processed`` also
    potential_anomaly (JSON true only), threshold, processed_at, alert_level and
    features (VARIANT, only when it is a JSON object).  ``corrupt`` marks a null payload or
    one that is not a JSON object; all fields are null then.  String fields are
    null unless the JSON value is a string; ``value`` is a JSON number (NaN kept)
    or text holding a plain decimal number; ``is_anomaly`` is the JSON boolean.
    """
    m = _as_messages(df)
    if "topic" not in m.columns:
        m = m.withColumn("topic", F.lit(None).cast("string"))
    passthrough = ["topic", "partition", "offset", "arrival", "sensor_key", *(["payload"] if keep_payload else [])]
    base = m.select(*passthrough, decode_payload(F.col("payload")).alias("_j"))
    parsed = F.when(is_json_object(F.lit(True), F.col("_j")), F.col("_j"))
    # The decoded fields come out of a generator: filters on them cannot be
    # pushed below it, so each payload is parsed once per row rather than once
    # per predicate that reads a field.  They are built in a lambda function, as
    # the code generated for all of them at once is too long for the JVM to compile.
    out = base.select(*passthrough, F.inline(F.transform(F.array(parsed), lambda j: _payload_fields(j, processed))))
    return out.withColumn(
        "value_finite",
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs(F.col("value")) != float("inf")),
    )


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per message: copies identical in (topic, partition, offset) collapse.

    Copies of a message are identical in every column, so a hash-based
    ``distinct`` over the (already narrowed) row removes them; rows holding
    VARIANT columns, which cannot be grouped, fall back to ``dropDuplicates``.
    """
    groupable = not any(isinstance(f.dataType, (T.VariantType, T.MapType)) for f in df.schema.fields)
    return df.distinct() if groupable else df.dropDuplicates(list(MESSAGE_ID))


def quarantine_reason() -> Column:
    """First failing detector check of a decoded message, null when it passes.

    Order: malformed, missing sensor_id, missing sensor_type, missing value, bad
    value.  Text holding a plain decimal number passes; NaN passes.
    """
    return (
        F.when(F.col("corrupt"), F.lit("malformed"))
        .when(F.col("sensor_id").isNull(), F.lit("missing sensor_id"))
        .when(F.col("sensor_type").isNull(), F.lit("missing sensor_type"))
        .when(~F.col("value_present"), F.lit("missing value"))
        .when(F.col("value").isNull(), F.lit("bad value"))
    )


def writer_reason() -> Column:
    """First failing point-writer check of a decoded processed message.

    Order: malformed, missing sensor_id, missing sensor_type, missing value,
    missing unit, bad value.  The value must be a finite number or text holding
    a plain finite decimal number; NaN is a bad value.
    """
    return (
        F.when(F.col("corrupt"), F.lit("malformed"))
        .when(F.col("sensor_id").isNull(), F.lit("missing sensor_id"))
        .when(F.col("sensor_type").isNull(), F.lit("missing sensor_type"))
        .when(~F.col("value_present"), F.lit("missing value"))
        .when(F.col("unit").isNull(), F.lit("missing unit"))
        .when(~F.col("value_finite"), F.lit("bad value"))
    )


def decode_readings(raw: DataFrame) -> DataFrame:
    """Typed reading fields per message (one row per message).

    Columns: partition, offset, corrupt, sensor_id, sensor_type, value, unit,
    event_time_text, is_anomaly, location, machine_id.
    """
    d = decode_messages(raw)
    return unique_messages(d).select(
        "partition", "offset", "corrupt", "sensor_id", "sensor_type", "value", "unit",
        "event_time_text", "is_anomaly", "location", "machine_id",
    )


def event_times(raw: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Parsed event time per non-corrupt message, with an optional clock fallback.

    Columns: partition, offset, event_time_text, time, time_or_clock, valid.
    """
    clock = as_of if as_of is not None else F.current_timestamp()
    d = decode_messages(raw).where(~F.col("corrupt"))
    t = parse_event_time(F.col("event_time_text"))
    return unique_messages(d).select(
        "partition", "offset", "event_time_text",
        t.alias("time"),
        F.coalesce(t, clock).alias("time_or_clock"),
        t.isNotNull().alias("valid"),
    )


def readings_from_decoded(d: DataFrame, dedupe: bool = True, columns: tuple[str, ...] = ()) -> DataFrame:
    """Canonical readings from decoded messages (see ``normalize_readings``).

    ``dedupe=False`` is for streams whose copies were already dropped upstream.
    With ``columns``, only these and the message id are carried through the
    shuffle that removes copies."""
    t = parse_event_time(F.col("event_time_text"))
    r = d.where(
        ~F.col("corrupt") & F.col("sensor_id").isNotNull() & F.col("sensor_type").isNotNull()
    ).withColumn("time", t).where(F.col("time").isNotNull())
    r = r.select(
        *MESSAGE_ID, "arrival", "time", "sensor_id", "sensor_type",
        F.coalesce("location", F.lit("unknown")).alias("location"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"),
        F.coalesce("unit", F.lit("")).alias("unit"),
        F.coalesce("is_anomaly", F.lit(False)).alias("is_anomaly"),
    )
    kept = columns or tuple(c for c in r.columns if c not in MESSAGE_ID)
    r = r.select(*MESSAGE_ID, *dict.fromkeys(c for c in kept if c not in MESSAGE_ID))
    return (unique_messages(r) if dedupe else r).drop("topic")


def normalize_stream(raw_unique: DataFrame) -> DataFrame:
    """Canonical readings of a stream whose copies were already dropped."""
    return readings_from_decoded(decode_messages(raw_unique), dedupe=False).select(*READING_COLUMNS)


def normalize_readings(raw: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """The canonical readings table every analysis reads.

    One row per non-corrupt message with a sensor id, a sensor type (both as
    given) and a valid event time.  Defaults: location 'unknown', unit '',
    is_anomaly false unless the payload holds JSON true; NaN values become null.
    Columns: partition, offset, arrival, time, sensor_id, sensor_type, location,
    value, unit, is_anomaly; with ``columns``, partition, offset and these only.
    """
    r = readings_from_decoded(decode_messages(raw), columns=columns)
    return r if columns else r.select(*READING_COLUMNS)


def detector_rows(raw: DataFrame) -> DataFrame:
    """Decoded messages the detector can process (no quarantine reason)."""
    d = decode_messages(raw)
    return unique_messages(d.where(quarantine_reason().isNull()))


def quarantine_messages(raw: DataFrame) -> DataFrame:
    """Messages the detector cannot process, with payload and first reason.

    Columns: partition, offset, arrival, sensor_key, payload, reason.
    """
    d = decode_messages(raw, keep_payload=True).withColumn("reason", quarantine_reason())
    return unique_messages(d.where(F.col("reason").isNotNull())).select(
        "partition", "offset", "arrival", "sensor_key", "payload", "reason"
    )


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Per reason: messages, distinct non-null sensor keys, first and last arrival."""
    return quarantined.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("sensor_key").alias("sensors"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def validate_processed(raw: DataFrame, keep_payload: bool = False, dedupe: bool = True) -> DataFrame:
    """Decoded processed messages (one per message) with ``reason`` and ``valid``.
    ``dedupe=False`` is for input whose copies were already dropped."""
    d = decode_messages(raw, processed=True, keep_payload=keep_payload).withColumn("reason", writer_reason())
    if dedupe:
        d = unique_messages(d)
    return d.withColumn("valid", F.col("reason").isNull())


def validate_readings(raw: DataFrame) -> DataFrame:
    """Point-writer check per processed message: partition, offset, valid, reason,
    and the payload of invalid messages."""
    reason = writer_reason()
    checked = decode_messages(raw, keep_payload=True).select(
        *MESSAGE_ID, reason.isNull().alias("valid"), reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
    )
    return unique_messages(checked).drop("topic")


def ingest_metrics(validated: DataFrame, error_alarm_above: int = 10) -> DataFrame:
    """Point-writer health in one row: written, errors, last_write,
    anomalous_written, error_alarm (errors above the alarm level)."""
    return validated.agg(
        F.count_if(F.col("valid")).alias("written"),
        F.count_if(~F.col("valid")).alias("errors"),
        F.max(F.when(F.col("valid"), F.col("arrival"))).alias("last_write"),
        F.count_if(F.col("valid") & F.col("potential_anomaly")).alias("anomalous_written"),
    ).withColumn("error_alarm", F.col("errors") > F.lit(error_alarm_above))
