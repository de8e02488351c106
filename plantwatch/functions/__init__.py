"""Column expressions shared by the operators."""

from plantwatch.functions.json_fields import (
    PLAIN_DECIMAL,
    boolean_field,
    decode_payload,
    is_json_number,
    is_json_object,
    is_json_present,
    is_json_true,
    json_number,
    json_type,
    number_field,
    string_field,
)
from plantwatch.functions.time import (
    ISO_EVENT_TIME,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_seconds,
    floor_time,
    interval_micros,
    parse_event_time,
    round_time,
    utc_date,
    utc_hour,
    utc_minute,
    utc_text,
)

__all__ = [
    "ISO_EVENT_TIME",
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "MICROS_PER_SECOND",
    "PLAIN_DECIMAL",
    "boolean_field",
    "decode_payload",
    "epoch_seconds",
    "floor_time",
    "interval_micros",
    "is_json_number",
    "is_json_object",
    "is_json_present",
    "is_json_true",
    "json_number",
    "json_type",
    "number_field",
    "parse_event_time",
    "round_time",
    "string_field",
    "utc_date",
    "utc_hour",
    "utc_minute",
    "utc_text",
]
