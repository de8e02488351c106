-- Decoded raw messages: one row per (partition, offset); typed payload fields
-- only when the JSON type matches; the first failing detector check as reason.
raw_unique AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS arrival,
           decode("key") AS sensor_key, decode("value") AS payload
    FROM {topic}
),
raw_json AS (
    SELECT *,
           CASE WHEN payload IS NOT NULL AND json_valid(payload)
                     AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS js
    FROM raw_unique
),
raw_fields AS (
    SELECT "partition", "offset", arrival, sensor_key, payload, js IS NULL AS corrupt,
           CASE WHEN json_type(js, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(js, '$.sensor_id') END AS sensor_id,
           CASE WHEN json_type(js, '$.sensor_type') = 'VARCHAR' THEN json_extract_string(js, '$.sensor_type') END AS sensor_type,
           CASE WHEN json_type(js, '$.unit') = 'VARCHAR' THEN json_extract_string(js, '$.unit') END AS unit,
           CASE WHEN json_type(js, '$.location') = 'VARCHAR' THEN json_extract_string(js, '$.location') END AS location,
           CASE WHEN json_type(js, '$.machine_id') = 'VARCHAR' THEN json_extract_string(js, '$.machine_id') END AS machine_id,
           CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END AS event_time_text,
           CASE WHEN json_type(js, '$.is_anomaly') = 'BOOLEAN' THEN json_extract_string(js, '$.is_anomaly') = 'true' END AS is_anomaly,
           COALESCE(json_type(js, '$.potential_anomaly') = 'BOOLEAN' AND json_extract_string(js, '$.potential_anomaly') = 'true', false) AS potential_flag,
           json_type(js, '$.value') AS value_type,
           json_extract_string(js, '$.value') AS value_text
    FROM raw_json
),
decoded AS (
    SELECT *,
           CASE WHEN value_type IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') THEN TRY_CAST(value_text AS DOUBLE)
                WHEN value_type = 'VARCHAR' AND regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(value_text AS DOUBLE)
           END AS value,
           COALESCE(value_type <> 'NULL', false) AS value_present
    FROM raw_fields
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(event_time_text,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                     AND TRY_CAST(substr(event_time_text, 12, 2) AS INT) < 24
                     AND TRY_CAST(substr(event_time_text, 15, 2) AS INT) < 60
                     AND TRY_CAST(substr(event_time_text, 18, 2) AS INT) < 60
                THEN CASE WHEN regexp_matches(event_time_text, '[+-][0-9]{2}:[0-9]{2}$')
                          THEN CASE WHEN TRY_CAST(substr(right(event_time_text, 5), 1, 2) AS INT) < 24 AND TRY_CAST(right(event_time_text, 2) AS INT) < 60
                                    THEN timezone('UTC', TRY_CAST(replace(left(event_time_text, length(event_time_text) - 6), 'T', ' ') AS TIMESTAMP)
                                         - (CASE WHEN substr(right(event_time_text, 6), 1, 1) = '-' THEN -1 ELSE 1 END)
                                           * ((TRY_CAST(substr(right(event_time_text, 5), 1, 2) AS INT) * 60 + TRY_CAST(right(event_time_text, 2) AS INT)) * INTERVAL 1 MINUTE))
                               END
                          ELSE timezone('UTC', TRY_CAST(replace(rtrim(event_time_text, 'Z'), 'T', ' ') AS TIMESTAMP))
                     END
           END AS time
    FROM decoded
),
messages AS (
    SELECT *,
           CASE WHEN corrupt THEN 'malformed'
                WHEN sensor_id IS NULL THEN 'missing sensor_id'
                WHEN sensor_type IS NULL THEN 'missing sensor_type'
                WHEN NOT value_present THEN 'missing value'
                WHEN value IS NULL THEN 'bad value'
           END AS reason
    FROM parsed
),
readings AS (
    SELECT "partition", "offset", arrival, time, sensor_id, sensor_type,
           COALESCE(location, 'unknown') AS location,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           COALESCE(unit, '') AS unit,
           COALESCE(is_anomaly, false) AS is_anomaly
    FROM messages
    WHERE NOT corrupt AND sensor_id IS NOT NULL AND sensor_type IS NOT NULL AND time IS NOT NULL
),
rules AS (
    SELECT sensor_type, max(threshold) AS threshold FROM threshold_rules GROUP BY sensor_type
),
detected AS (
    SELECT m.*, r.threshold,
           COALESCE(NOT isnan(m.value) AND m.value > r.threshold, false) AS potential_anomaly
    FROM messages m LEFT JOIN rules r ON m.sensor_type = r.sensor_type
    WHERE m.reason IS NULL
),
alerts AS (
    SELECT *, CASE WHEN value > 1.5 * threshold THEN 'CRITICAL' ELSE 'WARNING' END AS alert_level
    FROM detected WHERE potential_anomaly
)
