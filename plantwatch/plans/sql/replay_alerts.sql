WITH starts AS (
    SELECT "partition", min("offset") AS start_offset FROM messages
    WHERE arrival >= TIMESTAMPTZ '2024-06-15 12:00:00+00' GROUP BY "partition"
)
SELECT a."partition", a."offset", s.start_offset, a.sensor_id, a.sensor_type, a.value, a.threshold, a.alert_level
FROM alerts a JOIN starts s ON a."partition" = s."partition" AND a."offset" >= s.start_offset
