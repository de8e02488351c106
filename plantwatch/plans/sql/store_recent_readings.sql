SELECT sensor_id, sensor_type, machine_id, location, time, value, COALESCE(is_anomaly, false) AS is_anomaly
FROM pivoted
WHERE time >= TIMESTAMPTZ '2024-06-15 06:00:00+00' AND time < TIMESTAMPTZ '2024-06-15 12:00:00+00'
