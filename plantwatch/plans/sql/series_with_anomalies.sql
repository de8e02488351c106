SELECT "partition", "offset", sensor_type, sensor_id, time, value, is_anomaly FROM readings
ORDER BY sensor_type, time, arrival, "partition", "offset"
