SELECT "partition", "offset", sensor_id, sensor_type, value, threshold, alert_level FROM alerts
