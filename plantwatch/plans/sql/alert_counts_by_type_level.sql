SELECT sensor_type, alert_level, count(*) AS alerts FROM alerts GROUP BY sensor_type, alert_level
