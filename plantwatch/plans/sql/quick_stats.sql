SELECT sensor_type, count(*) AS readings, min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM readings GROUP BY ROLLUP (sensor_type)
