SELECT CAST(timezone('UTC', time) AS DATE) AS day, sensor_type, count(*) AS readings, avg(value) AS mean_value,
       count(*) FILTER (WHERE is_anomaly) AS labelled, count(*) FILTER (WHERE potential_anomaly) AS detected,
       count(*) FILTER (WHERE is_anomaly AND potential_anomaly) AS agreed
FROM pivoted GROUP BY 1, 2
