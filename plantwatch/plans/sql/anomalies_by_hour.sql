SELECT CAST(hour(timezone('UTC', time)) AS INT) AS hour, count(*) AS anomalies
FROM readings WHERE is_anomaly GROUP BY 1
