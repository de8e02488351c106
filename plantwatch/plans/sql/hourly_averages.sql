SELECT CAST(hour(timezone('UTC', time)) AS INT) AS hour, sensor_type, avg(value) AS mean
FROM readings WHERE value IS NOT NULL GROUP BY 1, 2
