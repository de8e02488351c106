SELECT sensor_type, CAST(hour(timezone('UTC', time)) AS INT) AS hour, avg(value) AS mean, max(value) AS max,
       count(value) AS count
FROM readings GROUP BY 1, 2
