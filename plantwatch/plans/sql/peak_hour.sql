SELECT sensor_type, arg_max(hour, (mean, -hour)) AS peak_hour, max(mean) AS mean
FROM (SELECT sensor_type, CAST(hour(timezone('UTC', time)) AS INT) AS hour, avg(value) AS mean FROM readings GROUP BY 1, 2)
WHERE mean IS NOT NULL GROUP BY sensor_type
