SELECT sensor_type, arg_max(hour, (count, -hour)) AS busiest_hour, max(count) AS count
FROM (SELECT sensor_type, CAST(hour(timezone('UTC', time)) AS INT) AS hour, count(value) AS count FROM readings GROUP BY 1, 2)
GROUP BY sensor_type
