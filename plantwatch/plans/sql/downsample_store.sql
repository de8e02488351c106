SELECT measurement, sensor_id, sensor_type, machine_id, location, field, CAST(time AS DATE) AS day,
       count(*) AS points, avg(value) AS mean, min(value) AS min, max(value) AS max, arg_max(value, time) AS last
FROM current WHERE time < TIMESTAMPTZ '2024-06-24 00:00:00+00' AND isfinite(value)
GROUP BY ALL
