SELECT sensor_type, count(*) AS "rows", avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM readings GROUP BY sensor_type
