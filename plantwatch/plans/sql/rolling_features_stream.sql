SELECT "partition", "offset", sensor_id, time, value, n,
       CASE WHEN n >= 3 THEN mean END AS mean,
       CASE WHEN n >= 3 THEN mn END AS min,
       CASE WHEN n >= 3 THEN mx END AS max,
       CASE WHEN n >= 3 THEN mx - mn END AS range,
       CASE WHEN n >= 3 THEN sd END AS std,
       CASE WHEN n >= 3 THEN var END AS variance,
       CASE WHEN n >= 3 THEN CASE WHEN span > 0 THEN (value - first_v) / span ELSE 0.0 END END AS rate_of_change,
       CASE WHEN n >= 5 THEN ma5 END AS moving_avg_5,
       CASE WHEN n >= 5 THEN value > 1.2 * ma5 END AS above_moving_avg,
       CASE WHEN n >= 3 THEN n = 10 END AS window_complete
FROM (
    SELECT *, CAST(count(*) OVER w AS INT) AS n, avg(value) OVER w AS mean, min(value) OVER w AS mn,
           max(value) OVER w AS mx, stddev_samp(value) OVER w AS sd, var_samp(value) OVER w AS var,
           first(value) OVER w AS first_v,
           (epoch_us(time) - first(epoch_us(time)) OVER w) / 1000000.0 AS span,
           avg(value) OVER w5 AS ma5
    FROM readings WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, "partition", "offset" ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w5 AS (PARTITION BY sensor_id ORDER BY arrival, "partition", "offset" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
