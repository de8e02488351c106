SELECT q.sensor_type, q1, median, q3,
       LEAST(min(r.value) FILTER (WHERE r.value >= q1 - 1.5 * (q3 - q1)), q1) AS low_whisker,
       GREATEST(max(r.value) FILTER (WHERE r.value <= q3 + 1.5 * (q3 - q1)), q3) AS high_whisker,
       count(*) FILTER (WHERE r.value < q1 - 1.5 * (q3 - q1) OR r.value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT sensor_type, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM readings WHERE value IS NOT NULL GROUP BY sensor_type) q
JOIN readings r ON r.sensor_type = q.sensor_type AND r.value IS NOT NULL
GROUP BY q.sensor_type, q1, median, q3
