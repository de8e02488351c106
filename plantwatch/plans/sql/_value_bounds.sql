value_bounds AS (
    SELECT sensor_type, lo, hi, (hi - lo) / 30.0 AS w
    FROM (SELECT sensor_type,
                 CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
                 CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
          FROM readings WHERE value IS NOT NULL GROUP BY sensor_type)
)
