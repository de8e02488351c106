resampled AS (
    SELECT make_timestamptz(CAST(round_even(epoch_us(time) / 60000000.0, 0) AS BIGINT) * 60000000) AS bucket,
           sensor_type, avg(value) AS mean
    FROM readings WHERE value IS NOT NULL GROUP BY 1, 2
),
kept AS (
    SELECT r.* FROM resampled r
    JOIN (SELECT sensor_type FROM resampled GROUP BY sensor_type
          HAVING count(*) >= 0.5 * (SELECT count(DISTINCT bucket) FROM resampled)) k
      ON r.sensor_type = k.sensor_type
)
