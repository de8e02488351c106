SELECT make_timestamptz(CAST(round_even(epoch_us(time) / 60000000.0, 0) AS BIGINT) * 60000000) AS bucket,
       sensor_type, avg(value) AS mean
FROM readings WHERE value IS NOT NULL GROUP BY 1, 2
