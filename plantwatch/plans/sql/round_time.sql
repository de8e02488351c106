SELECT "partition", "offset", time,
       make_timestamptz(CAST(round_even(epoch_us(time) / 1000000.0, 0) AS BIGINT) * 1000000) AS time_second,
       make_timestamptz(CAST(round_even(epoch_us(time) / 60000000.0, 0) AS BIGINT) * 60000000) AS time_minute
FROM readings
