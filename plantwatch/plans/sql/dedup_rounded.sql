SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_id, CAST(round_even(epoch_us(time) / 1000000.0, 0) AS BIGINT)
        ORDER BY time, arrival, "partition", "offset") AS rn
    FROM readings
) WHERE rn = 1
