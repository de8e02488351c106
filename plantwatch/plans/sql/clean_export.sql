SELECT strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S') AS time_text, sensor_id, sensor_type, location, value, unit, is_anomaly
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sensor_id, CAST(round_even(epoch_us(time) / 1000000.0, 0) AS BIGINT)
        ORDER BY time, arrival, "partition", "offset") AS rn
    FROM readings
) WHERE rn = 1
ORDER BY time, arrival, "partition", "offset"
