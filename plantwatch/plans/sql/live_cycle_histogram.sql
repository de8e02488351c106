WITH cycle_values AS (
    SELECT make_timestamptz((epoch_us(arrival) // 60000000) * 60000000) AS cycle_start, sensor_type, value
    FROM readings WHERE value IS NOT NULL
),
ranges AS (
    SELECT cycle_start, sensor_type,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM cycle_values GROUP BY cycle_start, sensor_type
),
placed AS (
    SELECT cycle_start, sensor_type,
           least(9, CAST(floor(10 * (CAST(value AS DECIMAL(18, 4)) - CAST(lo AS DECIMAL(18, 4)))::DOUBLE
                               / (CAST(hi AS DECIMAL(18, 4)) - CAST(lo AS DECIMAL(18, 4)))::DOUBLE) AS INT)) + 1 AS bin
    FROM cycle_values JOIN ranges USING (cycle_start, sensor_type)
)
SELECT r.cycle_start, r.sensor_type, b.bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / 10 AS lower,
       r.lo + b.bin * (r.hi - r.lo) / 10 AS upper, count(p.bin) AS count
FROM ranges r CROSS JOIN (SELECT CAST(unnest(range(1, 11)) AS INT) AS bin) b
LEFT JOIN placed p ON p.cycle_start = r.cycle_start AND p.sensor_type = r.sensor_type AND p.bin = b.bin
GROUP BY r.cycle_start, r.sensor_type, r.lo, r.hi, b.bin
